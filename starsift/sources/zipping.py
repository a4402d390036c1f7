"""Write lines to zip archives in the delivery format, using bounded memory per task."""

import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from starsift.operators.stacking import union_with_label
from starsift.session import register_pickle_by_value
from starsift.sources.unzip import MOVIES_MEMBER, RATINGS_MEMBER
from starsift.storage.files import OwnedDirectory
from starsift.storage.scratch import materialize
from starsift.storage.task_files import creating

register_pickle_by_value(__name__)

_MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)
_MANIFEST_SCHEMA = (
    "archive_id bigint, file_name string, n_ratings bigint, n_movies bigint"
)


def write_archives(
    rating_lines_df: DataFrame, movie_lines_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``<archive_id>.zip`` files to a new directory and return a manifest with line counts.

    Both inputs have ``archive_id, rank, line``. Lines are sorted by rank and then by text, so task
    retries write identical bytes. Each archive is streamed by a single task.
    """
    output_dir = OwnedDirectory(rating_lines_df.sparkSession, output_dir).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, line_groups in groupby(
            _iter_line_groups(batches), itemgetter(0)
        ):
            yield _write_archive(output_dir, archive_id, line_groups)

    lines_df = (
        union_with_label("member", {0: rating_lines_df, 1: movie_lines_df})
        .repartition("archive_id")
        .sortWithinPartitions("archive_id", "member", "rank", "line")
        .select(
            "archive_id",
            "member",
            concat("line", lit("\n")).cast("binary").alias("line"),
        )
    )
    return materialize(lines_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def _iter_line_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    for batch in batches:
        archive_ids = batch["archive_id"].to_numpy()
        members = batch["member"].to_numpy()
        boundaries = np.flatnonzero(np.diff(archive_ids) | np.diff(members)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield int(archive_ids[start]), int(members[start]), batch["line"][start:end]


def _write_archive(
    output_dir: str, archive_id: int, line_groups: Iterator[tuple]
) -> pa.RecordBatch:
    file_name = f"{archive_id}.zip"
    line_counts = [0, 0]
    group = next(line_groups)
    with creating(output_dir, file_name) as file, zipfile.ZipFile(file, "w") as archive:
        for member_index, member_name in enumerate(_MEMBERS):
            entry = zipfile.ZipInfo(member_name)
            entry.compress_type = zipfile.ZIP_DEFLATED
            with archive.open(entry, "w", force_zip64=True) as stream:
                while group and group[1] == member_index:
                    lines = pa.ListArray.from_arrays([0, len(group[2])], group[2])
                    stream.write(pc.binary_join(lines, b"")[0].as_py())
                    line_counts[member_index] += len(group[2])
                    group = next(line_groups, None)
    manifest_row = {"archive_id": archive_id, "file_name": file_name}
    return pa.RecordBatch.from_pylist(
        [manifest_row | dict(zip(("n_ratings", "n_movies"), line_counts))]
    )
