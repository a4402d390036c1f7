"""Near-duplicate document detection using MinHash LSH with tensored banding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from starsift.llm.arrays import rebatch_by_text_size
from starsift.llm.corpus import (
    select_texts_with_id,
    join_by_document,
    has_duplicate_ids,
    write_scratch_table,
)
from starsift.llm.linking import TilingConfig
from starsift.llm.minhash import (
    SIGNATURE_SCHEMA,
    Banding,
    cluster_candidates,
    deduplicate_shingle_sets,
    find_group_representatives,
    verified_components,
)
from starsift.operators.joins import lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

# Row key. The version is a hash of the text and distinguishes rows that share an id.
_PLACE = ["doc_id", "version"]


@dataclass(frozen=True)
class TensoredBanding(Banding):
    """Banding with two collections of `bands` half keys, and one table per pair across the two.

    ``bands ** 2`` tables therefore need only ``2 * bands`` half keys (Andoni and Indyk 2006,
    Christiani 2019). Shuffle volume drops accordingly: a signature is shuffled once per first half
    key, then combined with every second half key in the receiving task.
    """

    rows: int = 3

    @property
    def n_hashes(self) -> int:
        return 2 * self.rows * self.bands

    def recall(self, similarity: float) -> float:
        """Return the collision probability; sets must share a half key in both collections."""
        return super().recall(similarity) ** 2

    def completing_keys(self) -> list[Column]:
        """Return the second collection of half keys."""
        return [self.band(self.bands + index) for index in range(self.bands)]

    def table_keys(
        self, routing_keys: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Combine each first half key with every second half key."""
        return self.band_keys(routing_keys, signatures[:, self.rows * self.bands :])


# 400 tables of six min-hashes each, from 120 min-hashes instead of 2,400.
DOCUMENT_BANDING = TensoredBanding().tuned(recall=0.99995)


def find_near_duplicates(
    docs: DataFrame,
    banding: Banding = DOCUMENT_BANDING,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` and a ``kept`` flag for each document.

    Documents are linked if their shingle sets, after ASCII lowercasing, meet the similarity
    threshold. Every link is verified on the full sets. ``component_id`` is the smallest id in the
    connected component, and that document is the one kept.

    A text shorter than one shingle counts as a single shingle. A null text, or one without words,
    has no shingles and is never linked. Rows with a null id are omitted. Rows that share an id are
    each evaluated on their own text and reported; identical rows get identical results. Texts are
    never truncated, and use about 16 bytes of memory per word.
    """
    return _assign_components(docs, banding, tiling).select(
        "doc_id", "n_shingles", "component_id", expr("doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: Banding = DOCUMENT_BANDING,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    duplicates = _assign_components(docs, banding, tiling).filter(
        "doc_id != component_id"
    )
    duplicate_keys = write_scratch_table(duplicates.select(_PLACE).distinct())
    version = xxhash64(coalesce("text", lit("")))
    rows = docs.select("doc_id", version.alias("version"), struct("*").alias("row"))
    rows_with_id = _deduplicate_rows(rows.filter("doc_id IS NOT NULL"))
    anti_joined, bypassed = join_by_document(
        rows_with_id, duplicate_keys, _PLACE, "left_anti"
    )
    return (
        anti_joined.union(bypassed).union(rows.filter("doc_id IS NULL")).select("row.*")
    )


def _assign_components(
    docs: DataFrame, banding: Banding, tiling: TilingConfig
) -> DataFrame:
    """Return ``doc_id, version, n_shingles, component_id`` for every row with a non-null id."""
    texts = select_texts_with_id(docs).withColumn("version", xxhash64("text"))
    signatures = write_scratch_table(_sign(texts, banding))
    distinct_sets = deduplicate_shingle_sets(
        signatures.filter("n_shingles > 0"), first=struct(*_PLACE)
    )
    clusters = cluster_candidates(distinct_sets, banding, tiling)
    candidate_keys = write_scratch_table(
        distinct_sets.join(clusters, "node").select("first.*", "node", "component")
    )
    candidates, _ = join_by_document(_deduplicate_rows(texts), candidate_keys, _PLACE)
    components = verified_components(candidates, banding, tiling)
    representatives = write_scratch_table(
        find_group_representatives(distinct_sets, components)
    )
    release(distinct_sets, clusters, candidate_keys, components)
    return lookup_join(
        signatures.drop("signature"), representatives, "fingerprint"
    ).select(
        *_PLACE, "n_shingles", coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, combining them map-side; a join would send them all to one task."""
    return rows.dropDuplicates(_PLACE) if has_duplicate_ids(rows) else rows


def _sign(texts: DataFrame, banding: Banding) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            signature_columns = banding.sign_texts(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "version": batch["version"]}
                | signature_columns
            )

    return texts.mapInArrow(
        compute_signatures, f"doc_id bigint, version bigint, {SIGNATURE_SCHEMA}"
    )
