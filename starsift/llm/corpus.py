"""Corpus table schemas, and helpers for the scratch tables that operators derive from them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit

from starsift.llm.sieve import build_bloom_predicate
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.ranking import add_cumulative_position
from starsift.session import register_pickle_by_value
from starsift.sources.tables import get_table_path
from starsift.storage.scratch import materialize

register_pickle_by_value(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

# Stages reuse the executors' Python workers and buffers, which never shrink from their peak size.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``, dropping rows with a null id."""
    rows = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    return rows.filter(col("doc_id").isNotNull())


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id`` repeats, so callers can usually skip shuffling the texts."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def with_row_position(table: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and add a zero-based ``position``, ordered by file name and row index.

    This is the write order of a sorted table, regardless of how Spark assigns its files to tasks.
    Input that isn't read from Parquet is materialized first, in its current order.
    """

    def select_with_location(rows: DataFrame, *columns: Column | str) -> DataFrame:
        metadata = rows.metadataColumn("_metadata")
        file = metadata["file_path"].alias("file")
        row = metadata["row_index"].alias("row")
        return rows.select(*columns, file, row)

    try:
        rows = select_with_location(table, *columns)
    except AnalysisException:
        rows = select_with_location(write_scratch_table(table.select(*columns)), "*")
    row_counts = rows.groupBy("file").agg((F.max("row") + 1).alias("n"))
    file_offsets = write_scratch_table(
        add_cumulative_position(row_counts, [], [length("file"), "file"], weight="n")
    )
    hot_keys = HotKeyDetector(rows, {"file": file_offsets})
    joined = lookup_join(
        rows, file_offsets.select("file", "before"), "file", hot=hot_keys
    )
    return joined.withColumn("position", expr("before + row")).drop(
        "file", "row", "before"
    )


def join_by_document(
    texts: DataFrame, annotations: DataFrame, on: str | list[str], how: str = "inner"
) -> tuple[DataFrame, DataFrame]:
    """Join `texts` to the materialized `annotations`, prefiltering with a Bloom filter on ``doc_id``.

    Returns the joined rows and the texts that the filter rejected, which are never shuffled.
    `annotations` grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    might_match = build_bloom_predicate(annotations, "doc_id")
    joined = texts.filter(might_match).join(annotations.hint("shuffle_hash"), on, how)
    return joined, texts.filter(~might_match)


def find_multi_row_groups(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``group`` has multiple rows, with its size ``n`` and its `aggregates`.

    Also returns a scratch table of those groups, which the caller must release. For the many
    singleton rows, only the group key is shuffled.
    """
    buckets = write_scratch_table(
        rows.groupBy("group").agg(count("*").alias("n"), *aggregates).filter("n > 1")
    )
    candidates = rows.filter(build_bloom_predicate(buckets, "group"))
    hot_keys = HotKeyDetector(rows, {"group": buckets})
    return (
        lookup_join(
            candidates, buckets, "group", "inner", hot=hot_keys, broadcast=False
        ),
        buckets,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until garbage collection, and shuffled copies of the corpus accumulate
    on the executors' disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def write_scratch_table(rows: DataFrame, noting: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as a scratch table on shared storage and delete their shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, noting=noting)
