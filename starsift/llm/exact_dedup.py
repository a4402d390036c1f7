"""Exact deduplication with skew-safe aggregation, using only DataFrame operations.

Rows are aggregated in three stages: per task, per salted digest, and across salts. Every stage
groups by the full text as well as the digest, so the digest only co-locates rows and a hash
collision never makes different texts count as duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
)

from starsift.llm.corpus import write_scratch_table
from starsift.operators.joins import lookup_join
from starsift.session import MAX_PARTIAL_SKETCHES, get_shuffle_partitions

DigestFunction = Callable[[Column], Column]

# Only the most frequent digests are salted. Any other covers under 1/MAX_SALTED_DIGESTS of the rows.
MAX_SALTED_DIGESTS = 2000


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the text's ``digest`` for each input row.

    Rows are duplicates if their texts are identical, treating null as empty. ``keep_id`` is the
    largest id in the group. A row with a null id counts toward the group size and is kept only if
    all ids in its group are null. Repeated rows are all counted and get identical results.
    """
    rows = _with_digest(docs, digest)
    digests = write_scratch_table(rows.select("doc_id", "digest"))
    winners = _aggregate_by_content(rows, digests, col("doc_id"), F.max)
    groups = write_scratch_table(
        winners.select(
            "digest", col("winner").alias("keep_id"), "group_size"
        ).withColumn("texts", F.count("*").over(Window.partitionBy("digest")))
    )
    # A digest with only one distinct text identifies its group, so it can serve as the join key.
    members = lookup_join(digests, groups.filter("texts = 1"), "digest", "inner")
    if not (collisions := groups.filter("texts > 1")).isEmpty():
        members = members.unionByName(
            _resolve_digest_collisions(rows, collisions), allowMissingColumns=True
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Deduplicate by text, returning all columns of the row that `find_exact_duplicates` keeps.

    If several rows tie for the largest id, an arbitrary one is kept.
    """

    def max_by_doc_id(column: str) -> Column:
        return max_by(column, struct(col(column)["doc_id"]))

    # The text is already shuffled as a grouping key, so the struct only records whether it was null.
    stripped_row = struct("*").withField("text", substring("text", 1, 0))
    rows = _with_digest(docs, digest, stripped_row.alias("row"))
    winners = _aggregate_by_content(rows, rows, col("row"), max_by_doc_id)
    restored_row = col("winner").withField("text", concat("winner.text", "content"))
    return winners.select(restored_row.alias("row")).select("row.*")


def _with_digest(
    docs: DataFrame, digest: DigestFunction, *extra_columns: Column
) -> DataFrame:
    rows = docs.select(
        "doc_id", coalesce("text", lit("")).alias("content"), *extra_columns
    )
    return rows.withColumn("digest", digest(col("content")))


def _aggregate_by_content(
    rows: DataFrame,
    digests: DataFrame,
    candidate: Column,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Return ``digest, content, winner, group_size`` for each distinct text.

    ``winner`` is the `candidate` value selected by `agg_fn`. The salt is derived from the input
    partition id, so map-side aggregation leaves one row per task and text, and the shuffle spreads
    a hot text across all reducers. Unsalted digests are final after this first aggregation, so
    their texts aren't shuffled again.
    """
    is_salted = _is_hot_digest(digests)
    salt = when(
        is_salted, spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
    )
    aggregates = agg_fn("winner").alias("winner"), F.sum("group_size").alias(
        "group_size"
    )

    def aggregate_per_salt(df: DataFrame) -> DataFrame:
        salted = df.withColumns(
            {"salt": salt, "winner": candidate, "group_size": lit(1)}
        )
        return salted.groupBy("digest", "salt", "content").agg(*aggregates).drop("salt")

    hot_groups = (
        aggregate_per_salt(rows.filter(is_salted))
        .groupBy("digest", "content")
        .agg(*aggregates)
    )
    return hot_groups.unionByName(aggregate_per_salt(rows.filter(~is_salted)))


def _is_hot_digest(digests: DataFrame) -> Column:
    """Build a predicate matching repeated digests in the approximate top `MAX_SALTED_DIGESTS`."""
    top_k_expr = f"approx_top_k(xxhash64(digest), {MAX_SALTED_DIGESTS}, {8 * MAX_SALTED_DIGESTS})"
    heavy_hitters = (
        digests.coalesce(MAX_PARTIAL_SKETCHES).selectExpr(top_k_expr).first()[0]
    )
    hashes = ", ".join(
        f"{digest_hash}L" for digest_hash, count in heavy_hitters if count > 1
    )
    return expr(f"xxhash64(digest) IN ({hashes})") if hashes else lit(False)


def _resolve_digest_collisions(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Assign groups by full text to the rows whose digest is shared by several distinct texts."""
    colliding_rows = write_scratch_table(
        lookup_join(rows, collisions, "digest", "left_semi")
    )
    groups = colliding_rows.groupBy("digest", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(colliding_rows, groups, ["digest", "content"])
