"""Named queries that run each operator on its full input table with production settings.

Each query takes a Spark session and the directory containing the corpus tables. Tokenizer files
are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    create_map,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    sha2,
    transform,
    when,
)

from starsift.llm.corpus import read_corpus_table
from starsift.llm.exact_dedup import find_exact_duplicates
from starsift.llm.mixing import MixPlan, compute_document_sizes, mix_sources
from starsift.llm.near_dedup import find_near_duplicates
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.packing import pack_documents
from starsift.llm.periodic_runs import collapse_runs
from starsift.llm.pii import is_certain, train_pii_model
from starsift.llm.pii_candidates import HIGH_CONFIDENCE_GENERATORS
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.quality import THRESHOLD, QualityModel, train_quality_model
from starsift.llm.search import build_index
from starsift.llm.substring_dedup import remove_duplicate_substrings
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from starsift.llm.warc import scan_warc, write_warc
from starsift.operators.ranking import add_cumulative_position
from starsift.storage.scratch import scratch_folder

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
QUERY_EVERY = 20
NEIGHBOURS = 20
SEARCH_HITS = 10


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier text from each document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and starting slot in a corpus-sized mix."""
    return plan_cyclic_mix(_read_documents(spark, data_dir)).usage()


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's verdict. Pages that match no rule are allowed."""
    map_args = [lit(value) for entry in URL_RULES.items() for value in entry]
    rules = spark.range(1).select(
        explode(create_map(*map_args)).alias("rule", "verdict")
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    score = train_with_holdout(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return pack_with_checksums(_read_documents(spark, data_dir)).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset, length and checksum."""
    output_dir = f"{scratch_folder(spark)}/tokens"
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_path(STORAGE_TOKENIZER)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WARC archives and read back each page's record. Corrupt archives fail the query."""
    output_dir = f"{scratch_folder(spark)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    error_message = format_string("%s in %s at byte %d", "damage", "file", "start")
    is_first_part = when(isnull("damage"), col("part") == 0).otherwise(
        raise_error(error_message)
    )
    records = scan_warc(spark, output_dir).filter(is_first_part)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    detections = train_pii_model(generate_synthetic_examples(spark)).find(
        _read_documents(spark, data_dir)
    )
    kinds = (generator.kind for generator in HIGH_CONFIDENCE_GENERATORS)
    return detections.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}")
            for k in kinds
        ),
        sha2(serialize_spans(F.filter("spans", is_certain)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    queries = read_corpus_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    hits = build_index(_read_documents(spark, data_dir)).search(queries, SEARCH_HITS)
    return hits.withColumnRenamed("query_id", "item_id")


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, highest-exponent run, and run and text digests."""
    # Compare exponents exactly by cross-multiplying. Ties keep the first run.
    has_higher_exponent = "run.length * best.period > best.length * run.period"
    best_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_higher_exponent}, run, best)) AS best"
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return (
        collapse_runs(docs)
        .selectExpr("*", best_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            "sha2(text, 256) AS collapsed_sha256",
        )
    )


def train_with_holdout(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def plan_cyclic_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling 1, 2, 3, 1, ... in name order, nulls last."""
    sizes = compute_document_sizes(docs)
    sources = add_cumulative_position(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    return mix_sources(sizes, sources.selectExpr("source", "before % 3 + 1 AS weight"))


def pack_with_checksums(docs: DataFrame, **settings) -> DataFrame:
    """Run `pack_documents` and add a checksum of each piece's token ids."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), **settings).select(
        "doc_id",
        "piece",
        "start",
        "length",
        _ids_checksum(),
        "sequence_id",
        "offset",
        "ids",
    )


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _ids_checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
