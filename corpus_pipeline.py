"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus
tables. All stages except the last return rows of their input unmodified. Handling of nulls, ties
and duplicate rows is documented by the operator each stage calls; empty input gives empty output.

The source mix is stored in schedule order and packing preserves that order, so training can stop
after any number of sequences and still have seen the sources at their target weights.

    spark-submit corpus_pipeline.py --data tables/ --output out/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.corpus import SMALL_BATCH_CONF, read_corpus_table, write_scratch_table
from starsift.llm.exact_dedup import drop_exact_duplicates
from starsift.llm.near_dedup import drop_near_duplicates
from starsift.llm.packing import assemble_sequences
from starsift.llm.queries import (
    plan_cyclic_mix,
    pack_with_checksums,
    train_with_holdout,
)
from starsift.session import build_session, set_default_configs, temporary_defaults
from starsift.storage.scratch import release, scratch_scope
from starsift.storage.versions import Version, publish

# Packing reorders documents within a pool. Smaller pools follow the mix order more closely, but
# pack less efficiently.
_PACKING_POOL_SIZE = 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels, if any, and drop the documents it rejects."""
    set_default_configs(spark, SMALL_BATCH_CONF)
    return train_with_holdout(spark, docs, sf_dir).keep_good(docs)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words never match."""
    set_default_configs(spark, SMALL_BATCH_CONF)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Down- or upsample each source to its target and interleave. Repeated rows keep their id."""
    return plan_cyclic_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates and empty texts, into sequences."""
    set_default_configs(spark, SMALL_BATCH_CONF)
    return pack_with_checksums(docs, keep_order=True, pool_documents=_PACKING_POOL_SIZE)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_defaults(spark, SMALL_BATCH_CONF):
        for _, stage in STAGES:
            previous_docs, docs = docs, write_scratch_table(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs


@scratch_scope()
def publish_sequences(spark: SparkSession, sf_dir: str, output: str) -> Version:
    """Publish the token ``sequences`` packed by `run`, with files in mix order."""
    with publish(spark, output) as version:
        version.write("sequences", assemble_sequences(run(spark, sf_dir)))
    return version


def main() -> None:
    """Run `publish_sequences` from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="folder to publish in")
    args = parser.parse_args()
    version = publish_sequences(
        build_session("corpus pipeline"), args.data, args.output
    )
    print(f"published {version.path}")


if __name__ == "__main__":
    main()
