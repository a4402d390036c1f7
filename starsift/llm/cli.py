"""CLI for the corpus operators. Each command publishes a new version of its output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.cli import build_parser
from starsift.llm.corpus import read_corpus_table
from starsift.llm.periodic_runs import collapse_runs
from starsift.llm.pii import PiiModel, train_pii_model
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.search import SearchIndex, build_index
from starsift.llm.substring_dedup import remove_duplicate_substrings
from starsift.llm.warc import salvage_warc
from starsift.session import build_session
from starsift.storage.scratch import scratch_scope
from starsift.storage.versions import Version, get_latest_version, publish

OPTIONS = {
    "data": {"help": "folder that holds documents.parquet"},
    "annotated": {
        "help": "Parquet table of text and its personal spans: kind, start and end"
    },
    "queries": {"help": "Parquet table of query_id and text"},
    "archives": {"help": "folder of WARC files"},
    "model": {"help": "folder of a stored model"},
    "index": {"help": "folder of a stored search index"},
    "output": {"help": "folder to publish in"},
    "hits": {"type": int, "help": "number of documents to list for each query"},
}


def dedup_passages(spark, data, output) -> Version:
    """Publish the documents with paragraphs and passages deduplicated, keeping first occurrences."""
    return _publish(
        output, "documents", remove_duplicate_substrings(_read_documents(spark, data))
    )


def collapse_loops(spark, data, output) -> Version:
    """Publish the documents with consecutive repeats of a word sequence collapsed to one."""
    return _publish(output, "documents", collapse_runs(_read_documents(spark, data)))


def train_redactor(spark, model, annotated=None) -> Version:
    """Train and save a PII model using synthetic examples and optional annotated texts."""
    examples = generate_synthetic_examples(spark)
    if annotated:
        examples = examples.unionByName(
            spark.read.parquet(annotated).select("text", "spans")
        )
    with publish(spark, model) as version:
        train_pii_model(examples).save(version)
    return version


def redact(spark, data, model, output) -> Version:
    """Publish the documents with PII redacted, along with the detected spans."""
    redacted = PiiModel.load(get_latest_version(spark, model)).find(
        _read_documents(spark, data)
    )
    return _publish(output, "documents", redacted.withColumnRenamed("redacted", "text"))


def index_terms(spark, data, index) -> Version:
    """Build and save a search index of all documents."""
    with publish(spark, index) as version:
        build_index(_read_documents(spark, data)).save(version)
    return version


def search(spark, index, queries, output, hits=10) -> Version:
    """Search a saved index and publish the top-ranked documents for each query."""
    results = SearchIndex.load(get_latest_version(spark, index)).search(
        spark.read.parquet(queries), hits
    )
    return _publish(output, "hits", results)


def salvage(spark, archives, output) -> Version:
    """Publish the readable records from WARC files and quarantine the unreadable bytes."""
    return salvage_warc(spark, archives, output)


_JOBS = (
    dedup_passages,
    collapse_loops,
    train_redactor,
    redact,
    index_terms,
    search,
    salvage,
)
COMMANDS = {job.__name__.replace("_", "-"): job for job in _JOBS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the path of the published version."""
    parser = build_parser(
        "starsift.llm", "Clean and search a text corpus.", COMMANDS, OPTIONS
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    with scratch_scope():
        version = COMMANDS[command](
            spark or build_session(f"starsift.llm {command}"), **options
        )
    print(f"published {version.path}")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _publish(output: str, table_name: str, df: DataFrame) -> Version:
    with publish(df.sparkSession, output) as version:
        version.write(table_name, df)
    return version
