"""Tests for the corpus CLI. All texts, including email addresses and phone numbers, are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from starsift.llm import cli, pii
from starsift.llm.corpus import SCHEMAS
from starsift.storage.versions import get_latest_version
from tests.llm.support import generate_random_words
from tests.support import make_arrow_table, assert_same_rows

TEXTS = [
    "Phone: 5550104477 or a@b.org",
    "order 5550104477",
    "stuck " + "on and " * 20,
    None,
]


@pytest.fixture
def run(spark, tmp_path):
    """Write the test documents and return a CLI runner that resolves options against ``tmp_path``."""
    documents = make_arrow_table(enumerate(TEXTS), SCHEMAS["documents"])
    pq.write_table(documents, tmp_path / "documents.parquet")

    def run_command(command: str, **paths: str):
        cli.main(
            [
                command,
                *(f"--{option}={tmp_path / path}" for option, path in paths.items()),
            ],
            spark,
        )
        return get_latest_version(spark, str(tmp_path / [*paths.values()][-1]))

    return run_command


def test_saved_model_redacts_patterns_learned_from_annotations(
    spark, run, tmp_path, monkeypatch
):
    # The training data labels the number after the word "order" as a telephone number.
    rng = random.Random(1)
    spans = [("telephone", 6, 16)]
    rows = [
        (f"order {rng.randrange(10**9, 10**10)} {w}", spans)
        for w in generate_random_words(rng, 900)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "annotated"))
    model = run("train-redactor", annotated="annotated", model="model")
    redacted_df = run("redact", data=".", model="model", output="output").read(
        "documents"
    )
    expected = ["Phone: <telephone> or <email>", "order <telephone>", TEXTS[2], ""]
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected))

    monkeypatch.setattr(pii, "FEATURES", pii.FEATURES[1:])
    with pytest.raises(ValueError, match="other features"):
        pii.PiiModel.load(model)


def test_search_uses_saved_index(run, tmp_path):
    query_table = make_arrow_table(
        [(7, "Order 5550104477"), (8, "nothing")], "query_id bigint, text string"
    )
    pq.write_table(query_table, tmp_path / "asked.parquet")
    run("index-terms", data=".", index="index")
    hits_df = run(
        "search", index="index", queries="asked.parquet", output="output"
    ).read("hits")
    assert_same_rows(hits_df.drop("score"), [(7, 1, 1), (7, 2, 0)])


def test_collapse_loops_removes_repeated_phrases(run):
    collapsed_df = run("collapse-loops", data=".", output="output").read("documents")
    expected = [*TEXTS[:2], "stuck on and", ""]
    assert_same_rows(collapsed_df.select("doc_id", "text"), enumerate(expected))
