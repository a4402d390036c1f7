import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starsift.llm import queries
from starsift.llm.max_sketch import TopKAccumulator, fold
from starsift.llm.search import SearchIndex, build_index, term_counts, compute_impacts
from starsift.storage.versions import get_latest_version, publish
from tests.llm.support import documents, generate_random_words
from tests.support import as_tuples, assert_same_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, query_rows, k: int) -> list[tuple]:
    term_freqs = [
        (i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)
    ]
    n = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freq = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    norms = [25 + 75 * counts.total() * n // total_terms for _, counts in term_freqs]
    query_terms, hits = defaultdict(list), []
    for query_id, text in query_rows:
        query_terms[query_id] += terms(text)
    for query_id in query_terms.keys() - {None}:
        scores = []
        for (doc_id, tf), norm in zip(term_freqs, norms):
            matched_terms = (term for term in query_terms[query_id] if term in tf)
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm))
                for t in matched_terms
            )
            scores += [(-score, doc_id)] * (score > 0)
        hits += [
            (query_id, r, i, -score)
            for r, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def generate_random_text(rng: random.Random, vocabulary: list[str], count: int) -> str:
    words = rng.choices(
        vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=count
    )
    return "".join(
        word + rng.choice([" ", ", ", "_", "\n", "@[`{/:"]) for word in words
    )


def make_edge_case_corpus() -> tuple[list, list]:
    rng = random.Random(4)
    vocabulary = [
        *generate_random_words(rng, 400),
        "Az09",
        "aZ09",
        "É",
        "é",
        "日本\u3000語",
    ]
    texts = [
        generate_random_text(rng, vocabulary, rng.choice([1, 3, 40, 300]))
        for _ in range(250)
    ]
    texts += ["tied words"] * 30 + [
        None,
        "",
        "?!",
        " ".join(generate_random_words(rng, 300_000)) + " end",
    ]
    docs = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    query_rows = [
        (i, generate_random_text(rng, vocabulary, rng.randint(1, 20)))
        for i in range(25)
    ]
    query_rows += [
        (-1, "Tied TIED"),
        (-2, "end"),
        (-3, "unknown0"),
        (-4, None),
        (-5, ""),
        (None, "end"),
    ]
    return [*docs, docs[0], (None, "tied")], [*query_rows, query_rows[0], (1, "AZ09 É")]


def test_rankings_match_brute_force(spark):
    docs, query_rows = make_edge_case_corpus()
    hits = build_index(documents(spark, docs)).search(
        documents(spark, query_rows, QUERIES_SCHEMA)
    )
    assert_same_rows(hits, brute_force_search(docs, query_rows, 10))


def test_saved_index_with_small_blocks_and_broadcast_disabled(
    spark, no_broadcast, folder
):
    docs, query_rows = make_edge_case_corpus()
    with publish(spark, folder) as version:
        build_index(documents(spark, docs)).save(version)
    index = SearchIndex.load(get_latest_version(spark, folder))
    hits = index.search(
        documents(spark, query_rows, QUERIES_SCHEMA), k=3, block_terms=90
    )
    assert_same_rows(hits, brute_force_search(docs, query_rows, 3))


def test_query_on_sample_corpus(spark, small_dir, small_texts):
    items = as_tuples(pq.read_table(f"{small_dir}/benchmark.parquet"))
    hits = queries.lexical_search(spark, small_dir)
    assert hits.dtypes[:2] == [("item_id", "bigint"), ("rank", "int")]
    assert_same_rows(hits, brute_force_search(small_texts, items, 10))


def test_empty_tables(spark):
    assert (
        build_index(documents(spark, []))
        .search(documents(spark, [(1, "a")], QUERIES_SCHEMA))
        .isEmpty()
    )
    assert (
        build_index(documents(spark, [(1, "a")]))
        .search(documents(spark, [], QUERIES_SCHEMA))
        .isEmpty()
    )


def test_upper_bounds_are_valid_and_prune_most_rescoring():
    rng = random.Random(5)
    vocabulary = generate_random_words(rng, 3000)

    def make_term_counts(n: int, max_words: int):
        texts = [
            generate_random_text(rng, vocabulary, rng.randint(1, max_words))
            for _ in range(n)
        ]
        return term_counts(pa.record_batch({"doc_id": np.arange(n), "text": texts}))

    docs = compute_impacts(make_term_counts(2000, 200), 2000, 200_000)
    query_counts = make_term_counts(20, 8)
    exact_scores = np.zeros((20, 2000), np.int64)
    query_ids = query_counts.ids.repeat(np.diff(query_counts.offsets))
    for query_id, term, weight in zip(
        query_ids, query_counts.terms, query_counts.values
    ):
        exact_scores[query_id] += weight * docs.values_at(docs.ids, np.full(2000, term))
    top_k = TopKAccumulator(query_counts, 5)
    assert (top_k.upper_bounds(*fold(docs)) >= exact_scores).all()
    top_k.offer(docs, *fold(docs))
    assert top_k.score.tolist() == [
        s for row in exact_scores for s in sorted(row)[:-6:-1] if s
    ]
    assert top_k.rescored < 0.1 * exact_scores.size
