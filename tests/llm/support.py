"""Synthetic text generators and naive reference implementations of the corpus operators."""

import random
import re
from itertools import combinations
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "content",
    "digest",
    "salt",
    "winner",
    "version",
    "node",
    "group",
    "component",
    "key",
    "score",
    "size",
    "copies",
    "copy",
    "n",
    "start",
    "offset",
    "ids",
    "kept",
    "_salt",
    "odd.name",
)

_WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns named by `CONFLICTING_COLUMN_NAMES`."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return table(spark, rows, schema).repartition(3).select("*", *extra_columns)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    letters = ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_words(rng, 1)[0]
    return words


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(_WORD_PATTERN.finditer((text or "").encode().lower()))


def shingles(words: list[bytes]) -> frozenset:
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def cluster_similar_sets(sets: dict) -> dict:
    """Cluster sets by all-pairs Jaccard similarity and map each key to its cluster's smallest key."""
    edges = [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(sets.items(), 2)
        if a and 100 * (overlap := len(a & b)) >= 75 * (len(a) + len(b) - overlap)
    ]
    return find_connected_components(sets, edges)


def expected_near_dedup_rows(rows) -> list[tuple]:
    sets = {
        doc_id: shingles([m[0] for m in find_word_matches(text)])
        for doc_id, text in rows
    }
    labels = cluster_similar_sets(sets)
    return [
        (doc_id, len(sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in sets
    ]


def max_source_drift(source_size_pairs) -> float:
    """Return the largest deviation of a source's cumulative size from its proportional share."""
    sources, sizes = map(np.array, zip(*source_size_pairs))
    sizes_by_source = [sizes * (sources == source) for source in set(sources)]
    return max(
        abs(np.cumsum(masked - sizes * masked.sum() / sizes.sum())).max()
        for masked in sizes_by_source
    )
