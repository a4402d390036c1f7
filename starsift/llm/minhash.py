"""MinHash signatures for shingle sets, and the LSH pipeline that finds verified near duplicates.

1. `Banding.sign` computes a fingerprint and a signature for each set.
2. `deduplicate_shingle_sets` keeps one node per fingerprint, so exact duplicates add no more work.
3. `cluster_candidates` clusters the nodes that collide in an LSH table.
4. `verified_components` links nodes within those clusters by exact Jaccard similarity.
5. `find_group_representatives` picks the item to keep from each group of exact and near duplicates.

Only step 4 needs the texts, and only for nodes that have a candidate match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    when,
)

from starsift.llm.arrays import (
    CHUNK_ITEMS,
    chunks,
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    run_offsets,
    rebatch_by_text_size,
    to_bytes,
)
from starsift.llm.components import connected_components
from starsift.llm.corpus import find_multi_row_groups, write_scratch_table
from starsift.llm.linking import (
    TilingConfig,
    cluster_within_groups,
    link_buckets,
    link_tiles,
)
from starsift.llm.prefixes import find_prefix_tokens
from starsift.llm.sieve import build_bloom_predicate
from starsift.llm.words import GOLDEN_GAMMA, mix64, build_shingle_sets, hash_words
from starsift.operators.joins import lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, signature binary"
# Probability that the signature prefilter rejects a pair exactly at the similarity threshold.
_SCREENING_MISS_RATE = 1e-6


@dataclass(frozen=True)
class Banding:
    """Standard LSH banding: `bands` hash tables, each keyed by its own `rows` min-hashes.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent.
    """

    rows: int = 4
    bands: int = 1
    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.rows, self.bands, self.shingle_words) < 1
        ):
            raise ValueError(f"not a usable banding: {self}")

    def tuned(self, recall: float) -> "Banding":
        """Return a copy with the fewest bands that reach `recall` at the similarity threshold."""
        if not 0 < recall < 1:
            raise ValueError(f"recall must lie between 0 and 1, not {recall}")
        banding = replace(self, bands=1)
        while banding.recall(self.percent / 100) < recall:
            banding = replace(self, bands=banding.bands + 1)
        return banding

    @property
    def n_hashes(self) -> int:
        return self.rows * self.bands

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one table."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def least_agreement(self) -> int:
        """Return the number of matching min-hashes that near duplicates almost always reach."""
        n, p = self.n_hashes, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > _SCREENING_MISS_RATE
        )

    def screen(
        self, signatures: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether pairs of `signatures` reach `least_agreement`."""
        min_matches = self.least_agreement()

        def has_enough_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (signatures[left] == signatures[right]).sum(
                axis=1, dtype=np.uint16
            ) >= min_matches

        return has_enough_matches

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets of whole texts, as computed by `build_shingle_sets`."""
        hashes, offsets = hash_words(texts)
        return build_shingle_sets(
            hashes, offsets[:-1], np.diff(offsets), self.shingle_words
        )

    def sign_texts(self, texts: pa.Array) -> dict:
        """Compute the `SIGNATURE_SCHEMA` columns for whole texts."""
        return self._sign_sets(*self.shingles(texts))

    def sign(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> dict:
        """Compute the `SIGNATURE_SCHEMA` columns for spans of hashed words."""
        return self._sign_sets(
            *build_shingle_sets(hashes, starts, lengths, self.shingle_words)
        )

    def _sign_sets(self, shingles: np.ndarray, offsets: np.ndarray) -> dict:
        shingle_sets = (
            shingles[start:end] for start, end in pairwise(offsets.tolist())
        )
        signatures = min_hashes(shingles, offsets, self.n_hashes)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": to_binary_array(
                signatures.ravel(), np.arange(len(offsets)) * self.n_hashes
            ),
        }

    def band(self, index: int) -> Column:
        """Return the hash key for one band of ``signature``."""
        band_bytes = 2 * self.rows
        return expr(
            f"xxhash64({index}, substring(signature, {index * band_bytes + 1}, {band_bytes}))"
        )

    def routing_keys(self) -> list[Column]:
        """Return the shuffle keys for signatures. Colliding sets share at least one of them."""
        return [self.band(index) for index in range(self.bands)]

    def completing_keys(self) -> list[Column]:
        """Return the keys that extend a routing key to table keys; standard banding needs none."""
        return []

    def table_keys(
        self, routing_keys: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Return one column of keys for each LSH table that the routing keys map to."""
        return routing_keys[:, None]

    def band_keys(self, prefixes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Return one column of keys per band, each hashing the row's prefix with that band."""
        bands = signatures.reshape(len(signatures), -1, self.rows)
        keys = (
            prefixes[:, None]
            + np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
        )
        for row in range(self.rows):
            keys = mix64(keys ^ bands[:, :, row])
        return keys


def permute_shingles(shingles: np.ndarray, hash_index: int) -> np.ndarray:
    """Apply the permutation that `min_hashes` uses for hash `hash_index` to the shingles."""
    return _odd_halves(shingles) * _hash_multipliers(hash_index + 1)[-1]


def min_hashes(shingles: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return 16 bits of each set's minimum under each of `n_hashes` permutations.

    Large sets are processed in chunks whose minima are merged. An empty set gets all bits set.
    """
    minima = np.full((len(offsets) - 1, n_hashes), ~np.uint32(0))
    multipliers = _hash_multipliers(n_hashes)
    for set_ids, bounds in chunks(offsets):
        values = _odd_halves(shingles[bounds[0] : bounds[-1]])
        starts = bounds[:-1] - bounds[0]
        products = np.empty_like(values)
        chunk_minima = np.empty((n_hashes, len(set_ids)), np.uint32)
        for multiplier, minimum in zip(multipliers, chunk_minima):
            np.multiply(values, multiplier, out=products)
            np.minimum.reduceat(products, starts, out=minimum)
        minima[set_ids] = np.minimum(minima[set_ids], chunk_minima.T)
    return (minima >> 1).astype("<u2")


def _odd_halves(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32).astype(np.uint32) | 1


def _hash_multipliers(n_hashes: int) -> np.ndarray:
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1


def deduplicate_shingle_sets(signatures: DataFrame, first: Column) -> DataFrame:
    """Return a scratch table of distinct ``fingerprint, signature`` with ``copies, first, node``.

    `first` identifies an item and is also its sort key: the smallest value is preferred.
    """
    distinct_sets = signatures.groupBy("fingerprint", "signature").agg(
        count("*").alias("copies"), F.min(first).alias("first")
    )
    return write_scratch_table(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )


def drop_signatures(table: DataFrame) -> DataFrame:
    """Rewrite a scratch table without ``signature``, most of its size, and release the original."""
    without_signatures = write_scratch_table(table.drop("signature"))
    release(table)
    return without_signatures


def find_group_representatives(
    distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each ``fingerprint`` with an exact or near duplicate to its group's ``first`` item."""
    duplicates = write_scratch_table(
        distinct_sets.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint", "first", coalesce("component", "node").alias("component")
        )
    )
    representatives = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(duplicates.drop("first"), representatives, "component").drop(
        "component"
    )


def cluster_candidates(
    distinct_sets: DataFrame, banding: Banding, tiling: TilingConfig
) -> DataFrame:
    """Return a scratch table of ``node, component`` in which near duplicates share a component.

    `distinct_sets` is a materialised table of ``node, signature``. Nodes without a candidate are
    omitted. In a small routing-key bucket, nodes are linked only if their signatures collide and
    pass the prefilter. In a large bucket, all nodes are linked to a hub, which avoids generating
    pairs; verification removes the false positives.
    """
    keyed = distinct_sets.select(
        "node", explode(array(*banding.routing_keys())).alias("group")
    )
    bucketed, buckets = find_multi_row_groups(keyed, F.min("node").alias("hub"))
    is_small = col("n") <= tiling.first_block_members
    colliding_nodes = write_scratch_table(
        bucketed.groupBy("node").agg(
            collect_list(when(is_small, col("group"))).alias("tiles"),
            collect_set(when(~is_small, col("hub"))).alias("hubs"),
        )
    )
    members = (
        distinct_sets.filter(build_bloom_predicate(colliding_nodes, "node"))
        .join(colliding_nodes.filter("size(tiles) > 0").hint("shuffle_hash"), "node")
        .selectExpr("explode(tiles) AS tile", "node AS component", "signature")
    )

    def link_candidates(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
        signatures = _decode_signatures(rows)
        keys = banding.table_keys(_get_tile_ids(rows), signatures)
        return link_buckets(keys, labels, banding.screen(signatures))

    screened_edges = link_tiles(members, link_candidates)
    edges = screened_edges.union(
        colliding_nodes.selectExpr("explode(hubs) AS low", "node AS high")
    )
    clusters = connected_components(edges, tiling.final_edges)
    release(buckets, colliding_nodes, screened_edges)
    return clusters


def verified_components(
    candidates: DataFrame, banding: Banding, tiling: TilingConfig
) -> DataFrame:
    """Return a scratch table of ``node, component`` for nodes with a verified near duplicate.

    `candidates` is the output of `cluster_candidates` plus each node's ``text``. Recomputing these
    few signatures is cheaper than retaining the signatures of the whole corpus.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.append_column(
                "signature", banding.sign_texts(batch["text"])["signature"]
            )

    def link_verified(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
        signatures = _decode_signatures(rows)
        prefilter = banding.screen(signatures)
        shingle_sets = _ShingleSets(rows, banding)

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = prefilter(left, right)
            intersection, union = shingle_sets.overlap(left[passed], right[passed])
            passed[passed] = 100 * intersection >= banding.percent * union
            return passed

        keys = banding.band_keys(_get_tile_ids(rows), signatures)[:, : banding.bands]
        return link_buckets(keys, labels, are_similar)

    def find_prefixes(large_groups: DataFrame) -> DataFrame:
        nodes = large_groups.select("group", "block", "blocks", "node", "text")
        return find_prefix_tokens(
            nodes, lambda block: banding.shingles(block["text"]), banding.percent
        )

    texts = candidates.selectExpr("component AS group", "node", "text")
    schema = "group bigint, node bigint, text binary, signature binary"
    with_signatures = write_scratch_table(texts.mapInArrow(add_signatures, schema))
    members = with_signatures.withColumn("bytes", length("signature") + length("text"))
    components = cluster_within_groups(
        members, link_verified, banding.routing_keys(), tiling, find_prefixes
    )
    release(with_signatures)
    return components


def _get_tile_ids(rows: pa.Table) -> np.ndarray:
    return rows["tile"].to_numpy().view(np.uint64)


def _decode_signatures(rows: pa.Table) -> np.ndarray:
    return to_bytes(rows["signature"])[0].view("<u2").reshape(len(rows), -1)


class _ShingleSets:
    """Full shingle sets for a table of texts, used to compute exact Jaccard similarity."""

    def __init__(self, rows: pa.Table, banding: Banding):
        self._sets = []
        for batch in rebatch_by_text_size(rows.to_batches()):
            shingles, offsets = banding.shingles(batch["text"])
            self._sets += np.split(shingles, offsets[1:-1])
        self._sizes = np.array(list(map(len, self._sets)))

    def overlap(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for each pair of sets."""
        intersection = np.zeros(len(left), np.int64)
        for start, end in pairwise(run_offsets(left).tolist()):
            right_ids, counts = right[start:end], intersection[start:end]
            for lo, hi in iter_chunk_ranges(
                lengths_to_offsets(self._sizes[right_ids]), CHUNK_ITEMS
            ):
                is_member = _membership_mask(
                    self._sets[left[start]], [self._sets[i] for i in right_ids[lo:hi]]
                )
                set_starts = lengths_to_offsets(self._sizes[right_ids[lo:hi]])[:-1]
                counts[lo:hi] = np.add.reduceat(is_member, set_starts, dtype=np.int32)
        return intersection, self._sizes[left] + self._sizes[right] - intersection


def _membership_mask(sorted_set: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Return a mask of which values in the concatenated `sets` occur in `sorted_set`."""
    values = np.concatenate(sets) if len(sets) > 1 else sets[0]
    parts = (
        values[start : start + CHUNK_ITEMS]
        for start in range(0, len(values), CHUNK_ITEMS)
    )
    return np.concatenate(
        [
            sorted_set.take(sorted_set.searchsorted(part), mode="clip") == part
            for part in parts
        ]
    )
