"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are unigrams and bigrams of both words and word shapes. Shape features let a few examples
of all-caps text, symbol noise or repeated words generalise across vocabularies.

Shards of the examples are trained in parallel with follow-the-regularised-leader updates (McMahan
et al. 2013), and their weights are averaged (Mann et al. 2009).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    xxhash64,
)

from starsift.llm.arrays import run_offsets, rebatch_by_text_size
from starsift.llm.corpus import (
    freeing_shuffles,
    select_texts_with_id,
    write_scratch_table,
    encode_utf8,
)
from starsift.llm.words import GOLDEN_GAMMA, Words, mix64, compute_rolling_hashes
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

THRESHOLD = 0.5
FEATURE_BITS = 20

_SHARD_BYTES = 16 << 20
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most `max_examples` labelled ids, sampled by hash.

    `alpha` and `beta` set the per-coordinate learning rate; `l1` and `l2` set the regularisation.
    """

    max_examples: int = 32_768
    shard_examples: int = 4096
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a weight for each of the ``2 ** FEATURE_BITS`` hashed features (8 MB)."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Null and blank texts are scored on length alone. Texts of any length are processed in full,
        using about 100 MB of memory in addition to the text itself.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([self.chances(batch["text"]) for batch in batches])
            )

        return predict_probability(encode_utf8(text))

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of the dot product of each text's sparse features and the weights."""
        offsets, features, values = extract_text_features(texts)
        return _sigmoid(np.add.reduceat(self.weights[features] * values, offsets[:-1]))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return rows scoring at least `threshold` unchanged, including duplicates and null ids."""
        return docs.filter(self.score("text") >= threshold)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict which texts in `docs` have a ``quality`` of 1 in `labels`.

    Labels other than 0 and 1, or without a matching document, are ignored. Multiple labels for one
    id are averaged, and identical rows are deduplicated. With no examples, every text scores 0.5.
    """
    texts = select_texts_with_id(docs)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    examples = write_scratch_table(
        texts.join(broadcast(sampled_labels), "doc_id").distinct()
    )
    n_examples, total_size = examples.agg(count("*"), F.sum(length("text"))).first()
    n_shards = math.ceil(
        max(1, n_examples / training.shard_examples, (total_size or 0) / _SHARD_BYTES)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = follow_regularised_leader(shard.sort_by("draw"), training)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    weight_sums_df = (
        examples.withColumn("draw", xxhash64("doc_id", "text"))
        .withColumn("shard", pmod("draw", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
    )
    with freeing_shuffles(docs.sparkSession):
        weight_sums = weight_sums_df.toArrow()
    release(examples)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(weights)


def follow_regularised_leader(
    examples: pa.Table, training: TrainingConfig
) -> np.ndarray:
    """Fit weights to a table of ``text, label`` with FTRL-Proximal, one example at a time."""
    linear_terms, squared_grad_sums = np.zeros((2, 1 << FEATURE_BITS))

    def compute_weights(
        linear_terms: np.ndarray, squared_grad_sums: np.ndarray
    ) -> np.ndarray:
        curvature = (
            training.beta + np.sqrt(squared_grad_sums)
        ) / training.alpha + training.l2
        return (
            np.clip(linear_terms, -training.l1, training.l1) - linear_terms
        ) / curvature

    for features, values, label in (
        list(_iter_sparse_examples(examples)) * training.epochs
    ):
        old_linear = linear_terms[features]
        old_squared = squared_grad_sums[features]
        weights = compute_weights(old_linear, old_squared)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_squared = old_squared + gradient**2
        sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / training.alpha
        linear_terms[features], squared_grad_sums[features] = (
            old_linear + gradient - sigma * weights,
            new_squared,
        )
    return compute_weights(linear_terms, squared_grad_sums)


def _iter_sparse_examples(
    examples: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    for batch in rebatch_by_text_size(examples.to_batches()):
        offsets, features, values = extract_text_features(batch["text"])
        split_points = offsets[1:-1]
        yield from zip(
            np.split(features, split_points),
            np.split(values, split_points),
            batch["label"].to_pylist(),
        )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in CSR format, as offsets, feature indices and values.

    An n-gram's value is the square root of its count over the word count, which makes long and
    short texts comparable. Every text also has a bias feature and a log-scale length feature.
    """
    keys, counts, n_words = _count_ngrams(texts)
    # The lowest feature indices are reserved for the bias and the length buckets.
    bias_keys = np.arange(len(n_words)) << FEATURE_BITS
    reserved_keys = np.stack(
        [bias_keys, bias_keys + 1 + np.frexp(n_words)[1]], axis=1
    ).ravel()
    values = np.sqrt(counts / n_words[keys >> FEATURE_BITS]).astype(np.float32)
    positions = keys.searchsorted(reserved_keys)
    keys = np.insert(keys, positions, reserved_keys)
    values = np.insert(values, positions, 1)
    features = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return run_offsets(keys >> FEATURE_BITS), features, values


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return sorted packed (text, feature) keys, n-gram counts per key and word counts per text.

    Chunks are counted and merged incrementally, so even a long text needs at most 2 ** 20 keys.
    """
    keys = counts = None
    n_words = 0
    word_buffer = np.zeros((3, 0), np.uint64)
    for words in Words.in_chunks(texts):
        chunk_data = np.stack(
            [words.owners().view(np.uint64), words.hashes(), _word_byte_classes(words)]
        )
        n_overlap = word_buffer[:, -2:].shape[1]
        word_buffer = np.hstack([word_buffer[:, -2:], chunk_data])
        chunk_keys = np.sort(_ngram_cells(*word_buffer, n_overlap))
        key_offsets = run_offsets(chunk_keys)
        if keys is None:
            keys = chunk_keys[key_offsets[:-1]]
            counts = np.diff(key_offsets)
        else:
            keys, counts = _merge_counts(
                keys, counts, chunk_keys[key_offsets[:-1]], np.diff(key_offsets)
            )
        n_words += np.diff(words.offsets)
    return keys, counts, n_words


def _ngram_cells(
    text_indices: np.ndarray,
    hashes: np.ndarray,
    byte_classes: np.ndarray,
    n_overlap: int,
) -> np.ndarray:
    """Return the packed (text, feature) key of each n-gram ending after the first `n_overlap` words.

    A word's shape consists of its `byte_classes` and whether it repeats the previous word.
    """
    is_bigram = text_indices[1:] == text_indices[:-1]
    repeats_previous = np.zeros(len(hashes), np.uint64)
    repeats_previous[1:] = is_bigram & (hashes[1:] == hashes[:-1])
    is_bigram[: max(n_overlap - 1, 0)] = False
    ngrams = []
    for unigrams in (
        hashes,
        mix64((repeats_previous << 24 | byte_classes) + GOLDEN_GAMMA),
    ):
        ngrams.append((text_indices[n_overlap:], unigrams[n_overlap:]))
        ngrams.append(
            (
                text_indices[1:][is_bigram],
                compute_rolling_hashes(unigrams, 2)[is_bigram],
            )
        )
    keys = [
        text_index << FEATURE_BITS | (ngram_hash >> 64 - FEATURE_BITS).clip(64)
        for text_index, ngram_hash in ngrams
    ]
    return np.concatenate(keys).view(np.int64)


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.append(keys, other_keys)
    counts = np.append(counts, other_counts)
    order = keys.argsort(kind="stable")
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _word_byte_classes(words: Words) -> np.ndarray:
    """Return the packed character classes of each word's first, middle and last byte."""
    byte_classes = np.zeros(len(words.starts), np.uint64)
    for positions in (words.starts, (words.starts + words.ends) >> 1, words.ends - 1):
        byte_classes = byte_classes << 8 | _BYTE_CLASSES[words.data[positions]]
    return byte_classes


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
