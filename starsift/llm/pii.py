"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Detection uses only built-in Spark functions and no shuffle. The trees are compiled to Spark SQL.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    decode,
    encode,
    exists,
    expr,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.llm.boosting import (
    BoostingConfig,
    Tree,
    fit_boosted_trees,
    fit_platt_scaling,
    find_min_cost_threshold,
    sigmoid,
)
from starsift.llm.corpus import write_scratch_table
from starsift.llm.matching import bind_once, prefix_scan
from starsift.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    FEATURES,
    AMBIGUOUS_GENERATORS,
    features,
    generate_candidates,
)
from starsift.operators.stacking import create_single_row_df
from starsift.storage.scratch import release
from starsift.storage.versions import Version

KINDS = tuple(
    generator.kind for generator in (*HIGH_CONFIDENCE_GENERATORS, *AMBIGUOUS_GENERATORS)
)
MAX_EXAMPLES = 100_000
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
MISS_COST = 3.0

_CALIBRATE_EVERY = 3
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """A PII classifier with boosted `trees`, Platt scaling parameters and per-kind `thresholds`."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the detected PII ``spans`` and the ``redacted`` text for each row.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``chance``,
        the probability that it is PII. Spans are sorted by start and then in `KINDS` order. All
        spans from `HIGH_CONFIDENCE_GENERATORS` are returned, even if they overlap. Any other span
        must meet the threshold for its kind and not be contained in another selected span; for
        identical ranges, the most probable is kept. In the redacted text, each group of overlapping
        spans is replaced by a placeholder for its first kind, such as ``<email>``.

        Rows are processed independently, including duplicates and rows with a null id. A null text
        yields no spans and an empty string. All spans of one text must fit in executor memory.
        """
        text = coalesce("text", lit(""))
        candidates_df = docs.select(
            "doc_id",
            text.alias("text"),
            _with_features(generate_candidates(text, AMBIGUOUS_GENERATORS)).alias(
                "candidates"
            ),
        )
        high_confidence_spans = transform(
            generate_candidates(col("text"), HIGH_CONFIDENCE_GENERATORS),
            lambda span: _span_with_probability(span, lit(1.0)),
        )
        spans_df = candidates_df.select(
            "doc_id",
            "text",
            _resolve_overlaps(concat(high_confidence_spans, self._chosen())),
        )
        return spans_df.toDF("doc_id", "text", "spans").select(
            "doc_id", "spans", _redact(col("text"), col("spans")).alias("redacted")
        )

    def save(self, version: Version) -> None:
        """Write the feature names and the JSON-serialised model to the ``pii_model`` table."""
        content = {"features": list(FEATURES), "model": json.dumps(asdict(self))}
        version.write("pii_model", create_single_row_df(version.spark, **content))

    @classmethod
    def load(cls, version: Version) -> "PiiModel":
        """Load a model written by `save`. It must have been trained on the current `FEATURES`."""
        row = version.read("pii_model").first()
        if tuple(row.features) != FEATURES:
            raise ValueError(
                f"the model in {version.path} was trained on other features"
            )

        def deserialize_tree(fields: dict) -> Tree | dict:
            return Tree(**fields) if "limit" in fields else fields

        return cls(**json.loads(row.model, object_hook=deserialize_tree))

    def _chosen(self) -> Column:
        margin = " + ".join(tree.sql("candidate.features") for tree in self.trees)
        log_odds = f"{self.slope!r}D * ({margin}) + {self.intercept!r}D"
        probabilities = expr(
            f"transform(candidates, candidate -> 1 / (1 + exp(-({log_odds}))))"
        )
        threshold_map = create_map(
            *(lit(part) for pair in self.thresholds.items() for part in pair)
        )
        scored_spans = zip_with("candidates", probabilities, _span_with_probability)
        return F.filter(
            scored_spans, lambda span: span["chance"] >= threshold_map[span["kind"]]
        )


def train_pii_model(
    annotated: DataFrame,
    miss_cost: float = MISS_COST,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> PiiModel:
    """Train a model on rows of ``text`` and annotated PII ``spans`` with ``kind, start, end``.

    A candidate is positive if an annotated span of the same kind contains it; null ``spans`` are
    treated as empty. Candidates are aggregated by feature vector, and at most `max_examples` groups
    are sampled by hash. A third of the texts is held out to calibrate probabilities and choose the
    threshold for each kind. With no training examples, every candidate has a probability of 0.5.
    """
    texts = write_scratch_table(annotated.select("text", "spans"))
    candidates = texts.select(
        (pmod(xxhash64("text"), lit(_CALIBRATE_EVERY)) == 0).alias("calibrates"),
        inline(
            _label_candidates(
                _with_features(generate_candidates(col("text"), AMBIGUOUS_GENERATORS)),
                col("spans"),
            )
        ),
    )
    examples = (
        candidates.groupBy("calibrates", "features")
        .agg(count_if("is_right"), count_if(~col("is_right")))
        .orderBy(xxhash64("calibrates", "features"))
        .take(max_examples)
    )
    release(texts)
    dataset = np.array([[*row[2:], row[0], *row[1]] for row in examples], np.int64)
    dataset = dataset.reshape(-1, 3 + len(FEATURES))
    train = dataset[dataset[:, 2] == 0]
    holdout = dataset[dataset[:, 2] == 1]

    trees = fit_boosted_trees(train[:, 3:], *train[:, :2].T, boosting)
    margins = sum(
        (tree.predict(holdout[:, 3:]) for tree in trees), np.zeros(len(holdout))
    )
    slope, intercept = fit_platt_scaling(margins, *holdout[:, :2].T)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in (generator.kind for generator in AMBIGUOUS_GENERATORS):
        kind_mask = holdout[:, 3 + FEATURES.index(kind)] == 1
        thresholds[kind] = find_min_cost_threshold(
            probabilities[kind_mask], *holdout[kind_mask, :2].T, miss_cost
        )
    return PiiModel(trees, slope, intercept, thresholds)


def is_certain(span: Column) -> Column:
    """Return whether the span's kind comes from one of the `HIGH_CONFIDENCE_GENERATORS`."""
    return span["kind"].isin(
        [generator.kind for generator in HIGH_CONFIDENCE_GENERATORS]
    )


def _span_fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def _span_with_probability(span: Column, chance: Column) -> Column:
    return struct(*_span_fields(span), chance.alias("chance"))


def _with_features(spans: Column) -> Column:
    return transform(
        spans, lambda s: struct(*_span_fields(s), features(s).alias("features"))
    )


def _label_candidates(candidates: Column, annotated_spans: Column) -> Column:
    def add_label(candidate: Column) -> Column:
        def matches_candidate(span: Column) -> Column:
            contains_candidate = (span["start"] <= candidate["start"]) & (
                candidate["end"] <= span["end"]
            )
            return contains_candidate & (span["kind"] == candidate["kind"])

        is_positive = coalesce(exists(annotated_spans, matches_candidate), lit(False))
        return candidate.withField("is_right", is_positive)

    return transform(candidates, add_label)


def _sort_spans(spans: Column, key_fn) -> Column:
    keyed_spans = transform(
        spans, lambda span: struct(*key_fn(span), span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _resolve_overlaps(spans: Column) -> Column:
    """Drop ambiguous spans contained in another span, and sort the rest by start and kind."""

    def drop_contained(spans: Column) -> Column:
        def keep_or_null(span: Column, prev_max_end: Column) -> Column:
            return when(is_certain(span) | (span["end"] > prev_max_end), span)

        return array_compact(zip_with(spans, _running_max_end(spans), keep_or_null))

    def kind_rank(span: Column) -> Column:
        return array_position(lit(list(KINDS)), span["kind"])

    sorted_spans = _sort_spans(
        spans, lambda s: (s["start"], -s["end"], -s["chance"], kind_rank(s))
    )
    return _sort_spans(
        bind_once(sorted_spans, drop_contained), lambda s: (s["start"], kind_rank(s))
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a ``<kind>`` placeholder.

    UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned for every segment.
    """

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def build_segment(prev_max_end: Column, span: Column) -> Column:
            gap_size = (
                coalesce(4 * span["start"], length(utf32_bytes)) - 4 * prev_max_end
            )
            gap_bytes = concat(
                lit(_BYTE_ORDER_MARK),
                substring(utf32_bytes, 4 * prev_max_end + 1, gap_size),
            )
            placeholder = concat(lit("<"), span["kind"], lit(">"))
            return when(
                gap_size >= 0, concat_ws("", decode(gap_bytes, "UTF-32"), placeholder)
            )

        return array_join(zip_with(_running_max_end(spans), spans, build_segment), "")

    return when(
        size(spans) > 0, bind_once(encode(text, "UTF-32"), build_redacted_text)
    ).otherwise(text)
