"""Aggregate user rating histories for all slots of a grid at once.

A history lists a user's ratings, each with the count and sum of its movie's ratings. These are
enough to compute the residual after the mean and the movie effect for any regularization strength.
Ratings flagged with `HOLDOUT_FLAG_COLUMN` are only scored and do not contribute to any effect.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, when

from starsift.functions.vectors import sql_double
from starsift.operators.batches import from_matrix
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

HISTORY_COLUMNS = ("rating", "movie_id_n", "movie_id_total")
HOLDOUT_FLAG_COLUMN = "_held"
FOLD_COLUMN = "fold"
# The prediction terms available within a block of users, in fitting order.
MODEL_STAGES = ("mean", "movie_id", "user_id")


def get_fold_column_mapping(fold: int) -> dict[str, str]:
    """Map a fold's suffixed history column names to their base names."""
    return {
        f"{name}_{fold}": name
        for name in (HOLDOUT_FLAG_COLUMN, "movie_id_n", "movie_id_total")
    }


def user_effects_from_history(
    history_col: str, mean_sql: str, lambdas: Sequence[tuple[float, float]]
) -> Column:
    """Compute a user's effect per slot from a short history, without a Python UDF.

    `mean_sql` is a SQL expression for the mean rating. The result is null if the history is null.
    """
    lambdas_sql = ", ".join(
        f"array({', '.join(map(sql_double, pair))})" for pair in lambdas
    )
    rating, n, total = (f"entry.{name}" for name in HISTORY_COLUMNS)
    residual = (
        f"({rating} - ({mean_sql} + ({total} - {n} * {mean_sql}) / ({n} + lams[0])))"
    )
    residual_sum = (
        f"aggregate({history_col}, 0D, (so_far, entry) -> so_far + {residual})"
    )
    effects = f"transform(array({lambdas_sql}), lams -> {residual_sum} / (size({history_col}) + lams[1]))"
    return when(isnotnull(history_col), expr(effects))


@dataclass(frozen=True)
class UserHistoryAggregator:
    """Aggregates residuals over blocks of users, with a (movie, user) pair of `lambdas` per slot.

    User effects are always fitted, but user rows are emitted only if `with_users` is set.
    """

    mean: float
    lambdas: Sequence[tuple[float, float]]
    with_users: bool = True

    @staticmethod
    def schema(dtypes: Mapping[str, str], attributes: Sequence[str]) -> str:
        """Return the output schema of `of_block`, given the types of its input columns."""
        key_fields, entry_fields = (
            ", ".join(f"`{name}` {dtypes[name]}" for name in names)
            for names in (["user_id", *attributes], HISTORY_COLUMNS)
        )
        history_field = f"history array<struct<{entry_fields}>>"
        value_fields = (
            f"n bigint, sums array<double>, {history_field}, has_held boolean"
        )
        return f"{HOLDOUT_FLAG_COLUMN} boolean, _factor string, {key_fields}, {value_fields}"

    def of_block(
        self,
        ratings: pa.Table,
        attributes: Sequence[str],
        busy: Mapping[int, Sequence[float]],
    ) -> pa.Table:
        """Compute partial aggregates for each ``_factor`` from a block of user histories.

        User rows hold ``n`` and either the residual ``sums`` or, if smaller, the ``history``;
        ``has_held`` indicates whether the user had holdout ratings to score. Attribute rows hold
        the ``sums`` of the residuals after the user effects. Rows with a null factor hold the count
        ``n`` per attribute combination. Rows flagged with `HOLDOUT_FLAG_COLUMN` come from
        `_HoldoutResidualAggregator`.

        `busy` maps hot users, whose histories may be incomplete, to their precomputed effects.
        No user rows are emitted for them.
        """
        holdout, ratings = ratings.filter(ratings[HOLDOUT_FLAG_COLUMN]), ratings.filter(
            pc.invert(ratings[HOLDOUT_FLAG_COLUMN])
        )
        user_ids, user_idx = _numbered(ratings["user_id"])
        hot_ids = pa.array(list(busy), user_ids.type)
        hot_matches = pc.index_in(user_ids, hot_ids)
        n = np.bincount(user_idx)
        is_hot = hot_matches.is_valid().to_numpy(zero_copy_only=False)
        hot_effects = np.array(list(busy.values()), float).reshape(
            len(busy), len(self.lambdas)
        )
        hot_idx = hot_matches.drop_null().to_numpy()
        should_emit = ~is_hot & self.with_users
        is_short = (n * len(HISTORY_COLUMNS) < len(self.lambdas)) & should_emit
        is_long = ~is_short & should_emit

        encoded_attrs = {name: _numbered(ratings[name]) for name in attributes}
        sums = {name: [] for name in ("user_id", *attributes)}
        holdout_agg = _HoldoutResidualAggregator(
            holdout, pa.concat_arrays([user_ids, hot_ids]), attributes, self.mean
        )
        for residuals, (movie_lam, user_lam), slot_hot_effects in zip(
            self._residuals(ratings), self.lambdas, hot_effects.T
        ):
            user_sums = np.bincount(user_idx, residuals)
            sums["user_id"].append(user_sums[is_long])
            effects = user_sums / (n + user_lam)
            effects[is_hot] = slot_hot_effects[hot_idx]
            holdout_agg.add_slot(movie_lam, np.append(effects, slot_hot_effects))
            residuals -= effects[user_idx]
            for name, (_, value_idx) in encoded_attrs.items():
                sums[name].append(np.bincount(value_idx, residuals))
        sums = {name: _stack_slots(slots) for name, slots in sums.items()}

        history_idx = np.flatnonzero(is_short[user_idx])
        history_idx = history_idx[np.argsort(user_idx[history_idx], kind="stable")]
        fields = [
            ratings[name].combine_chunks().take(history_idx) for name in HISTORY_COLUMNS
        ]
        offsets = np.append(0, np.cumsum(n[is_short])).astype(np.int32)
        history = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, HISTORY_COLUMNS)
        )
        users = _build_factor_table(
            "user_id",
            user_ids,
            n=n,
            has_held=np.isin(np.arange(len(user_ids)), holdout_agg.user),
        )
        train_tables = [
            users.filter(is_long).append_column("sums", sums["user_id"]),
            users.filter(is_short).append_column("history", history),
            *(
                _build_factor_table(name, values, sums=sums[name])
                for name, (values, _) in encoded_attrs.items()
            ),
            *_count_by_attributes(ratings, attributes),
        ]
        tables = [
            *_add_holdout_flag(train_tables, False),
            *_add_holdout_flag(holdout_agg.parts(), True),
        ]
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def of_fold(
        self,
        ratings: pa.Table,
        fold: int,
        attributes: Sequence[str],
        busy: Mapping[int, Sequence[float]],
    ) -> pa.Table:
        """Run `of_block` on one fold's columns (see `get_fold_column_mapping`) and add ``fold``."""
        result = self.of_block(
            ratings.rename_columns(get_fold_column_mapping(fold)), attributes, busy
        )
        return result.append_column(
            FOLD_COLUMN, pa.repeat(pa.scalar(fold, pa.int32()), len(result))
        )

    def _residuals(self, ratings: pa.Table) -> Iterator[np.ndarray]:
        rating, n, total = (ratings[name].to_numpy() for name in HISTORY_COLUMNS)
        excess = total - n * self.mean
        return (
            rating - (self.mean + excess / (n + movie_lam))
            for movie_lam, _ in self.lambdas
        )


class _HoldoutResidualAggregator:
    """Aggregates a block's holdout residuals after the mean, movie effects and user effects."""

    def __init__(
        self, holdout: pa.Table, users: pa.Array, attributes: Sequence[str], mean: float
    ):
        user_idx = pc.index_in(holdout["user_id"], users, skip_nulls=True)
        is_known = pc.and_(user_idx.is_valid(), holdout["movie_id_n"].is_valid())
        is_scored = pc.and_(is_known, holdout["rating"].is_valid())
        self.user = user_idx.filter(is_scored).to_numpy()
        self._rows = holdout.filter(is_scored)
        self._n_held = len(holdout)
        self._mean = mean
        self._numbered = {name: _numbered(self._rows[name]) for name in attributes}
        self._squares = []
        self._sums = {name: [] for name in attributes}

    def add_slot(self, movie_lam: float, user_effects: np.ndarray) -> None:
        """Accumulate the errors of the next slot, given one effect for each of the `users`."""
        rating, n, total = (self._rows[name].to_numpy() for name in HISTORY_COLUMNS)
        movie_prediction = self._mean + (total - n * self._mean) / (n + movie_lam)
        predictions = (
            self._mean,
            movie_prediction,
            movie_prediction + user_effects[self.user],
        )
        errors = [rating - prediction for prediction in predictions]
        self._squares.append([np.sum(stage_errors**2) for stage_errors in errors])
        for name, (_, value_idx) in self._numbered.items():
            self._sums[name].append(np.bincount(value_idx, errors[-1]))

    def parts(self) -> Iterator[pa.Table]:
        """Yield partial aggregates that can be summed across blocks.

        Each of the `MODEL_STAGES` has a row with the ``sums`` of squared errors after that stage.
        Its ``n`` counts the scored ratings, except for the mean stage, where it counts all holdout
        ratings. Attribute rows have the same layout as for the training data.
        """
        if not self._n_held:
            return
        counts = [self._n_held, len(self._rows), len(self._rows)]
        yield pa.table(
            {"_factor": MODEL_STAGES, "n": counts, "sums": _stack_slots(self._squares)}
        )
        for name, (values, _) in self._numbered.items():
            yield _build_factor_table(name, values, sums=_stack_slots(self._sums[name]))
        yield from _count_by_attributes(self._rows, list(self._numbered))


def _stack_slots(slots: Sequence[Sequence[float]]) -> pa.Array:
    return from_matrix(np.stack(slots, axis=1, dtype=float))


def _count_by_attributes(
    ratings: pa.Table, attributes: Sequence[str]
) -> Iterator[pa.Table]:
    if attributes:
        grouped = ratings.group_by(list(attributes), use_threads=False)
        yield grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})


def _add_holdout_flag(tables: Iterable[pa.Table], is_holdout: bool) -> list[pa.Table]:
    return [
        table.append_column(HOLDOUT_FLAG_COLUMN, pa.repeat(is_holdout, len(table)))
        for table in tables
    ]


def _numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column into its distinct values (including null) and per-row indices."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def _build_factor_table(factor: str, values: pa.Array, **columns) -> pa.Table:
    return pa.table(
        {"_factor": pa.repeat(factor, len(values)), factor: values, **columns}
    )
