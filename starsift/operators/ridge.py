"""Distributed ridge regression on tag sets, with one effect per tag for any vocabulary size.

The normal equations are solved by the conjugate gradient method, with its vectors stored as columns
of a DataFrame with one row per tag. Each iteration scans the distinct tag sets, so tag pairs are
never generated.

Only the submatrix for the highest-weight tags, the *head*, is collected to the driver. It is solved
exactly and used as a preconditioner, so a vocabulary that fits in the head converges in one
iteration, and rare tags add only a few more.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starsift.functions.statistics import sums
from starsift.functions.vectors import array_of, sql_double
from starsift.operators.batches import sum_over_batches
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.ranking import top_k
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import materialize, release, row_count, totals

register_pickle_by_value(__name__)

# The head matrix takes 2 MB at this size. Results do not depend on this value.
HEAD_TAGS = 512

_TOLERANCE = 1e-7
_SQUARED_RESIDUAL_SQL = "coalesce(sum(residual * residual), 0D)"
_TAIL_SQUARED_NORM_SQL = "sum(if(place IS NULL, residual * residual / diagonal, 0D))"
_CURVATURE_SQL = "sum(direction * moved)"


def fit_ridge_effects(
    df: DataFrame, lam: float, head_tags: int = HEAD_TAGS
) -> DataFrame:
    """Fit an ``effect`` per ``tag`` from rows with distinct ``tags``, a ``weight`` and a ``target``.

    A row's prediction is the sum of its tags' effects. The fit minimises the weighted squared error
    plus `lam` times the sum of squared effects. Rows without tags are ignored.
    """
    if lam <= 0:
        raise ValueError("the effects have no unique solution without shrinkage")
    if head_tags < 1:
        raise ValueError(f"the head must have room for a tag, not {head_tags}")
    equations = _NormalEquations(df, lam, head_tags)
    # All eigenvalues are at least lam, so this residual tolerance bounds the error in the effects.
    solution_df = _solve_conjugate_gradient(equations, lam * _TOLERANCE)
    equations.release()
    return solution_df.select("tag", "effect")


class _NormalEquations:
    """One equation per tag, stored as distinct tag sets with summed weights and weighted targets."""

    def __init__(self, df: DataFrame, lam: float, head_tags: int):
        self._lam = lam
        self._sets = materialize(
            df.groupBy(sort_array("tags").alias("tags"))
            .agg(*sums("weight"), expr("sum(weight * target) AS pull"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        self._entries = self._sets.withColumn("tag", explode("tags")).drop("tags")
        grouped_by_tag = self._entries.groupBy("tag")
        self._tags = materialize(
            grouped_by_tag.agg(count("*").alias("n"), *sums("weight", "pull"))
        )
        top_tags_df = top_k(self._tags, [desc("weight"), "tag"], head_tags)
        self._head = materialize(top_tags_df.selectExpr("tag", "rank - 1 AS place"))
        self._hot = HotKeyDetector(self._entries, {"tag": self._tags})

    def unsolved(self) -> DataFrame:
        """Return each tag's head index (``place``), ``diagonal`` and ``residual`` at zero effects."""
        diagonal = (col("weight") + self._lam).alias("diagonal")
        indexed_df = lookup_join(self._tags, self._head, "tag")
        return indexed_df.select(
            "tag", "place", diagonal, col("pull").alias("residual")
        )

    def head_matrix(self) -> np.ndarray:
        """Return the submatrix for the head tags, indexed by ``place``."""
        n_head = row_count(self._head)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            multi_hot = np.zeros((len(batch), n_head))
            tag_indices = batch["places"]
            multi_hot[
                pc.list_parent_indices(tag_indices).to_numpy(),
                tag_indices.flatten().to_numpy(),
            ] = 1
            return multi_hot.T * batch["weight"].to_numpy() @ multi_hot

        tag_sets_df = (
            lookup_join(self._entries, self._head, "tag", "inner", hot=self._hot)
            .groupBy("set_id", "weight")
            .agg(collect_list("place").alias("places"))
        )
        return sum_over_batches(
            tag_sets_df, compute_gram_matrix, (n_head, n_head)
        ) + self._lam * np.eye(n_head)

    def multiply(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``moved``, the product of the full matrix and the ``direction`` column."""
        per_set_df = (
            lookup_join(
                self._entries,
                vectors_df.select("tag", "direction"),
                "tag",
                hot=self._hot,
            )
            .groupBy("set_id")
            .agg(expr("sum(weight * direction) AS moved"))
        )
        per_tag_df = (
            self._sets.join(per_set_df.hint("merge"), "set_id")
            .select(explode("tags").alias("tag"), "moved")
            .groupBy("tag")
            .agg(*sums("moved"))
        )
        regularized_product = col("moved") + self._lam * col("direction")
        return vectors_df.join(per_tag_df.hint("merge"), "tag").withColumn(
            "moved", regularized_product
        )

    def release(self) -> None:
        release(self._sets, self._tags, self._head)


def _solve_conjugate_gradient(
    equations: _NormalEquations, tolerance: float
) -> DataFrame:
    """Iterate until the residual norm is within `tolerance`; return the materialized effects."""
    head_matrix = equations.head_matrix()
    rho = math.inf
    norm_exprs = [_SQUARED_RESIDUAL_SQL, _TAIL_SQUARED_NORM_SQL]
    zeros = dict.fromkeys(("effect", "direction"), lit(0.0))
    vectors_df = materialize(equations.unsolved().withColumns(zeros), noting=norm_exprs)
    while totals(vectors_df, _SQUARED_RESIDUAL_SQL)[0] > tolerance**2:
        head_table = (
            vectors_df.filter("place IS NOT NULL").select("place", "residual").toArrow()
        )
        head_residual = head_table.sort_by("place")["residual"].to_numpy()
        head_solution = np.linalg.solve(head_matrix, head_residual)
        prev_rho = rho
        rho = (
            float(head_residual @ head_solution)
            + totals(vectors_df, _TAIL_SQUARED_NORM_SQL)[0]
        )
        head_preconditioned = get(array_of(map(sql_double, head_solution)), "place")
        preconditioned = coalesce(
            head_preconditioned, col("residual") / col("diagonal")
        )

        direction_df = vectors_df.withColumn(
            "direction", preconditioned + rho / prev_rho * col("direction")
        )
        product_df = materialize(
            equations.multiply(direction_df), noting=[_CURVATURE_SQL]
        )
        release(vectors_df)
        step_size = rho / totals(product_df, _CURVATURE_SQL)[0]
        updates = {
            "effect": col("effect") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("moved"),
        }
        vectors_df = materialize(
            product_df.withColumns(updates).drop("moved"), noting=norm_exprs
        )
        release(product_df)
    return vectors_df
