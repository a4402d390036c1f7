"""Retrain the additive model with feed events and promote it only if it beats the live model."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit, struct

from starsift.jobs.modelling import store_model
from starsift.models.bias import DEFAULT_LAMBDA, BiasModel
from starsift.models.fitting import fit_bias_model
from starsift.models.folds import build_folds
from starsift.models.tuning import get_best_candidate, sweep_lambdas
from starsift.operators.ranking import add_cumulative_position
from starsift.operators.split import split_ratings
from starsift.operators.stacking import create_single_row_df, union_with_label
from starsift.sources.feed import rejection_reason
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import Version, get_latest_version, publish

# The most recent 1 / HOLDOUT_DIVISOR of the events (rounded up) is held out for evaluation.
HOLDOUT_DIVISOR = 10
_DECIMALS = 9


@scratch_scope()
def retrain_and_promote(
    ratings: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    model_folder: str,
    output: str,
) -> Version:
    """Compare a retuned challenger with the live model on a holdout of the latest valid events.

    The challenger is trained on `ratings` plus the remaining events and saved to ``candidates``
    under `output`. Both models are evaluated on the holdout events that the live model can score.
    The ``comparison`` table is published to ``decisions`` before a better challenger is promoted.
    """
    spark = ratings.sparkSession
    events = _with_holdout_flag(feed)
    train = ratings.unionByName(events.filter("NOT is_trial").select(ratings.columns))
    challenger = _tune_and_refit(train, movies)
    versions = {
        "current": get_latest_version(spark, model_folder),
        "retrained": store_model(spark, challenger, f"{output}/candidates"),
    }
    models = {name: BiasModel.load(version) for name, version in versions.items()}

    holdout = materialize(events.filter("is_trial").select(ratings.columns))
    scored = materialize(
        models["current"].score(holdout).selectExpr("*", "status = 'ok' AS counts")
    )
    metrics = {
        "current": _compute_holdout_metrics(scored),
        "retrained": _evaluate_model(
            models["retrained"], scored.drop("status", "prediction")
        ),
    }
    old_rmse, new_rmse = (metrics[name].rmse for name in ("current", "retrained"))
    is_better = None not in (old_rmse, new_rmse) and round(new_rmse, _DECIMALS) < round(
        old_rmse, _DECIMALS
    )
    comparison = {
        name: create_single_row_df(
            spark,
            lam=float(model.lam),
            n_train=lit(model.n).cast("bigint"),
            n_trial=lit(metrics[name].n_trial).cast("bigint"),
            n_covered=lit(metrics[name].n_covered).cast("bigint"),
            rmse=lit(metrics[name].rmse).cast("double"),
            is_live=is_better == (name == "retrained"),
            model_path=versions[name].path,
        )
        for name, model in models.items()
    }
    with publish(spark, f"{output}/decisions") as decision:
        decision.write("comparison", union_with_label("candidate", comparison))
    if is_better:
        store_model(spark, models["retrained"], model_folder)
    return decision


def _tune_and_refit(ratings: DataFrame, movies: DataFrame) -> BiasModel:
    """Tune lambda on a validation split, then refit on all ratings, reusing the same aggregates."""
    split = split_ratings(ratings)
    folds = build_folds(
        union_with_label("fold", {1: split.train, 0: split.validation}), movies, count=1
    )
    best = get_best_candidate(sweep_lambdas(folds).errors)
    return fit_bias_model(
        ratings, best.lam if best else DEFAULT_LAMBDA, tally=folds.tally
    )


def _with_holdout_flag(feed: DataFrame) -> DataFrame:
    events = feed.filter(rejection_reason().isNull()).dropDuplicates(["event_id"])
    events = materialize(events, compact=True)
    order_cols = ["received_at", "event_id"]
    cutoff = expr(
        f"group_size - (group_size + {HOLDOUT_DIVISOR - 1}) DIV {HOLDOUT_DIVISOR}"
    )
    cutoff_event = add_cumulative_position(
        events.select(order_cols),
        [],
        order_cols,
        wanted=lambda start, end: (start <= cutoff) & (cutoff < end),
    )
    holdout_start = materialize(cutoff_event).select(struct(*order_cols)).scalar()
    return events.withColumn("is_trial", struct(*order_cols) >= holdout_start)


def _evaluate_model(model: BiasModel, holdout: DataFrame) -> Row:
    return _compute_holdout_metrics(model.score(holdout))


def _compute_holdout_metrics(scored: DataFrame) -> Row:
    errors = scored.withColumn("error", expr("if(counts, rating - prediction, NULL)"))
    return errors.selectExpr(
        "count(*) AS n_trial",
        "count_if(status = 'ok') AS n_covered",
        "sqrt(avg(error * error)) AS rmse",
    ).first()
