"""End-to-end analysis job, from zip archives or text files to model comparison."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starsift.jobs.ingest import load_archives, build_text_tables
from starsift.jobs.modelling import comparison_tables, rank_models
from starsift.jobs.prepare import prepare_split, verify_split
from starsift.jobs.profile import profile_training
from starsift.models.comparison import REGULARIZED_MODEL_NO
from starsift.models.tuning import get_best_candidate
from starsift.operators.features import FEATURE_COLUMNS, add_date_columns
from starsift.operators.holdout import DEFAULT_SEED, DEFAULT_SHARE
from starsift.operators.split import Split, split_ratings
from starsift.session import run_concurrently
from starsift.sources.archives import compute_folder_fingerprint
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import Version, find_latest_version, publish

log = logging.getLogger(__name__)


def analyse_archives(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the ``ingest``, ``split``, ``profile`` and ``models`` stages under `output`.

    Returns the leaderboard, with the best regularization strength and the train and validation row
    counts. Each stage records its input lineage. A restart skips stages whose input is unchanged,
    and reruns every stage downstream of a change to the archives, `share` or `seed`.
    """
    run_stage = partial(_run_stage_if_needed, spark, output)
    input_fingerprint = compute_folder_fingerprint(spark, archive_folder)
    ingested = run_stage(
        "ingest", input_fingerprint, partial(load_archives, spark, archive_folder)
    )
    ratings = ingested.read("ratings").drop("archive_id")
    split = run_stage(
        "split",
        f"{ingested.name}-{share}-{seed}",
        partial(prepare_split, ratings, None, share=share, seed=seed),
    )
    downstream_jobs = {"profile": profile_training, "models": rank_models}
    results = run_concurrently(
        spark,
        {
            name: partial(
                run_stage, name, split.name, partial(job, spark, split.folder)
            )
            for name, job in downstream_jobs.items()
        },
    )
    return _build_leaderboard(split, results["models"])


@scratch_scope()
def analyse_text_files(
    spark: SparkSession,
    rating_folder: str,
    movie_folder: str,
    output: str,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> Version:
    """Build and store a train/validation split from text files, and compare the six models on it.

    Publishes the ``train`` and ``validation`` feature tables, which retain ``ts``, along with
    ``leaderboard``, ``sweep``, ``rejected_lines`` and ``repeated_movies``.
    """
    tables = build_text_tables(spark, rating_folder, movie_folder)
    ratings = materialize(tables.pop("ratings"))
    columns = list(
        dict.fromkeys(["user_id", "movie_id", "rating", "ts", *FEATURE_COLUMNS])
    )
    split = split_ratings(ratings, share, seed).map(
        lambda df: add_date_columns(df).select(columns)
    )
    with publish(spark, output) as version:
        stored_tables = version.write_all(split.tables() | tables)
        stored_split = Split(stored_tables["train"], stored_tables["validation"])
        verify_split(ratings, stored_split)
        version.write_all(comparison_tables(stored_split))
    return version


def _run_stage_if_needed(
    spark: SparkSession,
    output: str,
    stage: str,
    source: str,
    job: Callable[[str], Version],
) -> Version:
    folder = f"{output}/{stage}"
    lineage_marker = f"MADE_FROM-{source}"
    version = find_latest_version(spark, folder)
    if version and version.is_marked(lineage_marker):
        log.info("stage %s is up to date in %s", stage, version.path)
        return version
    version = job(folder)
    version.mark(lineage_marker)
    return version


def _build_leaderboard(split: Version, models: Version) -> DataFrame:
    best = get_best_candidate(models.read("sweep"))
    lam = lit(best.lam if best else None).cast("double")
    row_counts = {
        f"{name}_rows": split.read(name).count() for name in ("train", "validation")
    }
    return (
        models.read("leaderboard")
        .withColumn("lam", when(col("model_no") == REGULARIZED_MODEL_NO, lam))
        .withColumns(
            {name: lit(count).cast("bigint") for name, count in row_counts.items()}
        )
    )
