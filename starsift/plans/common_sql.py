"""DuckDB SQL fragments shared by the reference queries.

Reference SQL favours clarity over performance, using whole-table windows and joins that would not
scale. It only runs on test data, to verify the Spark jobs.
"""

_YEAR_TEXT = "right(left(title, length(title) - 1), 4)"
RELEASE_YEAR = (
    f"CASE WHEN regexp_full_match({_YEAR_TEXT}, ' *[+-]?[0-9]+ *')"
    f" THEN CAST(trim({_YEAR_TEXT}, ' ') AS INTEGER) END"
)
RATING_DATE = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"
RATING_YEAR = f"CAST(year({RATING_DATE}) AS INTEGER)"
RATING_MONTH = f"CAST(month({RATING_DATE}) AS INTEGER)"
FEATURES = (
    f"title, genres, {RATING_YEAR} AS rating_year, {RATING_MONTH} AS rating_month,"
    f" {RELEASE_YEAR} AS release_year"
)
SUMMARY_AGGREGATES = (
    "count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating"
)
ALL_LAMBDAS = "SELECT CAST(range AS DOUBLE) / 4 AS lam FROM range(41)"

FEATURES_CTE = f"""featured AS (
    SELECT user_id, movie_id, rating, ts, {FEATURES}
    FROM ratings LEFT JOIN movies USING (movie_id))"""

MOVIE_GENRES_CTE = """movie_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""

VALID_EVENTS_CTE = """valid_events AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, ts FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))"""


def build_split_ctes(source: str, seed: int = 1, prefix: str = "") -> str:
    """Build the ``flagged``, ``labelled``, ``train`` and ``validation`` CTEs under `prefix`."""
    return f"""
    {prefix}cuts AS (
        SELECT DISTINCT cut
        FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75, 1])) AS cut FROM {source})
        WHERE cut > (SELECT min(rating) FROM {source})),
    {prefix}stratified AS (
        SELECT *, CAST((SELECT count(*) FROM {prefix}cuts WHERE cut < rating) AS INTEGER) AS stratum
        FROM {source}),
    {prefix}flagged AS MATERIALIZED (
        SELECT *, row_number() OVER (
                      PARTITION BY stratum
                      ORDER BY md5(concat_ws('|', {seed}, user_id, movie_id, ts)), rating)
                  <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held
        FROM {prefix}stratified),
    {prefix}labelled AS MATERIALIZED (
        SELECT CASE WHEN held
                     AND user_id IN (SELECT user_id FROM {prefix}flagged WHERE NOT held)
                     AND movie_id IN (SELECT movie_id FROM {prefix}flagged WHERE NOT held)
                    THEN 'validation' ELSE 'train' END AS split,
               * EXCLUDE (stratum, held)
        FROM {prefix}flagged),
    {prefix}train AS (SELECT * EXCLUDE (split) FROM {prefix}labelled WHERE split = 'train'),
    {prefix}validation AS (SELECT * EXCLUDE (split) FROM {prefix}labelled WHERE split <> 'train')"""


SPLIT_CTES = f"{FEATURES_CTE}, {build_split_ctes('featured')}"


def build_model_ctes(
    source: str,
    lambdas_sql: str = "SELECT 5.0::DOUBLE AS lam",
    prefix: str = "",
    chained: bool = True,
) -> str:
    """Build the ``fitted`` CTE (rows with all four effects per ``lam``) and one CTE per factor."""

    def build_effect_sql(key: str, residual: str) -> str:
        window = f"OVER (PARTITION BY lam, {key})"
        return f"sum({residual}) {window} / (count(*) {window} + lam)"

    def build_factor_cte(factor: str, key: str) -> str:
        return f"""{prefix}{factor}_fit AS (
            SELECT lam, {key}, count(*) AS n_{factor}, any_value(b_{factor}) AS b_{factor}
            FROM {prefix}fitted GROUP BY ALL)"""

    residual_after_user = "rating - mu - b_movie - b_user"
    return f"""
    {prefix}mean_fit AS (SELECT * FROM ({lambdas_sql}), (SELECT avg(rating) AS mu FROM {source})),
    {prefix}with_movie AS (
        SELECT *, {build_effect_sql("movie_id", "rating - mu")} AS b_movie
        FROM (SELECT * EXCLUDE (title) FROM {source}), {prefix}mean_fit),
    {prefix}with_user AS (
        SELECT *, {build_effect_sql("user_id", "rating - mu - b_movie")} AS b_user FROM {prefix}with_movie),
    {prefix}with_year AS (
        SELECT *, {build_effect_sql("release_year", residual_after_user)} AS b_year FROM {prefix}with_user),
    {prefix}fitted AS MATERIALIZED (
        SELECT *, {build_effect_sql("genres", residual_after_user + " - b_year" * chained)} AS b_genres
        FROM {prefix}with_year),
    {build_factor_cte("movie", "movie_id")}, {build_factor_cte("user", "user_id")},
    {build_factor_cte("year", "release_year")}, {build_factor_cte("genres", "genres")}"""


def build_predictions_sql(source: str, prefix: str = "") -> str:
    """Build a query adding effects and a ``prediction`` per ``lam`` from `build_model_ctes`."""
    return f"""
        SELECT r.*, a.lam, mu, n_movie, n_user, b_movie, b_user, b_year, b_genres,
               mu + b_movie + b_user + b_year + b_genres AS prediction
        FROM {source} r JOIN {prefix}mean_fit a ON true
        LEFT JOIN {prefix}movie_fit m ON m.lam = a.lam AND m.movie_id = r.movie_id
        LEFT JOIN {prefix}user_fit u ON u.lam = a.lam AND u.user_id = r.user_id
        LEFT JOIN {prefix}year_fit y
               ON y.lam = a.lam AND y.release_year IS NOT DISTINCT FROM r.release_year
        LEFT JOIN {prefix}genres_fit g
               ON g.lam = a.lam AND g.genres IS NOT DISTINCT FROM r.genres"""


def build_rmse_sql(prediction: str = "prediction") -> str:
    """Build the aggregate expression for root mean squared error."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


EFFECT_ROWS = """
    SELECT 'movie_id' AS factor, CAST(movie_id AS VARCHAR) AS factor_key, n_movie AS n,
           b_movie AS effect, lam FROM movie_fit
    UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), n_user, b_user, lam FROM user_fit
    UNION ALL SELECT 'release_year', release_year::VARCHAR, n_year, b_year, lam FROM year_fit
    UNION ALL SELECT 'genres', genres, n_genres, b_genres, lam FROM genres_fit"""


def build_column_profile_sql(table: str, column: str) -> str:
    """Build a query that profiles one column. It returns no rows if the table is empty."""
    is_text = column in ("title", "genres")
    value = "CAST(NULL AS DOUBLE)" if is_text else f"CAST({column} AS DOUBLE)"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               '{"text" if is_text else "number"}' AS kind,
               count(*) AS n_rows, count(*) - count({column}) AS n_null, min({value}) AS min_value,
               quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median_value,
               avg({value}) AS mean_value, quantile_cont({value}, 0.75) AS q3,
               max({value}) AS max_value
        FROM {table} HAVING count(*) > 0"""
