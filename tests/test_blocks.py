import numpy as np
import pytest

from starsift.operators.blocks import BlockMatrix, Terms
from tests.support import assert_same_rows, measure_shuffle_bytes, table


@pytest.mark.parametrize("block_cells", [10**6, 40], ids=["one_block", "busy_user"])
def test_products_match_dense_matrix(spark, block_cells):
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(30, 60)) * (rng.random((30, 60)) < 0.05)
    dense[1], dense[:, 0] = 3, 2
    movie_vectors = rng.normal(size=(60, 2))
    rows = [(*index, value) for index, value in np.ndenumerate(dense) if value]
    cells_df = table(spark, rows, "user_id bigint, movie_id bigint, value double")
    vectors_df = table(
        spark, enumerate(movie_vectors), "movie_id bigint, vector array<double>"
    )
    product = Terms.product(2)
    with BlockMatrix(cells_df, block_cells) as matrix:
        for actual_df, expected in [
            (matrix.to_users(vectors_df, product), dense @ movie_vectors),
            (
                matrix.round_trip(vectors_df, product, np.sin, product),
                dense.T @ np.sin(dense @ movie_vectors),
            ),
        ]:
            actual_rows = [(key, *vector) for key, vector in actual_df.collect()]
            assert_same_rows(
                actual_rows, [(key, *vector) for key, vector in enumerate(expected)]
            )


def test_round_trip_does_not_shuffle_per_rating_data(spark, no_broadcast):
    cells_df = spark.range(100_000).selectExpr(
        "id DIV 5 user_id", "id % 50 movie_id", "sin(id) value"
    )
    vectors_df = spark.range(50).selectExpr(
        "id AS movie_id", "array(cos(id)) AS vector"
    )
    with BlockMatrix(cells_df, block_cells=25_000) as matrix:
        result_df = matrix.round_trip(
            vectors_df, Terms.product(1), np.asarray, Terms.product(1)
        )
        assert 0 < measure_shuffle_bytes(spark, result_df.collect) < 20_000
