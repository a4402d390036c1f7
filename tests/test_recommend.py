import numpy as np
import pytest
from starsift.recommend.unseen import get_top_k_unseen
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("head_length", [250, 6], ids=["from_head", "whole_chart"])
def test_returns_top_k_unrated_movies_per_user(spark, head_length):
    scores = [(0, movie, 20.0 - movie // 2) for movie in range(30)]
    scores += [(1, movie, float(movie // 2)) for movie in range(30)]
    seen = {
        1: [],
        2: [0, 0, 2, 99],
        3: range(27),
        4: range(30),
        5: [*range(3, 12), *range(13, 30)],
    }
    users = [(user + 10 * segment, segment) for user in seen for segment in (0, 1)]
    ratings = [(user, movie, 3.0) for user, _ in users for movie in seen[user % 10]]

    expected = []
    for user, segment in users:
        unseen = [
            row[1:]
            for row in scores
            if row[0] == segment and row[1] not in seen[user % 10]
        ]
        top_k = sorted(unseen, key=lambda entry: (-entry[1], entry[0]))[:4]
        expected += [
            (user, segment, rank, *entry) for rank, entry in enumerate(top_k, 1)
        ]
    actual = get_top_k_unseen(
        table(spark, scores, "segment int, movie_id bigint, score double"),
        table(spark, users, "user_id bigint, segment int"),
        table(spark, ratings, "ratings"),
        k=4,
        head_length=head_length,
    )
    assert_same_rows(actual, expected)
