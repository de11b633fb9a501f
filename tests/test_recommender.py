"""Test the recommender against hand-computed results for 13 ratings."""

import pytest

from corate import Recommender, recommend
from corate.operators import matrix, scoring
from corate.operators.ratings import distinct_ratings, user_histories
from tests.samples import NAN, RATINGS, TITLES, create_df, collect_sorted

MATRIX = {
    10: {10: 3, 20: 2, 30: 1, 40: 1},
    20: {10: 2, 20: 3, 30: 2, 40: 1},
    30: {10: 1, 20: 2, 30: 3, 40: 1},
    40: {10: 1, 20: 1, 30: 1, 40: 3},
    50: {50: 1},
}
CELLS = [(a, b, n) for a, row in MATRIX.items() for b, n in row.items()]
CELL_SCHEMA = "item_a bigint, item_b bigint, n bigint"

# user, item, exact score, rounded score, rank
UNSEEN_SCORES = [
    (1, 30, 11 / 7, 1.57, 1),
    (1, 40, 8 / 6, 1.33, 2),
    (2, 40, 12 / 6, 2.0, 1),
    (3, 10, 9 / 7, 1.29, 1),
    (4, 20, 9 / 8, 1.12, 1),
    (4, 30, 7 / 7, 1.0, 2),
    (6, 10, 1 / 7, 0.14, 3),
    (6, 20, 2 / 8, 0.25, 1),
    (6, 40, 1 / 6, 0.17, 2),
    (7, 10, 3 / 7, 0.43, 1),
    (7, 20, 3 / 8, 0.38, 3),
    (7, 30, 3 / 7, 0.43, 2),
]


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df(spark, RATINGS)


@pytest.fixture(scope="module")
def model(ratings):
    return Recommender.fit(ratings)


def test_cooccurrence_matrix(model):
    assert collect_sorted(model.matrix) == CELLS


def test_totals_match_with_and_without_matrix(model):
    totals = [(10, 7), (20, 8), (30, 7), (40, 6), (50, 1)]
    assert collect_sorted(model.divisors()) == totals
    assert (
        collect_sorted(matrix.totals_without_matrix(model.profiles), "item_id", "total")
        == totals
    )


def test_weights_sum_to_one_per_candidate(model):
    weights_df = matrix.normalize_cooccurrence(model.matrix, model.divisors())
    weight_sums = [
        total for _, total in collect_sorted(weights_df.groupBy("item_b").sum("weight"))
    ]
    assert weight_sums == pytest.approx([1] * 5)


def test_terms_and_scores_include_rated_items(model):
    terms_df = scoring.score_terms(model.profiles, model.matrix)
    assert terms_df.count() == 49
    assert sorted(
        rated for (rated,) in collect_sorted(scoring.sum_scores(terms_df), "rated")
    ) == ([False] * 12 + [True] * 13)


def test_exact_scores_and_ranks(ratings):
    expected = [
        (user, item, score, rank) for user, item, score, _, rank in UNSEEN_SCORES
    ]
    assert collect_sorted(recommend(ratings, k=3)) == expected


def test_rounded_scores_and_titles(spark, ratings):
    expected = [
        (user, item, dict(TITLES).get(item), score)
        for user, item, _, score, _ in UNSEEN_SCORES
    ]
    assert (
        collect_sorted(
            recommend(ratings, create_df(spark, TITLES, "movies"), rounded=True)
        )
        == expected
    )


def test_min_score_is_inclusive(ratings):
    assert collect_sorted(recommend(ratings, rounded=True, min_score=2)) == [
        (2, 40, 2.0)
    ]


def test_user_subset_is_scored_with_full_matrix(spark, ratings):
    users_df = create_df(spark, [(7,), (7,), (99,), (None,)], "user_id bigint")
    assert collect_sorted(recommend(ratings, users=users_df, k=1)) == [
        (7, 10, 3 / 7, 1)
    ]


def test_explicit_exclusions_replace_rated_item_filter(spark, ratings):
    seen_df = create_df(
        spark, [(1, 30), (1, 30), (None, 10)], "user_id bigint, item_id bigint"
    )
    assert recommend(ratings, exclude=seen_df).count() == 24


def test_running_scores(ratings, model):
    steps_df = scoring.score_steps(distinct_ratings(ratings), model.matrix)
    assert collect_sorted(
        steps_df.filter("user_id = 2 and item_id = 40"), "step", "term", "running_score"
    ) == [
        (1, 0.67, 0.67),
        (2, 0.5, 1.17),
        (3, 0.83, 2.0),
    ]


def test_repeated_ratings_multiply_cooccurrence_counts(spark):
    ratings_df = create_df(
        spark, [(1, 10, 5.0), (1, 10, 3.0), (1, 20, 4.0), (2, 20, 2.0), (2, 10, NAN)]
    )
    model = Recommender.fit(ratings_df)
    assert collect_sorted(model.matrix) == [
        (10, 10, 4),
        (10, 20, 2),
        (20, 10, 2),
        (20, 20, 2),
    ]
    assert collect_sorted(model.candidates()) == [(2, 10, 4 / 6)]


def test_histories_are_sorted_and_preserve_duplicates(spark):
    histories_df = user_histories(
        create_df(spark, [(1, 10, 5.0), (1, 9, 3.0), (1, 10, 5.0)])
    )
    assert collect_sorted(histories_df) == [(1, 3, "9:3.0,10:5.0,10:5.0")]


@pytest.mark.parametrize("k", [None, 5])
def test_saved_matrix_is_used_unmodified(spark, k):
    # Cell 1:2 appears twice, item 3 has no row, item 4 has a total of 0, and there are no diagonal cells.
    cells = [(1, 2, 1), (1, 2, 2), (2, 1, 6), (1, 3, 1), (1, 4, 1), (4, 1, 0)]
    ratings_df = create_df(spark, [(7, 1, 4.0), (8, 99, 5.0), (9, 1, 1.0), (9, 2, 1.0)])
    scores_df = recommend(ratings_df, matrix=create_df(spark, cells, CELL_SCHEMA), k=k)
    assert collect_sorted(scores_df, "user_id", "item_id", "score") == [(7, 2, 2.0)]


def test_top_lists_requires_positive_k(model):
    with pytest.raises(ValueError, match="at least 1"):
        model.top_lists(0)
