"""Query tests against small, hand-computed examples, to catch bugs shared by the code and the SQL."""

from math import log, log2, sqrt

import pytest

from corate.queries import evaluation, graph, similarity, steps
from corate.queries.inputs import HOLDOUT_START
from tests.samples import (
    RATINGS,
    TITLES,
    make_timestamp,
    make_line_table,
    collect_sorted,
    write_tables,
)

# Three connected components: the path 1-2-3, the pair 5-6 and the isolated movie 9.
DISCONNECTED_RATINGS = [
    (user, item, 3.0)
    for user, items in enumerate([(1, 2), (2, 3), (5, 6), (9,)])
    for item in items
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and asserts that it returns the expected rows.

    Timestamps in ``ratings`` default to null; ``holdout`` ratings are timestamped at ``HOLDOUT_START``.
    """

    def assert_query_result(
        query, expected: list[tuple], ratings=(), holdout=(), **tables
    ) -> None:
        timestamped_ratings = [(*row, None)[:4] for row in ratings] + [
            (*row, HOLDOUT_START) for row in holdout
        ]
        result = query(
            spark, write_tables(tmp_path, ratings=timestamped_ratings, **tables)
        )
        approx_expected = [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]
        assert collect_sorted(result) == approx_expected

    return assert_query_result


def test_top_k_ranks_by_last_running_total(check):
    lines = make_line_table(["1\t10:3.0", "1\t10:1.0", "1\t30:2.0", "1\t20:2.0"])
    check(
        steps.top_k,
        [(1, 10, 1.0, 3), (1, 20, 2.0, 1), (1, 30, 2.0, 2)],
        score_lines=lines,
    )


def test_evaluate_top_lists(check):
    # Users 1 and 7 have a hit at rank 2, the latter after a tie-break. User 5 has no recommendations;
    # users 2 and 8 are excluded.
    holdout = [
        (user, item, 4.0)
        for user, item in [(1, 40), (7, 30), (7, 50), (5, 10), (2, 10), (8, 10)]
    ]
    gain = 1 / log2(3)
    expected = [
        (k, 3, 2 / k / 3, 0.5, 2 / 3, (gain + gain / (1 + gain)) / 3)
        for k in (5, 10, 20)
    ]
    check(evaluation.evaluate_top_lists, expected, RATINGS, holdout)


def test_leave_last_out_holds_out_highest_item_id_on_timestamp_tie(check):
    expected = [(1, 20, 1, 1), (2, 30, 1, 1), (3, 40, 1, None), (4, 40, 1, None)]
    check(evaluation.evaluate_leave_last_out, expected, RATINGS)


def test_neighbor_limit_drops_highest_item_id_on_tie(check):
    ratings = [(1, item, 3.0) for item in range(1, 8)] + [(2, 1, 3.0)]
    expected = [(5, 35, 5, 0, 0), *((n, 42, 6, 1, 1) for n in (10, 20, 50))]
    check(evaluation.tune_neighbor_count, expected, ratings, [(2, 7, 1.0)] * 2)


def test_catalog_exposure(check):
    expected = [
        (10, 3, 2, 1, 0.25),
        (20, 3, 2, 2, 0.5),
        (30, 3, 1, 3, 0.75),
        (40, 3, 1, 4, 1.0),
        (50, 0, 0, 5, 1.0),
    ]
    check(evaluation.catalog_exposure, expected, RATINGS, movies=TITLES)


def test_list_diversity_novelty(check):
    list_stats = [
        (1, 2, 0.8),
        (2, 1, None),
        (3, 1, None),
        (4, 2, 0.5),
        (6, 3, 0.7),
        (7, 3, 0.6),
    ]
    check(
        evaluation.list_diversity_novelty,
        [(u, n, log2(7 / 3), d) for u, n, d in list_stats],
        RATINGS,
    )


def test_scores_that_round_to_zero_tie(check):
    ratings = [*RATINGS[:-2], (6, 30, 0.01), (7, 40, 0.03)]
    unaffected = [
        (1, 2, 0, 2, True),
        (2, 1, 0, 1, True),
        (3, 1, 0, 1, True),
        (4, 2, 0, 2, True),
    ]
    check(
        evaluation.rounding_impact,
        [*unaffected, (6, 3, 3, 3, False), (7, 3, 3, 3, True)],
        ratings,
    )


def test_replay_excludes_ratings_with_same_timestamp(check):
    events = [
        (1, 1, 4.0, 0),
        (1, 2, 2.0, 0),
        (2, 1, 3.0, 1),
        (2, 2, 5.0, 2),
        (3, 1, 1.0, 2),
        (3, 2, 1.0, 2),
    ]
    expected = [
        *[
            (1, 1, make_timestamp(0), 0, 0, 0, None),
            (1, 2, make_timestamp(0), 0, 0, 0, None),
        ],
        *[
            (2, 1, make_timestamp(1), 0, 0, 2, None),
            (2, 2, make_timestamp(2), 1, 1, 2, 1.5),
        ],
        *[
            (3, 1, make_timestamp(2), 0, 0, 3, None),
            (3, 2, make_timestamp(2), 0, 0, 2, None),
        ],
    ]
    check(
        evaluation.replay_scores_as_of,
        expected,
        [(*row, make_timestamp(hour)) for *row, hour in events],
    )


def test_pagerank(check):
    # The co-occurrence matrix is [[2, 1], [1, 1]], so each iteration maps item 1's rank x to 0.5 + x * 0.85 / 6.
    check(
        graph.item_pagerank,
        [(1, 3 / 5.15), (2, 2.15 / 5.15)],
        [(1, 1, 1.0), (1, 2, 5.0), (2, 1, 0.0)],
    )


def test_label_propagation_oscillates_with_period_two(check):
    check(
        graph.item_communities,
        [(1, 1, 2), (2, 2, 1), (3, 1, 2), (5, 5, 1), (6, 6, 1), (9, 9, 1)],
        DISCONNECTED_RATINGS,
    )


def test_walk_related_items(check):
    endpoint_rows = [
        (1, 2, 0.3129, 1),
        (1, 3, 0.19355, 2),
        (3, 1, 0.19355, 2),
        (3, 2, 0.3129, 1),
    ]
    other_rows = [
        (2, 1, 0.15645, 1),
        (2, 3, 0.15645, 2),
        (5, 6, 0.3129, 1),
        (6, 5, 0.3129, 1),
    ]
    check(
        graph.walk_related_items,
        sorted(endpoint_rows + other_rows),
        DISCONNECTED_RATINGS,
    )


def test_overlap_measures(check):
    path_metrics = (0.5, sqrt(0.5), 2.0)
    expected = [
        (1, 2, 1, 1, 2, *path_metrics),
        (2, 3, 1, 2, 1, *path_metrics),
        (5, 6, 1, 1, 1, 1.0, 1.0, 4.0),
    ]
    check(similarity.item_overlap_similarity, expected, DISCONNECTED_RATINGS * 2)


def test_four_of_eight_common_raters_are_significant_and_three_are_not(check):
    histories = [(1, 2)] * 4 + [(3, 4)] * 3 + [(5,)]
    ratings = [
        (user, item, 3.0) for user, items in enumerate(histories) for item in items
    ]
    check(similarity.significant_item_pairs, [(1, 2, 4, 2.0, 16 * log(2))], ratings)


def test_adjusted_cosine_requires_three_common_raters(check):
    rating_matrix = [(5.0, 3.0, 1.0), (4.0, 4.0, 1.0), (1.0, 4.0, 4.0)]
    ratings = [
        (user, item, value)
        for user, row in enumerate(rating_matrix)
        for item, value in enumerate(row, 1)
    ]
    ratings += [(user, item, item - 6.0) for user in (7, 8) for item in (7, 8)]
    expected = [(1, 2, 3, -1 / sqrt(18)), (1, 3, 3, -8 / 9), (2, 3, 3, -1 / sqrt(18))]
    check(similarity.item_adjusted_cosine, expected, ratings)


def test_frequent_item_sets_require_min_support_of_25(check):
    ratings = [
        (user, item, 3.0) for user in range(25) for item in (9, 10, 11 if user else 10)
    ]
    check(similarity.frequent_item_sets, [("9,10", 2, 25)], ratings)
