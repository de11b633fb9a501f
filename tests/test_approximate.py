"""Test approximate queries against exact brute-force results."""

import pytest

from corate.queries import recommendations, reports, similarity
from tests import quality, samples
from tests.comparison import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    """Provide typical data with default limits, then edge-case data with every key treated as skewed."""
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param)


def test_top_lists(spark, data_dir):
    metrics = quality.top_lists(
        recommendations.approx_top_lists(spark, data_dir), data_dir
    )
    assert metrics["found"] >= 0.9 and metrics["close"] >= 0.9
    assert (metrics["not_candidates"], metrics["misranked"], metrics["longest"]) == (
        0,
        0,
        10,
    )


def test_top_lists_with_hot_item(spark, medium_dir, tmp_path):
    rows = (
        connect_duckdb(medium_dir)
        .execute("SELECT user_id, item_id, rating, NULL FROM ratings")
        .fetchall()
    )
    users = sorted({row[0] for row in rows} - {None})
    # Add a synthetic hot item rated by a third of the users.
    data_dir = samples.write_tables(
        tmp_path, ratings=rows + [(user, -1, 4.0, None) for user in users[::3]]
    )
    metrics = quality.top_lists(
        recommendations.approx_top_lists(spark, data_dir), data_dir
    )
    assert metrics == {
        "found": 1,
        "close": 1,
        "not_candidates": 0,
        "misranked": 0,
        "longest": 10,
    }


def test_item_outside_top_neighbors_can_rank_first(spark, tmp_path):
    # Items 1 and 2 each have 40 neighbors of weight 1/2. Item 3 has weight 1/3 but is in both matrix rows.
    rows = [
        (user, item, 4.0, None)
        for user in range(100, 180)
        for item in (1 + user % 2, user)
    ]
    rows += [(1, item, 4.0, None) for item in (1, 2, 3)] + [
        (0, item, 4.0, None) for item in (1, 2)
    ]
    top_k_df = recommendations.approx_top_lists(
        spark, samples.write_tables(tmp_path, ratings=rows)
    )
    assert samples.collect_sorted(
        top_k_df.filter("user_id = 0 and rank = 1"), "item_id", "score"
    ) == [(3, 8 / 3)]


def test_similar_items(spark, data_dir):
    metrics = quality.evaluate_similar_items(
        similarity.approx_similar_items(spark, data_dir), data_dir
    )
    assert metrics["n_found"] >= 0.9 * metrics["n_wanted"] > 0
    assert metrics["wrong"] == 0


def test_similar_users(spark, data_dir):
    metrics = quality.evaluate_similar_users(
        similarity.approx_similar_users(spark, data_dir), data_dir
    )
    assert metrics["n_found"] >= 0.9 * metrics["n_wanted"] > 0
    assert (metrics["wrong"], metrics["longest"]) == (0, 5)


def test_score_thresholds(spark, data_dir):
    metrics = quality.evaluate_score_thresholds(
        reports.approx_score_thresholds(spark, data_dir), data_dir
    )
    assert metrics["error"] <= 0.001 and metrics["counted"] and metrics["n_rows"] == 7


def test_audience_estimates(spark, data_dir):
    metrics = quality.evaluate_audience_estimates(
        reports.approx_item_audience(spark, data_dir), data_dir
    )
    assert metrics["wrong"] == 0 and metrics["close"] >= 0.99


def test_large_audience_is_deduplicated_across_quarters(spark, tmp_path):
    viewings = [
        (user, 1, samples.make_timestamp(0, month))
        for month in (1, 4)
        for user in range(month, 60_000)
    ]
    data_dir = samples.write_tables(tmp_path, watch_log=viewings)
    metrics = quality.evaluate_audience_estimates(
        reports.approx_item_audience(spark, data_dir), data_dir
    )
    assert metrics == {"wrong": 0, "close": 1}
