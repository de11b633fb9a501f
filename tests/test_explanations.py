"""Tests for explanations, which reuse the matrix rows shuffled for scoring, or individual cells if rows are wide."""

import pytest

from corate import Recommender
from corate.operators import recommender, skew
from corate.queries.recommendations import (
    EXPLAIN_RECOMMENDATIONS_SQL,
    explain_recommendations,
)
from tests.comparison import assert_matches_sql
from tests.samples import RATINGS, create_df, collect_sorted
from tests.test_scale import get_executed_plan


def test_scoring_and_explanations_share_one_matrix_scan(spark, monkeypatch, settings):
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 30)
    model = Recommender.fit(create_df(spark, RATINGS))
    explanations_df = model.explain(model.top_lists(2, with_task=True))
    scans = [
        line
        for line in get_executed_plan(explanations_df).splitlines()
        if "FileScan" in line
    ]
    assert [
        sum(f"{name}#" in scan for scan in scans)
        for name in ("item_b", "rating", "score")
    ] == [1, 1, 0]
    columns = ("user_id", "item_id", "source_id", "contribution", "n_sources")
    explanation_rows = collect_sorted(explanations_df, *columns)
    assert (1, 30, 20, 6 / 7, 2) in explanation_rows
    assert explanation_rows == collect_sorted(
        model.explain(model.top_lists(2)), *columns
    )


@pytest.mark.parametrize("few_terms", [0, 1000])
def test_cell_and_row_strategies_match_sql_on_edge_cases(
    spark, odd_dir, monkeypatch, few_terms
):
    monkeypatch.setattr(recommender, "FEW_TERMS", few_terms)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    assert_matches_sql(
        explain_recommendations(spark, odd_dir), EXPLAIN_RECOMMENDATIONS_SQL, odd_dir
    )
