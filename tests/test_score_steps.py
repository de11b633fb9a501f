"""Tests that score steps are the same whether duplicates are exploded before or after the matrix product."""

import pytest

from corate.operators import scoring, skew
from corate.operators.matrix import cooccurrence
from corate.operators.ratings import (
    distinct_ratings,
    collapse_to_interactions,
    valid_ratings,
)
from corate.queries.steps import RUNNING_SCORES_SQL, running_scores
from corate.sources.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.samples import RATINGS, create_df
from tests.test_scale import get_executed_plan


def compute_score_steps(spark, rows):
    ratings = create_df(spark, rows)
    matrix = materialize(
        cooccurrence(collapse_to_interactions(distinct_ratings(valid_ratings(ratings))))
    )
    return scoring.score_steps(distinct_ratings(ratings), matrix)


def explodes_terms(steps) -> bool:
    return "Generate" in get_executed_plan(steps).partition("Window")[0]


def test_few_duplicates_are_not_exploded_per_term(spark):
    assert not explodes_terms(compute_score_steps(spark, RATINGS + RATINGS[:1]))


@pytest.mark.parametrize(
    "rows",
    [RATINGS * 2, [(user, 1, 3.0) for user in range(5000)] + [(1, 2, 3.0)] * 200],
)
def test_many_duplicates_are_exploded_after_sorting(spark, rows):
    assert explodes_terms(compute_score_steps(spark, rows))


@pytest.mark.parametrize(
    "odd_rows",
    [
        [(2, 20, 3.0), (2, 20, -1.0), (None, 10, 4.0), (1, None, 4.0), (3, 10, None)],
        [(2, 20, 1.1e17)] * 2 + [(1, 30, 1.7e308)],
    ],
)
def test_explode_strategies_match_on_edge_case_rows(spark, monkeypatch, odd_rows):
    default_steps = sorted(
        map(repr, compute_score_steps(spark, RATINGS + odd_rows).collect())
    )
    monkeypatch.setattr(scoring, "FEW_COPIES", 0)
    assert default_steps == sorted(
        map(repr, compute_score_steps(spark, RATINGS + odd_rows).collect())
    )


def test_pre_exploded_duplicates_support_striped_scoring(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scoring, "FEW_REPEATS", 1)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    steps = running_scores(spark, odd_dir)
    assert not explodes_terms(steps)
    assert_matches_sql(steps, RUNNING_SCORES_SQL, odd_dir)
