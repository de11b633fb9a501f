"""Test trained models against baselines on holdout data and against brute-force results."""

import numpy as np
import pytest

from corate.models import segments
from corate.models.als import fit_factors
from corate.operators import skew
from tests import samples
from tests.samples import create_df, collect_sorted


@pytest.fixture(params=["whole keys", "split keys"])
def maybe_split(request, monkeypatch):
    if request.param == "split keys":
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 150)


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_user_factors_minimize_least_squares_loss(spark, confidence):
    ratings_df = create_df(spark, samples.RATINGS).withColumnRenamed("rating", "value")
    user_factors, item_factors = (
        dict(df.collect()) for df in fit_factors(ratings_df, 3, 1, 0.1, confidence)
    )
    design_matrix = np.array(list(item_factors.values()))
    for user, vector in user_factors.items():
        values = np.array(
            [
                sum(r for u, i, r in samples.RATINGS if (u, i) == (user, item))
                for item in item_factors
            ]
        )
        weights, targets = (
            (values > 0, values)
            if confidence is None
            else (1 + confidence * values, values > 0)
        )
        gradient = design_matrix.T @ (
            weights * (design_matrix @ vector - targets)
        ) + 0.1 * (values > 0).sum() * np.array(vector)
        np.testing.assert_allclose(gradient, 0, atol=1e-9)


def test_segments_separate_groups_that_differ_only_in_rare_items(spark, tmp_path):
    common_pairs = [(user, item) for user in range(12) for item in range(1100)]
    rare_pairs = [
        (100 * group + n, 5000 * group + item)
        for group in (1, 2)
        for n in range(8)
        for item in range(3)
    ]
    user_items_df = create_df(
        spark, common_pairs + rare_pairs, "user_id bigint, item_id bigint"
    )
    segments.train_segments(user_items_df, f"{tmp_path}/model", 4)
    assignments_df = segments.assign_segments(
        user_items_df, f"{tmp_path}/model"
    ).selectExpr("user_id div 100", "segment")
    group_segments = collect_sorted(assignments_df.distinct())
    assert len(group_segments) == len({segment for _, segment in group_segments}) == 3
    assert spark.read.parquet(f"{tmp_path}/model").count() == 1106
