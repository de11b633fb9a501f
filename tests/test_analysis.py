"""Edge-case tests for the graph, audit and session operators."""

import random
from datetime import timedelta
from itertools import product

from pyspark.sql.functions import lit

from corate.operators import audits, graph
from corate.operators.sessions import sessionize
from corate.operators.verification import with_prior_viewings
from tests.samples import make_timestamp, create_df, collect_sorted

USER_ITEM_SCHEMA = "user_id bigint, item_id bigint"


def test_long_path_forms_one_connected_component(spark):
    items = random.Random(6).sample(range(1, 1000), 300)
    edges = [
        (user, items[user + offset]) for user in range(299) for offset in (0, 1)
    ] + [(-1, 0)]
    components_df = graph.components(create_df(spark, edges, USER_ITEM_SCHEMA))
    assert collect_sorted(components_df) == [(0, 0, 1, 1)] + [
        (i, min(items), 300, 299) for i in sorted(items)
    ]


def test_k_core_prunes_until_convergence(spark):
    core_edges = list(product([1, 2], [1, 2]))
    tail_edges = [(user, user - offset) for user in range(3, 9) for offset in (0, 1)]
    core_df = graph.k_core(
        create_df(spark, core_edges + tail_edges, USER_ITEM_SCHEMA), min_degree=2
    )
    assert collect_sorted(core_df) == [(*edge, 2, 2) for edge in core_edges]


def test_hash_collisions_do_not_group_different_profiles(spark, monkeypatch):
    monkeypatch.setattr(audits, "_entry_hash", lambda: lit(0))
    second_rating_by_user = {1: 1.0, 2: 2.0, 3: 3.0, 4: 2.0, 5: 3.0, 6: 3.0, 7: 4.0}
    rows = [
        row
        for user, r in second_rating_by_user.items()
        for row in [(user, 1, 5.0), (user, 2, r)]
    ]
    duplicates_df = audits.find_duplicate_profiles(create_df(spark, rows), min_items=2)
    assert collect_sorted(duplicates_df) == [
        (2, 2, 2, 2),
        (3, 3, 3, 2),
        (4, 2, 2, 2),
        (5, 3, 3, 2),
        (6, 3, 3, 2),
    ]


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    hours = [5, 11, 11, 17, 23.001, 100, 100.01, 106.01]
    viewings_df = create_df(
        spark,
        [(1, item, make_timestamp(hour)) for item, hour in enumerate(hours)] * 2,
        "watch_log",
    )
    sessions_df = sessionize(viewings_df, timedelta(hours=6))
    assert collect_sorted(sessions_df, "item_id", "session", "previous_item") == [
        (0, 1, None),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (4, 2, None),
        (5, 3, None),
        (6, 3, 5),
        (7, 3, 6),
    ]


def test_lookback_window_bounds_are_inclusive(spark):
    schema = "change_id bigint, user_id bigint, item_id bigint, changed_at timestamp"
    upserts_df = create_df(
        spark,
        [
            (1, 1, 1, make_timestamp(80)),
            (2, 1, 1, make_timestamp(150)),
            (3, 1, 2, make_timestamp(80)),
        ],
        schema,
    )
    viewings_df = create_df(
        spark,
        [(1, 1, make_timestamp(hour)) for hour in (7.999, 8, 50, 80, 80.001)],
        "watch_log",
    )
    matched_df = with_prior_viewings(upserts_df, viewings_df, timedelta(hours=72))
    assert collect_sorted(matched_df, "change_id", "n_viewings", "last_watched_at") == [
        (1, 3, make_timestamp(80)),
        (2, 2, make_timestamp(80.001)),
        (3, 0, None),
    ]
