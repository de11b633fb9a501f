"""Tests that optimizations for large and skewed inputs distribute the work without changing results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from corate import Recommender, recommend
from corate.functions.numbers import round_to_nine_decimals
from corate.operators import audience, cohort, itemsets, search, skew
from corate.operators.audience import top_users_per_item
from corate.operators.connectivity import connected_components
from corate.operators.evaluation import leave_last_out
from corate.operators.graph import related_by_random_walks
from corate.operators.lists import exclude_seen, backfill_with_popular, top_k
from corate.operators.matrix import normalize_cooccurrence
from corate.operators.pairs import tiled_pairs
from corate.operators.ranking import running_totals, top_per_group
from corate.operators.replay import scores_as_of
from corate.operators.scoring import score_contributions, score_terms, sum_scores
from corate.sources import scratch
from corate.sources.text import order_by_key
from tests.samples import make_timestamp, create_df, collect_sorted

USER_ITEM_SCHEMA = "user_id bigint, item_id bigint"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def hot_ratings(spark):
    """Return skewed ratings in which nearly every user rated movie 0 and user 0 rated every movie."""
    rng = random.Random(4)
    rating_values = [1.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0, 0.0, -1.0]
    rows = [
        (user, item, rng.choice(rating_values))
        for user in range(1, 300)
        for item in [
            *rng.choices(range(1, 60), k=user % 4),
            *([0] if user % 10 else []),
        ]
    ]
    return create_df(spark, rows + [(0, item, 3.0) for item in range(60)])


@pytest.fixture(scope="module")
def hot_model(hot_ratings):
    return Recommender.fit(hot_ratings)


def test_tiled_pairs_returns_every_pair_exactly_once(spark, tiny_limits):
    histories = {1: range(23), 2: range(3), 3: [7]}
    interactions = create_df(
        spark,
        [(user, i) for user, items in histories.items() for i in items],
        USER_ITEM_SCHEMA,
    )
    expected = [
        (user, *pair)
        for user, items in histories.items()
        for pair in product(items, items)
    ]
    columns = ("user_id", "a.item_id as a", "b.item_id as b")
    assert (
        collect_sorted(tiled_pairs(interactions, ["user_id"]).selectExpr(*columns))
        == expected
    )

    filtered = tiled_pairs(
        interactions, ["user_id"], left="item_id < 5", right="item_id > 1"
    )
    assert collect_sorted(filtered.selectExpr(*columns)) == [
        row for row in expected if row[1] < 5 and row[2] > 1
    ]


def test_long_history_is_paired_across_partitions(spark, tiny_limits, settings):
    settings("spark.sql.shuffle.partitions", 8)
    interactions = create_df(spark, [(1, item) for item in range(80)], USER_ITEM_SCHEMA)
    assert max_partition_fraction(tiled_pairs(interactions, ["user_id"])) < 0.25


def test_long_history_is_scored_across_partitions(spark, tiny_limits, settings):
    settings("spark.sql.shuffle.partitions", 8)
    model = Recommender.fit(create_df(spark, [(1, item, 3.0) for item in range(160)]))
    assert max_partition_fraction(score_terms(model.profiles, model.matrix)) < 0.4


def test_hot_key_is_joined_across_partitions(spark, tiny_limits, settings):
    settings("spark.sql.shuffle.partitions", 8)
    rows = [(user, 1 if user < 900 else user) for user in range(1000)]
    interactions = create_df(spark, rows, USER_ITEM_SCHEMA)
    lookup = create_df(
        spark, [(1, -1), (999, -999), (5000, 0)], "item_id bigint, value bigint"
    )
    joined = skew.KeySplit.measure(interactions, ["item_id"]).look_up(
        interactions, lookup, ["user_id"]
    )
    assert collect_sorted(joined, "user_id", "value") == [
        (u, -item) for u, item in rows if item in (1, 999)
    ]
    assert max_partition_fraction(joined) < 0.3


@pytest.fixture
def joined_shares(tiny_limits, settings, monkeypatch) -> dict[str, list[float]]:
    """Disable broadcasts and record each salted join's ``max_partition_fraction`` under its first join key."""
    settings("spark.sql.shuffle.partitions", 8)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_TASK_FACTOR", 2)
    original_join = skew.KeySplit.join
    fractions_by_key = defaultdict(list)

    def join_spy(key_split, *args, **kwargs):
        joined = original_join(key_split, *args, **kwargs)
        if not joined.isEmpty():
            fractions_by_key[key_split.keys[0]].append(max_partition_fraction(joined))
        return joined

    monkeypatch.setattr(skew.KeySplit, "join", join_spy)
    return fractions_by_key


def test_score_contributions_spreads_long_history_across_partitions(
    spark, joined_shares
):
    profiles = create_df(spark, [(1, item, 3.0) for item in range(1, 200)])
    matrix = create_df(
        spark,
        [(item, 0, 1) for item in range(1, 200)],
        "item_a bigint, item_b bigint, n bigint",
    )
    assert (
        score_contributions(
            create_df(spark, [(1, 0)], USER_ITEM_SCHEMA), profiles, matrix
        ).count()
        == 199
    )
    assert max(joined_shares["user_id"]) < 0.3


def test_leave_last_out_spreads_long_history_across_partitions(spark, joined_shares):
    rows = [(0, item, 3.0, make_timestamp(item)) for item in range(1, 160)]
    rows += [
        (user, item, 3.0, make_timestamp(n))
        for user in range(1, 160)
        for n, item in enumerate([user, -user, 0])
    ]
    assert (
        leave_last_out(create_df(spark, rows, "ratings"))
        .filter("user_id = 0")
        .first()
        .n_candidates
        == 158
    )
    assert joined_shares["user_id"][-1] < 0.4


def test_backfill_spreads_most_popular_item_across_partitions(spark, joined_shares):
    users = spark.range(400).toDF("user_id")
    interactions = create_df(spark, [(0, 7)], USER_ITEM_SCHEMA)
    assert (
        backfill_with_popular(users, interactions.limit(0), interactions, 1).count()
        == 399
    )
    assert max(joined_shares["place"]) < 0.3


def test_random_walks_spread_hot_item_across_partitions(spark, joined_shares):
    cells = [
        cell
        for item in range(1, 100)
        for cell in [(item, item, 1), (item, 0, 1), (0, item, 1)]
    ]
    related_by_random_walks(
        create_df(spark, cells, "item_a bigint, item_b bigint, n bigint"), steps=2
    )
    assert max(joined_shares["related_id"]) < 0.3


def test_itemsets_above_broadcast_limit_are_matched_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 60)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    histories = {user: [0, *range(1 + user % 40, 6 + user % 40)] for user in range(100)}
    interactions = create_df(
        spark,
        [(user, item) for user, items in histories.items() for item in items],
        USER_ITEM_SCHEMA,
    )
    original_materialize = itemsets.materialize
    fractions = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: fractions.append(max_partition_fraction(df))
        or original_materialize(df),
    )
    counts = Counter(
        itemset
        for items in histories.values()
        for size in (2, 3)
        for itemset in combinations(items, size)
    )
    expected = sorted((list(items), n) for items, n in counts.items() if n >= 3)
    assert (
        collect_sorted(
            itemsets.frequent_itemsets(interactions, min_users=3, max_size=3)
        )
        == expected
    )
    assert max(fractions) < 0.4


def test_connected_components_handles_chains_and_stars_above_task_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 60)
    chain = random.Random(6).sample(range(10, 110), 100)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(200, 240)), (7, 7)]
    expected = [(node, 10) for node in range(11, 110)] + [
        (node, 200) for node in [*range(201, 240), 500]
    ]
    assert (
        collect_sorted(connected_components(create_df(spark, edges, USER_ITEM_SCHEMA)))
        == expected
    )


def test_duplicate_keys_are_sorted_across_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 8)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates = spark.range(900).selectExpr(
        "id as line_id", "1 as user_id", "1 as item_id"
    )
    assert max_partition_fraction(order_by_key(duplicates, "user_id", "item_id")) < 0.3


def test_terms_are_summed_and_ranked_without_a_shuffle(hot_model, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    plan_after_explode, generate_node, _ = get_executed_plan(
        hot_model.top_lists(10)
    ).partition("Generate")
    assert generate_node and "WindowGroupLimit" in plan_after_explode
    assert "Exchange" not in plan_after_explode


def test_hot_candidate_is_normalized_across_partitions(spark, tiny_limits, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    cells = [(item, candidate, 1) for item in range(1, 201) for candidate in (0, item)]
    totals = create_df(
        spark, [(0, 200), (1, 0), (2, 2)], "item_id bigint, total bigint"
    )
    weights = normalize_cooccurrence(
        create_df(spark, cells, "item_a bigint, item_b bigint, n bigint"), totals
    )
    assert collect_sorted(weights, "item_b", "weight") == [(0, 0.005)] * 200 + [
        (2, 0.5)
    ]
    assert max_partition_fraction(weights) < 0.4


def test_nothing_is_broadcast_above_size_limits(hot_model, tiny_limits, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(hot_model.top_lists(10))
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert operator not in plan


def test_result_survives_loss_of_all_executor_state(spark, hot_ratings):
    recommendations = recommend(hot_ratings, k=3)
    expected = collect_sorted(recommendations)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted(recommendations) == expected


@pytest.mark.parametrize("k", [1, 3, 10])
def test_bounded_search_matches_exhaustive_scoring(hot_model, always_bound, k):
    assert collect_sorted(hot_model.top_lists(k)) == collect_sorted(
        top_k(hot_model.candidates(), k)
    )


def test_tied_weights_do_not_force_exhaustive_scoring(spark, always_bound, monkeypatch):
    # Each user rated the hot movie and one unique movie, so all weights in the hot movie's row are tied.
    model = Recommender.fit(
        create_df(spark, [(u, item, 4.0) for u in range(1, 80) for item in (0, u)])
    )
    expected = collect_sorted(top_k(model.candidates(), 5))
    fallback_row_counts = []

    def score_terms_spy(profiles, *args):
        fallback_row_counts.append(profiles.count())
        return score_terms(profiles, *args)

    monkeypatch.setattr(search, "score_terms", score_terms_spy)
    assert collect_sorted(model.top_lists(5)) == expected
    assert fallback_row_counts == [0]


def test_ties_after_rounding_are_broken_by_lowest_item_id(spark, always_bound):
    # Movies 1 to 3 have slightly lower weights in the hot movie's row, but all of user -1's scores round to zero.
    rows = [(user, item, 4.0) for user in range(1, 80) for item in (0, user)]
    rows += [(100 + item, item, 4.0) for item in (1, 2, 3)] + [(-1, 0, 1e-15)]
    recommendations = Recommender.fit(create_df(spark, rows)).top_lists(
        3, by=round_to_nine_decimals(col("score"))
    )
    assert collect_sorted(
        recommendations.filter("user_id = -1"), "rank", "item_id"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("k", [1, 20])
def test_top_users_for_hot_items_match_exhaustive_scoring(hot_model, always_bound, k):
    all_scores = hot_model.candidates().select("item_id", "user_id", "score")
    expected = collect_sorted(
        top_per_group(all_scores, ["item_id"], "score", "user_id", k)
    )
    assert (
        collect_sorted(top_users_per_item(hot_model.profiles, hot_model.matrix, k))
        == expected
    )


def test_scores_are_not_materialized_when_hot_items_contribute_few_terms(
    spark, monkeypatch
):
    model = Recommender.fit(
        create_df(
            spark,
            [(user, (user + n) % 20, 4.0) for user in range(20) for n in range(3)],
        )
    )
    monkeypatch.setattr(search, "MIN_TERMS_SAVED", 0)
    monkeypatch.setattr(
        audience, "materialize", lambda df: pytest.fail(f"stored {df.columns}")
    )
    assert top_users_per_item(model.profiles, model.matrix, 1).count() == 20


@pytest.mark.parametrize("max_raters", [0, 30, 1000])
def test_cohort_scores_match_matrix_scores(hot_model, monkeypatch, max_raters):
    monkeypatch.setattr(cohort, "MAX_RATERS", max_raters)
    profiles = hot_model.profiles.filter("user_id in (0, 3, 10)")
    expected = collect_sorted(
        sum_scores(score_terms(profiles, hot_model.matrix)).drop("rated")
    )
    assert (
        collect_sorted(cohort.Cohort.measure(profiles, hot_model.profiles).scores())
        == expected
    )


def test_bounded_search_with_a_separate_seen_list(
    spark, hot_model, always_bound, tiny_limits
):
    seen = create_df(
        spark,
        [(u, i) for u in range(300) for i in range(u % 7, 60, 5)],
        USER_ITEM_SCHEMA,
    )
    scores = sum_scores(score_terms(hot_model.profiles, hot_model.matrix)).drop("rated")
    actual = search.top_candidates(hot_model.profiles, hot_model.matrix, 3, seen=seen)
    assert collect_sorted(actual) == collect_sorted(
        top_k(exclude_seen(scores, seen), 3)
    )


def test_seen_list_accepts_narrower_integer_ids(spark, hot_ratings):
    seen = hot_ratings.selectExpr("int(user_id) as user_id", "int(item_id) as item_id")
    assert collect_sorted(recommend(hot_ratings, exclude=seen)) == collect_sorted(
        recommend(hot_ratings)
    )


@pytest.mark.parametrize("rounded", [False, True])
def test_min_score_pruning_keeps_all_qualifying_scores(
    spark, hot_ratings, always_bound, rounded
):
    # The duplicates inflate movie 1's total enough that most of its terms round to 0.
    ratings = hot_ratings.union(
        create_df(spark, [(1000, 1, 5.0)] * 200 + [(1001, 0, 0.5)] * 6)
    )
    expected = collect_sorted(
        recommend(ratings, rounded=rounded).filter("score >= 0.4")
    )
    assert (
        expected
        and collect_sorted(recommend(ratings, rounded=rounded, min_score=0.4))
        == expected
    )


@pytest.mark.parametrize("options", [{"k": 5}, {"rounded": True, "min_score": 0.1}])
def test_user_subset_gets_same_results_from_partial_matrix(
    spark, hot_ratings, always_bound, options
):
    users = create_df(spark, [(3,), (10,)], "user_id bigint")
    expected = collect_sorted(
        recommend(hot_ratings, **options).filter("user_id in (3, 10)")
    )
    assert (
        expected
        and collect_sorted(recommend(hot_ratings, users=users, **options)) == expected
    )


def test_long_lists_are_ranked_in_two_passes(spark, settings):
    settings("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    scores = create_df(
        spark, [(1, item, float(item // 2)) for item in range(50)] + [(2, 0, -1.0)]
    )
    top_items = top_per_group(scores, ["user_id"], "rating", "item_id", 3)
    assert collect_sorted(top_items, "user_id", "rank", "item_id") == [
        (1, 1, 48),
        (1, 2, 49),
        (1, 3, 46),
        (2, 1, 0),
    ]


def test_running_totals_carry_across_range_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 7)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbers = range(199, -1, -1)
    totals = running_totals(
        spark.range(200), [desc("id")], place=lit(1), total=col("id")
    )
    assert "SinglePartition" not in get_executed_plan(totals)
    assert collect_sorted(totals, "place", "id", "total") == list(
        zip(range(1, 201), numbers, accumulate(numbers))
    )


def test_grouped_running_totals_carry_across_range_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 7)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (user, item)
        for user, length in enumerate([3, 150, 1, 40])
        for item in range(length)
    ]
    totals = running_totals(
        create_df(spark, rows, USER_ITEM_SCHEMA),
        ["item_id"],
        per=["user_id"],
        place=lit(1),
    )
    assert collect_sorted(totals) == [(user, item, item + 1) for user, item in rows]


def test_long_ranges_are_exploded_in_chunks(spark, tiny_limits):
    lengths = create_df(spark, [(1, 1), (2, 7), (3, 22)], "key bigint, length bigint")
    exploded = skew.explode_range(lengths, "length", "number", 22, ["key"])
    assert collect_sorted(exploded, "length", "number") == [
        (n, i + 1) for n in (1, 7, 22) for i in range(n)
    ]


def test_replay_splits_hot_item_within_one_timestamp_without_materializing_pairs(
    spark, monkeypatch
):
    rows = [
        (user, item, 3.0, make_timestamp(user * item % 7 if user % 2 else 3))
        for user in range(60)
        for item in range(10)
    ]
    ratings = create_df(spark, rows, "ratings")
    original_store = scratch._store
    row_counts = []
    expected = collect_sorted(scores_as_of(ratings))

    def store_spy(df, path):
        materialized = original_store(df, path)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(scratch, "_store", store_spy)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    assert collect_sorted(scores_as_of(ratings)) == expected
    assert max(row_counts) <= 2 * len(rows)
