"""Tests for the Feistel permutation, shard assignment and shard files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from corate.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.samples import create_docs_df, make_edge_case_docs, prose
from tests.samples import collect_sorted
from tests.test_scale import get_executed_plan


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 64, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted = spark.range(size).withColumn("image", permutation.forward("id"))
    ids, images, restored_ids = zip(
        *collect_sorted(permuted.withColumn("back", permutation.backward("image")))
    )
    assert sorted(images) == list(range(size)) and restored_ids == ids


def test_large_permutation_is_computed_per_row_and_decorrelates_ids(spark):
    first = FeistelPermutation(10**13, seed=1)
    second = FeistelPermutation(10**13, seed=-2)
    permuted = spark.range(2000).withColumns(
        {"a": first.forward("id"), "b": second.forward("id")}
    )
    ids, a, b, restored_ids = np.array(
        collect_sorted(permuted.withColumn("back", first.backward("a")))
    ).T
    assert (restored_ids == ids).all() and 0.45 < a.mean() / 10**13 < 0.55
    assert np.abs(np.corrcoef([ids, a, b, np.roll(a, 1)]) - np.eye(4)).max() < 0.1


def test_shard_assignment_covers_edge_cases_and_is_independent_of_order_and_plan(
    spark, request
):
    docs = (
        make_edge_case_docs()
        + [(n, prose(n, 3)) for n in range(10, 60)]
        + [(99, "copy")] * 30
    )
    df = create_docs_df(spark, docs).withColumnsRenamed(
        {"kept": "shard", "node": "slot"}
    )
    sharded = assign_shards(df, 7)
    assert collect_sorted(sharded.drop("shard", "slot")) == collect_sorted(
        df.drop("shard", "slot")
    )
    assert collect_sorted(sharded, "slot", "shard") == [
        divmod(position, 7) for position in range(len(docs))
    ]
    assert not any(
        name in get_executed_plan(sharded)
        for name in ("Python", "Arrow", "SinglePartition")
    )

    columns = ("doc_id", "text", "shard", "slot")
    request.getfixturevalue("tiny_limits")
    assert collect_sorted(
        assign_shards(df.repartition(5, "text"), 7), *columns
    ) == collect_sorted(sharded, *columns)


def test_each_file_contains_a_contiguous_slot_range(spark, tmp_path):
    sharded = assign_shards(
        create_docs_df(spark, [(n, prose(n, 3)) for n in range(50)]), 2
    )
    assert collect_sorted(
        write_shards(sharded, f"{tmp_path}/out", rows_per_file=10)
    ) == collect_sorted(sharded)
    slot_ranges = Counter(
        tuple(pq.read_table(path)["slot"].to_pylist())
        for path in tmp_path.glob("out/*/part-*")
    )
    assert slot_ranges == {
        tuple(range(start, min(start + 10, 25))): 2 for start in (0, 10, 20)
    }
