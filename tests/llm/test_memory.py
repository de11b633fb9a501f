"""Tests that worker memory usage stays low regardless of text length and vocabulary size."""

import tracemalloc
from fractions import Fraction

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from corate.functions.batches import map_batches
from corate.llm.crowds import ShinglePrefixIndex
from corate.llm.tokens import Encoder
from corate.sources import scratch
from corate.sources.files import plain_writer
from tests.samples import collect_sorted


def test_long_texts_are_sent_to_workers_in_small_batches(spark):
    texts = spark.range(3000, numPartitions=1).selectExpr("repeat('a', 10000) as text")
    batch_sizes_df = map_batches(
        texts, lambda batches: ({"n": [len(batch)]} for batch in batches), "n long"
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 3000 and max(batch_sizes) < 300


def test_encoder_caches_words_outside_python_heap():
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = Encoder(tokenizer.to_str())
    texts = pa.array([" ".join(f"w{n}" for n in range(50_000))])
    tracemalloc.start()
    try:
        assert len(encoder.encode(texts, 1)[0]) == 50_001
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_prefix_index_connects_components_with_one_worker_per_task(spark, monkeypatch):
    plans = []

    def recording_writer(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return plain_writer(df)

    shingle_sets = spark.range(4).selectExpr(
        "id as node", "array_append(sequence(1L, 20L), 100 + id) as shingles"
    )
    index = ShinglePrefixIndex(scratch.materialize(shingle_sets), Fraction(4, 5))
    empty_components = scratch.materialize(
        spark.range(0).selectExpr("id as node", "id as component")
    )
    monkeypatch.setattr(scratch, "plain_writer", recording_writer)
    assert collect_sorted(index.complete(empty_components)) == [(1, 0), (2, 0), (3, 0)]
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_arrow_uses_system_allocator_unless_overridden(spark, monkeypatch):
    def get_allocator_name(batches):
        return ({"name": [pa.default_memory_pool().backend_name]} for _ in batches)

    assert collect_sorted(
        map_batches(spark.range(1), get_allocator_name, "name string")
    ) == [("system",)]
    monkeypatch.setitem(
        spark.sparkContext.environment, "ARROW_DEFAULT_MEMORY_POOL", "mimalloc"
    )
    assert collect_sorted(
        map_batches(spark.range(1), get_allocator_name, "name string")
    ) == [("mimalloc",)]
