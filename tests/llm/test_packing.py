"""Tests for bin packing against the optimum on small inputs, and for the document-to-sequence round trip."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corate.llm.bins import best_fit_decreasing, lower_bound, repack
from corate.llm.packing import chunk_documents, pack_chunks, build_sequences
from corate.llm.tokens import read_tokenizer
from tests.llm.samples import create_docs_df, sort_rows, make_edge_case_docs
from tests.samples import create_df, collect_sorted

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    length, *rest = lengths
    choices = {
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    }
    return min(
        min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    return len(next_offsets)


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 30))
def test_optimum_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    )
    bins = repack(lengths, best_fit_decreasing(lengths, capacity), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert lengths.sum() / capacity <= lower_bound(lengths, capacity)
    assert (
        lower_bound(lengths, capacity)
        <= min_bin_count(lengths.tolist(), capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 12, 6), ([70] * 6 + [31] * 6, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_repacking_across_suboptimal_partitions_reduces_sequence_count(spark):
    lengths = np.array(
        sorted(random.Random(1).choices(range(20, 50), k=240), reverse=True)
    )
    baseline_counts = [
        best_fit_decreasing(lengths[partition::12], 100).max() + 1
        for partition in range(12)
    ]
    chunks = create_df(
        spark, [(i, 0, int(length)) for i, length in enumerate(lengths)], PIECE_SCHEMA
    )
    packed = pack_chunks(chunks, 100, partition_size=20)
    assert collect_sorted(packed, *chunks.columns) == collect_sorted(chunks)
    partition_stats = collect_sorted(
        packed.select("part", "lower_bound", "n_sequences").distinct()
    )
    assert all(bound <= n_sequences for _, bound, n_sequences in partition_stats)
    assert (
        validate_and_count_sequences(packed, 100)
        == sum(n_sequences for *_, n_sequences in partition_stats)
        < sum(baseline_counts)
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    tokenizer = read_tokenizer("word_bpe_49k.json")
    capacity = 128
    docs = [*make_edge_case_docs(), (9, "a " * 127), (10, "a " * 128)]
    reference = Tokenizer.from_str(tokenizer)
    packed = pack_chunks(
        chunk_documents(create_docs_df(spark, docs), tokenizer, 1, capacity),
        capacity,
        partition_size=300,
    )
    encoded = [
        (i, [*reference.encode(text or "", add_special_tokens=False).ids, 1])
        for i, text in docs
    ]
    expected = [
        (i, ids[start : start + capacity])
        for i, ids in encoded
        for start in range(0, len(ids), capacity)
    ]

    actual = []
    for _, doc_ids, lengths, ids in collect_sorted(build_sequences(packed)):
        chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += [(i, chunk.tolist()) for i, chunk in zip(doc_ids, chunks)]
    assert sort_rows(actual) == sort_rows(expected)
    assert collect_sorted(packed.filter("doc_id > 8"), "doc_id", "piece", "start") == [
        (9, 0, 0),
        (10, 0, 0),
        (10, 1, 128),
    ]
    assert (
        validate_and_count_sequences(packed, capacity)
        <= sum(len(ids) for _, ids in encoded) / capacity + 5
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack_chunks(create_df(spark, [(1, 0, length)], PIECE_SCHEMA), 100)
