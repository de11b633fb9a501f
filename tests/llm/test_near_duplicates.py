"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import crowds, near_duplicates, shingles, tiles
from corate.llm.lsh_forest import LSHForest
from corate.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from corate.operators import skew
from tests.llm.samples import create_docs_df, make_edge_case_docs, prose
from tests.samples import collect_sorted

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_components(docs: list[tuple], threshold: str) -> list[tuple]:
    sets = {}
    for doc_id, text in docs:
        words = text.encode().lower().split()
        sets[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    components = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(
            sets[a] | sets[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if group == max_id else group
                for doc_id, group in components.items()
            }
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], components[doc_id] == doc_id)
        for doc_id in sorted(sets)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["this", "that"])
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with many variants of an omitted text, a chain of cumulative edits, and a shared passage."""
    rng, texts = random.Random(2), [prose(2, 90)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        apply_random_edits(prose(1, 110), rng.randint(1, 3), rng) for _ in range(220)
    ]
    texts += [
        f"{prose(3, 60)} {prose(seed, rng.randint(2, 40))}" for seed in range(100, 170)
    ]
    texts += [
        texts[0].replace("ta", "TA").replace(" ", "\t\n"),
        texts[1].replace("é", "É"),
    ]
    texts += ["two words", "Two  words", "two words more", "words two", "", " "]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("threshold", "broadcast"), [("0.85", True), ("0.8", False)])
def test_groups_match_brute_force(spark, monkeypatch, threshold, broadcast):
    if not broadcast:
        monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    docs = make_near_duplicate_corpus()
    groups = near_duplicate_groups(create_docs_df(spark, docs), float(threshold))
    assert collect_sorted(groups, *COLUMNS) == brute_force_components(docs, threshold)


def test_templated_pages_are_grouped_exactly_without_materializing_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_SIZE", 200)
    monkeypatch.setattr(crowds, "SHINGLES_PER_PLACE", 100)
    rng = random.Random(3)
    docs = []
    candidate_counts = []
    for doc_id in range(400):
        fields = rng.sample(range(200), 3)
        docs.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}-{n}" if n in fields else f"w{n}" for n in range(200)
                ),
            )
        )

    def confirmed_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return shingles.confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", confirmed_spy)
    expected = brute_force_components(docs, "0.85")
    assert 200 < sum(kept for *_, kept in expected) < len(docs)
    assert (
        collect_sorted(
            near_duplicate_groups(create_docs_df(spark, docs), 0.85), *COLUMNS
        )
        == expected
    )
    assert sum(candidate_counts) < 10 * len(docs)


@pytest.mark.parametrize(
    ("n_left", "n_right", "cells"),
    [(7, 9, 1), (7, 9, 100), (1, 30, 10**6), (0, 3, 9), (3, 0, 9)],
)
def test_intersection_sizes_match_python_sets(monkeypatch, n_left, n_right, cells):
    monkeypatch.setattr(shingles, "CELLS_PER_STEP", cells)
    rng = random.Random(cells)
    left, right = (
        [rng.sample(range(-20, 20), rng.randint(0, 40)) for _ in range(n)]
        for n in (n_left, n_right)
    )
    actual = shingles.intersection_sizes(
        *(pa.array(sets, pa.list_(pa.int64())) for sets in (left, right))
    )
    assert actual.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    words = [f"w{n}" for n in range(104)]
    # Doc 20 has 100 shingles. Doc 21 has 85 of them; doc 22 has 84 and shares 69 with doc 21.
    docs = [
        (20, " ".join(words)),
        (21, " ".join(words[:89])),
        (22, " ".join(words[16:])),
    ]
    docs += [
        *make_edge_case_docs(),
        (30, prose(4, 30)),
        (31, f"{prose(8, 60_000)} and more"),
    ]
    assert collect_sorted(
        near_duplicate_groups(create_docs_df(spark, docs), 0.85),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        *[
            (None, None, True),
            (None, 30, False),
            (-7, -7, True),
            (1, 1, True),
            (2, 2, True),
            (3, 3, True),
        ],
        *[(5, 5, True)] * 3,
        *[
            (8, 8, True),
            (20, 20, True),
            (21, 20, False),
            (22, 22, True),
            (30, 30, True),
            (31, 8, False),
        ],
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = prose(1, 50)
    docs = create_docs_df(
        spark,
        [
            (2, text),
            (1, text),
            (1, text),
            (3, f"{text} end"),
            (4, None),
            (None, "other"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, "other"),
        (1, text),
        (4, None),
    ]


def test_oversized_bucket_uses_longer_prefixes_to_limit_candidate_pairs(spark):
    tails = np.random.default_rng(0).permutation(np.repeat(np.arange(100), 3) << 56)
    signatures = [(node, [1], [int(tail)]) for node, tail in enumerate(tails)]
    nodes = spark.createDataFrame(signatures, ["node", "head", "tail"])
    pairs = collect_sorted(
        LSHForest(0.8).neighbours(nodes).filter("a != b"), "a", "b", "crowded"
    )
    assert {
        (a, b, True) for a, b in combinations(range(300), 2) if tails[a] == tails[b]
    } <= set(pairs)
    assert len(pairs) < 400


def test_lsh_forest_has_full_recall_at_threshold_and_few_false_positives(spark):
    forest = LSHForest(0.85)
    rng = np.random.default_rng(1)
    supersets = rng.integers(0, 2**63, (3000, 100)).astype(np.uint64)
    sets = [
        hashes
        for n, superset in enumerate(supersets)
        for hashes in (superset, superset[: 85 if n < 2000 else 30])
    ]
    heads, tails = forest.readings(sets)
    nodes = spark.createDataFrame(
        pa.table({"node": range(len(sets)), "head": list(heads), "tail": list(tails)})
    )
    candidates = (
        forest.neighbours(nodes)
        .filter("depth > 0")
        .selectExpr("a div 2 as pair")
        .distinct()
    )
    assert (
        candidates.filter("pair < 2000").count() == 2000 and candidates.count() < 2015
    )
