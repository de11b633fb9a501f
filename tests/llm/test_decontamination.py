"""Tests phrase search and decontamination against brute-force scans."""

import random

import pytest
from pyspark.sql.functions import transform

from corate.llm.decontamination import measure_contamination
from corate.llm.phrase_index import PhraseIndex, term_of, extract_words
from corate.operators import skew
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_docs,
    prose,
    with_conflicting_columns,
)
from tests.samples import create_df, collect_sorted


def brute_force_matches(phrase: list[str], words: list[str], slop: int):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1], positions[-1] - start + 1 - len(phrase)


@pytest.mark.parametrize(("slop", "broadcast"), [(0, False), (3, True)])
def test_search_matches_brute_force(spark, tmp_path, monkeypatch, slop, broadcast):
    if not broadcast:
        monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    rng = random.Random(3)
    texts = [rng.choices("aaabbcd", k=150) for _ in range(6)]
    phrases = [rng.choices("aabcd", k=length) for length in (1, 2, 3, 3, 4, 5, 6)] + [
        ["a"] * 4,
        ["a", "z"],
    ]
    index = PhraseIndex.build(
        create_docs_df(spark, list(enumerate(map(" ".join, texts)))),
        f"{tmp_path}/index",
    )
    queries = create_df(
        spark, list(enumerate(map(" ".join, phrases))), "phrase bigint, text string"
    )
    matches = index.search(
        queries.select(
            "phrase", transform(extract_words("text"), term_of).alias("terms")
        ),
        slop,
    )
    assert collect_sorted(
        matches.join(index.documents(), "doc"),
        "phrase",
        "doc_id",
        "first",
        "last",
        "gaps",
    ) == [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for match in brute_force_matches(phrase, words, slop)
    ]


def test_reports_overlap_matched_items_and_near_matches(spark):
    question = "what is the sum of one and two and three in Latin"
    items = [
        (9, question),
        (9, question),
        (10, question.upper()),
        (11, "Éclair 42"),
        (12, "?!"),
        (13, None),
    ]
    items += [(None, "no id")]
    docs = [
        (20, f"So, {question.replace(' ', '_-')}?"),
        (21, question.removeprefix("what is ")),
        (22, question.removeprefix("what is the ")),
        (23, question.replace("one", "just one")),
        (24, "ÉCLAIR 42, éclair 42, no id"),
        (25, f"{prose(1, 50_000)} {question}"),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )
    result = measure_contamination(
        create_docs_df(spark, docs + make_edge_case_docs()), benchmark
    ).drop("text_hash")
    assert collect_sorted(result.filter("doc_id >= 20")) == [
        (20, 13, 12, 2, ["10", "9"], True, 0),
        (21, 10, 10, 2, ["10", "9"], True, 0),
        (22, 9, 0, 0, [], False, 0),
        (23, 13, 0, 0, [], False, 2),
        (24, 6, 4, 1, ["11"], True, 0),
        (25, 50_012, 12, 2, ["10", "9"], True, 0),
    ]
    assert collect_sorted(
        result.filter("coalesce(doc_id, 0) < 20 and not contaminated"),
        "doc_id",
        "n_words",
    ) == [
        *[(None, 0), (None, 30), (-7, 4), (1, 0), (2, 0), (3, 0)],
        *[(5, 30), (5, 30), (5, 30), (8, 60_000)],
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = measure_contamination(
        create_docs_df(spark, [(1, "some words")]),
        create_df(spark, [], "item_id bigint, text string"),
    )
    assert collect_sorted(result, "doc_id", "n_words", "contaminated") == [
        (1, 2, False)
    ]
