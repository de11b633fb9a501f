"""Tests license scanning on synthetic documents, and banded alignment against an unbanded reference."""

import random

import numpy as np
import pytest

from corate.llm import licenses
from corate.llm.license_templates import TEMPLATES, Template
from corate.llm.licenses import align, scan_licenses, winnow
from tests.llm.samples import create_docs_df, make_edge_case_docs, prose
from tests.samples import collect_sorted


def full_alignment_score(template: list[int], words: list[int]) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores[row, column] + (
                licenses.MATCH_SCORE if word == template_word else -licenses.EDIT_COST
            )
            gap = (
                max(scores[row, column + 1], scores[row + 1, column])
                - licenses.EDIT_COST
            )
            scores[row + 1, column + 1] = max(0, diagonal, gap)
    return scores.max()


def test_wide_band_finds_optimal_local_alignment():
    rng = random.Random(1)
    for _ in range(200):
        template = rng.choices(range(4), k=12)
        words = rng.choices(range(4), k=20)
        assert align(template, words, 0, 20).score == full_alignment_score(
            template, words
        )


def test_winnow_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(0, 50, 500), window=4)
    assert np.diff([-1, *positions, 500]).max() <= 4 and len(positions) < 250


def test_distinguishes_similar_license_templates(spark):
    docs = [
        (n, f"Ünï 🙂 {prose(n, 20)}\n{template.text}\n{prose(n, 5)}")
        for n, template in enumerate(TEMPLATES)
    ]
    matches = collect_sorted(
        scan_licenses(create_docs_df(spark, docs)),
        "doc_id",
        "license",
        "form",
        "coverage",
        "start",
        "end",
    )
    assert [(*row[1:4], docs[row[0]][1][row[4] : row[5]]) for row in matches] == [
        (template.license, template.form, 1.0, template.text.rstrip("./"))
        for template in TEMPLATES
    ]


def test_edits_reduce_coverage_and_near_misses_do_not_match(spark):
    words = [f"w{n}" for n in range(100)]
    templates = [*TEMPLATES, Template("Made-Up", "text", " ".join(words))]
    edited_words = [
        *words[10:40],
        "put",
        "in",
        *words[40:60],
        "other",
        *words[61:70],
        *words[74:],
    ]
    docs = [
        (1, " * ".join(edited_words).upper()),
        (2, " ".join(words[:49])),
        (3, "Released under the Zebra License. All rights of way are reserved."),
        (4, "All rights reserved. All rights reserved. Licensed under CC BY-NC 4.0"),
    ]
    result = scan_licenses(create_docs_df(spark, docs), templates)
    assert collect_sorted(result, "doc_id", "start", "license", "coverage") == [
        (1, 0, "Made-Up", 0.85),
        (2, None, None, None),
        (3, None, None, None),
        (4, 0, "All-Rights-Reserved", 1.0),
        (4, 21, "All-Rights-Reserved", 1.0),
        (4, 42, "CC-BY-NC-4.0", 1.0),
    ]


def test_edge_case_docs_yield_one_row_each_and_long_text_is_not_truncated(spark):
    long_text = f"{prose(1, 400_000)} Released under the MIT License"
    result = scan_licenses(
        create_docs_df(
            spark,
            [
                *make_edge_case_docs(),
                (9, long_text),
                (10, "all rights"),
                (11, "reserved"),
            ],
        )
    )
    assert result.count() == len(make_edge_case_docs()) + 3
    assert collect_sorted(result.dropna(), "doc_id", "license", "end") == [
        (9, "MIT", len(long_text))
    ]


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_docs_df(spark, []), [Template("Short", "statement", "too short")]
        )
