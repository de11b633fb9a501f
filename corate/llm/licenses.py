"""Detect license texts and statements in documents, including edited or truncated ones.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) to build a small
inverted index that is serialized with each task. Fingerprints that a document shares with a
template at similar offsets identify a candidate match, which is scored by a banded local alignment
around that offset. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from corate.functions.batches import Batches, Columns, map_batches
from corate.llm.license_templates import TEMPLATES, Template
from corate.llm.selection import DOC_KEY_COLUMNS, select_with_doc_key
from corate.llm.texts import flatten, ngram_hashes, slice_batches, split_words

GRAM_WORDS = 3
# Every window of this many n-grams has a fingerprint, so any shared run of four words is detected.
WINNOW_WINDOW = 2
# A candidate must match this fraction of a template's fingerprints, scaled by the minimum coverage.
MIN_FINGERPRINT_SHARE = 0.3
# Maximum number of words by which an alignment may deviate from the offset of its fingerprints.
BAND = 16
MATCH_SCORE, EDIT_COST = 2, 1
# The index is sent to every task, so the total word count across templates is capped.
MAX_TEMPLATE_WORDS = 2_000_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FILTER_MASK = (1 << 18) - 1
_MATCH_SCHEMA = "license string, form string, coverage double, matched_words int, start long, end long"


class Alignment(NamedTuple):
    """The best local alignment: its score, matched word count and word span in the document."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, license, form, coverage, matched_words, start, end, text_hash`` for each match.

    ``coverage`` is the fraction of the template's words matched in order, ignoring punctuation and
    ASCII case. ``text[start:end]`` is the matched span, in characters. When matches overlap, the
    one with the highest alignment score is reported; ties are broken by higher coverage, then by
    template order. A document with no match, including a null or empty one, produces one row with
    null match columns.
    """
    index = TemplateIndex(templates, min_coverage)

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield {name: batch[name] for name in DOC_KEY_COLUMNS} | {
                "matches": index.matches(batch["text"])
            }

    schema = f"doc_id long, text_hash long, matches array<struct<{_MATCH_SCHEMA}>>"
    doc_matches = map_batches(select_with_doc_key(docs), scan_batches, schema)
    return doc_matches.selectExpr("doc_id", "inline_outer(matches)", "text_hash")


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the fingerprint positions: the minimum hash in each window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: list[int], words: list[int], offset: int, band: int, min_start: int = 0
) -> Alignment:
    """Run banded Smith-Waterman on ``words[min_start:]``, aligning template word ``i`` near word ``i + offset``."""
    zero_cell = (0, 0, 0)
    best, prev_row = Alignment(*zero_cell, 0), {}
    for i, template_word in enumerate(template):
        curr_row = {}
        for j in range(
            max(i + offset - band, min_start), min(i + offset + band + 1, len(words))
        ):
            diagonal = prev_row.get(j - 1, zero_cell)
            score, matched, start = max(
                diagonal, prev_row.get(j, zero_cell), curr_row.get(j - 1, zero_cell)
            )
            cell = (score - EDIT_COST, matched, start)
            if words[j] == template_word:
                score, matched, start = diagonal
                cell = max(
                    cell, (score + MATCH_SCORE, matched + 1, start if matched else j)
                )
            if cell[0] > 0:
                curr_row[j] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, j + 1)
        prev_row = curr_row
    return best


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = _word_hash_lists([template.text for template in templates])
        self._required = [
            set(words) for words in _word_hash_lists([t.required for t in templates])
        ]
        if any(len(words) < GRAM_WORDS for words in self._words):
            raise ValueError(f"a template needs at least {GRAM_WORDS} words")
        if sum(map(len, self._words)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"scan for templates of at most {MAX_TEMPLATE_WORDS} words at a time"
            )
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._needed: list[float] = []
        for template_id, words in enumerate(self._words):
            ngrams = ngram_hashes(np.array(words, np.uint64), GRAM_WORDS)
            positions = winnow(ngrams).tolist()
            self._needed.append(MIN_FINGERPRINT_SHARE * min_coverage * len(positions))
            for pos in positions:
                self._postings.setdefault(int(ngrams[pos]), []).append(
                    (template_id, pos)
                )
        self._filter = np.zeros(_FILTER_MASK + 1, bool)
        self._filter[[ngram & _FILTER_MASK for ngram in self._postings]] = True

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches in each text, ordered by start position."""
        (data, byte_bounds), words = flatten(texts), split_words(texts, _SEPARATORS)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, seeds in self._seeds(words.hashes, words.bounds).items():
            start, end = words.bounds[row : row + 2]
            # UTF-8 continuation bytes do not count towards character offsets.
            continuation_positions = np.flatnonzero(
                data[byte_bounds[row] : byte_bounds[row + 1]] >> 6 == 2
            )
            for template_id, best in self._best_matches(
                words.hashes[start:end].tolist(), seeds
            ):
                span = np.array(
                    [words.starts[start + best.start], words.ends[start + best.end - 1]]
                )
                span -= byte_bounds[row]
                span -= np.searchsorted(continuation_positions, span)
                coverage = best.matched / len(self._words[template_id])
                results[row].append(
                    (
                        *self._templates[template_id][:2],
                        coverage,
                        best.matched,
                        *span.tolist(),
                    )
                )
        return results

    def _seeds(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, list[int]]]:
        """Return the relative offset of every shared fingerprint, grouped by text and template."""
        ngrams = ngram_hashes(hashes, GRAM_WORDS)
        positions = np.flatnonzero(self._filter[(ngrams & _FILTER_MASK).view(np.int64)])
        rows = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + GRAM_WORDS <= bounds[rows + 1]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        seeds: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for row, pos, ngram in zip(
            rows.tolist(),
            (positions - bounds[rows]).tolist(),
            ngrams[positions].tolist(),
        ):
            for template_id, template_pos in self._postings.get(ngram, ()):
                seeds[row][template_id].append(pos - template_pos)
        return seeds

    def _best_matches(
        self, words: list[int], seeds: dict[int, list[int]]
    ) -> list[tuple[int, Alignment]]:
        candidates = [
            (i, match)
            for i, offsets in seeds.items()
            for match in self._alignments(i, words, offsets)
        ]
        candidates.sort(
            key=lambda match: (-match[1].score, len(self._words[match[0]]), match[0])
        )
        covered, selected = np.zeros(len(words), bool), []
        for template_id, alignment in candidates:
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                selected.append((template_id, alignment))
        return sorted(selected, key=lambda match: match[1].start)

    def _alignments(
        self, template_id: int, words: list[int], offsets: list[int]
    ) -> Iterator[Alignment]:
        """Yield an alignment for each occurrence of a template, from left to right."""
        template = self._words[template_id]
        offsets = np.sort(offsets)
        prev_end = 0
        band = min(BAND, len(template) // 4)
        support = np.searchsorted(offsets, offsets + band, "right") - np.searchsorted(
            offsets, offsets - band
        )
        for offset in np.unique(offsets[support >= self._needed[template_id]]).tolist():
            alignment = align(template, words, offset, band, prev_end)
            has_required_words = self._required[template_id].issubset(
                words[alignment.start : alignment.end]
            )
            if has_required_words and alignment.matched >= max(
                self._min_coverage * len(template), 1
            ):
                prev_end = alignment.end
                yield alignment


def _word_hash_lists(texts: list[str]) -> list[list[int]]:
    words = split_words(pa.array(texts, pa.string()), _SEPARATORS)
    return [words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)]
