"""Trains a pair of compression dictionaries to distinguish toxic from ordinary text.

Selecting the most frequent passages of each class would fill both dictionaries with the same common
language, and selection noise would outweigh the few discriminative words. Instead, each dictionary
is trained against the other class. The toxic dictionary holds words whose prefixes are far more
frequent in toxic text. The ordinary dictionary holds the most similarly spelled ordinary words.
Those also occur in toxic text, so they are appended to the toxic dictionary to compress equally in both.

Words are counted and classified on Spark. Only dictionary candidates are collected to the driver.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from corate.functions.batches import (
    Batches,
    Columns,
    map_batches,
    align_batches_to_groups,
)
from corate.operators.skew import spread
from corate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    row_count,
)

# Maximum total size of the toxic words in a dictionary, in bytes.
TOXIC_DICTIONARY_BYTES = 8192
# Extra bytes per dictionary word: two spaces and a separator.
WORD_OVERHEAD = 3
# Longer tokens are not treated as words.
MAX_WORD_LENGTH = 40
STEM_LENGTHS = range(3, 13)
# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio for a stem to count as toxic.
MIN_LIFT = 8
MIN_EVIDENCE = 12


class Dictionaries(NamedTuple):
    """Raw-content zstandard dictionaries, one per class."""

    ordinary: bytes
    toxic: bytes


def train_dictionaries(examples: DataFrame, n_folds: int) -> list[Dictionaries]:
    """Train one dictionary pair per held-out ``fold``, followed by one on all examples.

    Each example has a ``toxic`` label of 0 or 1 and a ``text`` with spaces around every word. Ties
    between equally frequent toxic words are broken by first occurrence, ordered by ``place``.
    """
    splits = range(n_folds + 1)
    words = _classify_words(_word_counts(examples, splits), splits)
    markers = [
        _select_markers(words.filter(col("training") == split)) for split in splits
    ]
    ordinary_dicts = [
        _serialize_dictionary(similar)
        for similar in _similar_harmless_words(words, markers)
    ]
    release(words)
    return [
        Dictionaries(shared, _serialize_dictionary(set(toxic)) + shared)
        for toxic, shared in zip(markers, ordinary_dicts)
    ]


def _word_counts(examples: DataFrame, splits: range) -> DataFrame:
    """Count the distinct words preceding each word, so that duplicated passages count once.

    Produces one count per class and training split. Split ``i`` holds out fold ``i``.
    """
    tokens = examples.selectExpr("place", "fold", "toxic", "split(text, ' +') as words")
    bigram_expr = "posexplode(zip_with(words, array_prepend(words, ''), (word, before) -> array(word, before)))"
    occurrences = tokens.selectExpr(
        "place", "fold", "toxic", f"{bigram_expr} as (position, pair)"
    )
    bigrams = occurrences.groupBy(
        expr("pair[0] as word"), expr("pair[1] as before"), "toxic"
    ).agg(
        expr("bit_or(shiftleft(1, fold)) as folds"),
        expr("min(shiftleft(place, 32) + position) as first_met"),
    )
    counts = [
        expr(f"count_if(toxic = {label} and folds != {1 << split}) as {name}_{split}")
        for label, name in enumerate(["ordinary", "toxic"])
        for split in splits
    ]
    return (
        bigrams.filter("word is not null")
        .groupBy("word")
        .agg(F.min("first_met").alias("first_met"), *counts)
    )


def _classify_words(counts: DataFrame, splits: range) -> DataFrame:
    """Classify each training split's words as toxic (``marked``) or harmless, and materialise the result."""
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts.drop("word", "first_met").columns
    }
    counts, totals = materialize_with_metrics(counts, **sums)

    def classify_partition(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, ["beginning"]):
            stems = [
                pc.utf8_slice_codeunits(batch["closed"], 0, n).dictionary_encode()
                for n in STEM_LENGTHS
            ]
            is_word = pc.utf8_length(batch["closed"]).to_numpy() <= MAX_WORD_LENGTH
            for split in splits:
                count_columns = [f"ordinary_{split}", f"toxic_{split}"]
                ordinary, toxic = (batch[name].to_numpy() for name in count_columns)
                is_toxic = _has_toxic_stem(
                    stems, ordinary, toxic, *(totals[name] for name in count_columns)
                )
                rows = np.flatnonzero(
                    is_word & (np.where(is_toxic, toxic, ordinary) > 0)
                )
                classified = {
                    "training": np.full(len(rows), split),
                    "marked": is_toxic[rows],
                    "n_toxic": toxic[rows],
                }
                yield classified | {
                    name: batch[name].take(rows) for name in ("word", "first_met")
                }

    # The trailing space makes a whole word one of its own stems. Partition by the shortest stem,
    # since words that share any stem also share that one.
    keyed = counts.selectExpr(
        "*",
        "word || ' ' as closed",
        f"xxhash64(left(word, {min(STEM_LENGTHS)})) as beginning",
    )
    partitioned = spread(
        keyed, "beginning", work=row_count(counts)
    ).sortWithinPartitions("beginning")
    schema = "training int, word string, marked boolean, n_toxic long, first_met long"
    words = materialize(map_batches(partitioned, classify_partition, schema))
    release(counts)
    return words


def _has_toxic_stem(
    stems: list[pa.DictionaryArray],
    ordinary_counts: np.ndarray,
    toxic_counts: np.ndarray,
    n_ordinary: int,
    n_toxic: int,
) -> np.ndarray:
    """Return a mask of words that start with a toxic stem. Where stems overlap, use the highest-scoring one."""
    is_toxic = np.zeros(len(toxic_counts), bool)
    if not (n_ordinary and n_toxic):
        return is_toxic
    prior = n_toxic / (n_toxic + n_ordinary)
    candidates = []
    for encoded_stems in stems:
        codes = encoded_stems.indices.to_numpy()
        toxic = np.bincount(codes, toxic_counts)
        ordinary = np.bincount(codes, ordinary_counts)
        scores = _log_likelihood_term(toxic, prior, ordinary) + _log_likelihood_term(
            ordinary, 1 - prior, toxic
        )
        is_significant = (scores >= MIN_EVIDENCE) & (
            toxic * (1 - prior) >= MIN_LIFT * ordinary * prior
        )
        candidates += [
            (scores[code], np.flatnonzero(codes == code))
            for code in np.flatnonzero(is_significant)
        ]
    for _, word_indices in sorted(candidates, key=lambda candidate: -candidate[0]):
        if not is_toxic[word_indices].any():
            is_toxic[word_indices] = True
    return is_toxic


def _select_markers(words: DataFrame) -> list[str]:
    """Return the most frequent toxic words that fit within the dictionary size limit."""
    top_words = (
        words.filter("marked")
        .orderBy(desc("n_toxic"), "first_met")
        .limit(TOXIC_DICTIONARY_BYTES // WORD_OVERHEAD)
    )
    markers = [word for (word,) in top_words.select("word").collect()]
    cumulative_sizes = accumulate(
        len(word.encode()) + WORD_OVERHEAD for word in markers
    )
    return [
        word
        for word, size in zip(markers, cumulative_sizes)
        if size <= TOXIC_DICTIONARY_BYTES
    ]


def _similar_harmless_words(
    words: DataFrame, markers: list[list[str]]
) -> list[set[str]]:
    """Return the harmless words most similar to each training split's markers.

    A global nearest neighbour is also nearest within its partition, so only those candidates are collected.
    """

    def find_local_neighbors(batches: Batches) -> Iterator[Columns]:
        neighbors = [[] for _ in markers]
        for batch in batches:
            for split, split_markers in enumerate(markers):
                batch_words = (
                    batch["word"].filter(pc.equal(batch["training"], split)).to_pylist()
                )
                neighbors[split] = list(
                    _similar_by_affix(split_markers, neighbors[split] + batch_words)
                )
        yield {"training": list(range(len(neighbors))), "words": neighbors}

    harmless = words.filter("not marked").select("training", "word")
    candidates = [[] for _ in markers]
    for split, neighbors in map_batches(
        harmless, find_local_neighbors, "training int, words array<string>"
    ).collect():
        candidates[split] += neighbors
    return list(map(_similar_by_affix, markers, candidates))


def _log_likelihood_term(
    count: np.ndarray, prior: float, others: np.ndarray
) -> np.ndarray:
    """Compute one class's term of the log-likelihood ratio. ``prior`` is its fraction of all words."""
    return count * np.log(
        np.maximum(count, 1) / (np.maximum(count + others, 1) * prior)
    )


def _similar_by_affix(words: list[str], others: list[str]) -> set[str]:
    """Return the entries of ``others`` closest to each of ``words`` by prefix or suffix."""
    suffix_neighbors = _alphabetical_neighbors(
        [word[::-1] for word in words], [word[::-1] for word in others]
    )
    return _alphabetical_neighbors(words, others) | {
        word[::-1] for word in suffix_neighbors
    }


def _alphabetical_neighbors(words: list[str], others: list[str]) -> set[str]:
    """Return the entries of ``others`` adjacent to any of ``words`` in alphabetical order."""
    others = sorted(others)
    indices = (bisect_left(others, word) for word in words)
    return {
        other for index in indices for other in others[max(index - 1, 0) : index + 1]
    }


def _serialize_dictionary(words: set[str]) -> bytes:
    return (
        bytes(8) + b"\0".join(f" {word} ".encode() for word in sorted(words)) + bytes(8)
    )
