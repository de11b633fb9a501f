"""Scores toxicity by how much better a text compresses with a toxic dictionary than a non-toxic one.

Each sliding window of a text is compressed with both zstandard dictionaries. A window's *gain* is the
number of bytes saved by the toxic dictionary. A logistic regression, calibrated on out-of-fold
examples, converts statistics of the windows that reach each gain threshold into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from corate.functions.batches import Batches, Columns, map_batches, configure_workers
from corate.llm.dictionaries import Dictionaries, train_dictionaries
from corate.llm.selection import select_with_doc_key
from corate.llm.texts import split_at_offsets, flatten, slice_batches, translate
from corate.sources.scratch import materialize, materialize_with_metrics, scratch_scope

TOXIC_THRESHOLD = 0.5
WINDOW_BYTES = 56
WINDOW_STEP = 44
GAIN_THRESHOLDS = np.array([1, 2, 3, 4])
# The peak rolling count over this many windows is also a feature, to detect a toxic passage in a long text.
DENSITY_WINDOWS = 32
CALIBRATION_FOLDS = 3
# Augment every Nth example by prepending non-toxic texts, cycling through these text counts.
AUGMENTATION_STRIDE = 4
AUGMENTATION_SIZES = (4, 16, 64)
# L2 regularization strength for the logistic regression.
RIDGE = 0.3

_SEPARATORS_TO_SPACES = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
)
# Zstandard leaves a block uncompressed unless it shrinks by several bytes, and does not search for
# matches near its ends. Highly compressible padding makes even the smallest gain measurable.
_PADDING_TEMPLATE = b"\x02\x03%b" + b"\x01" * 24


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the logistic regression weights, a few kilobytes in total."""

    dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_bytes: int = 8 << 20,
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Samples whole, deduplicated texts by id hash, up to ``max_examples`` texts and ``max_bytes``
        in total per class. Null labels are ignored, and an id with conflicting labels is treated
        as toxic. If there are no toxic examples, every score is below 0.5.

        The texts stay on the executors. Only one number per window is collected to the driver.
        """
        with scratch_scope(docs.sparkSession):
            sample, class_sizes = _sample_labeled_docs(
                docs, labels, max_examples, max_bytes
            )
            examples = materialize(_prepare_examples(sample))
            *fold_dictionaries, dictionaries = train_dictionaries(
                examples, CALIBRATION_FOLDS
            )
            non_toxic, toxic = _out_of_fold_gains(examples, fold_dictionaries)
        return cls(dictionaries, _calibrate(non_toxic, toxic, class_sizes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted`` for each row. The score is in [0, 1] and depends only on the text.

        ``predicted`` is 1 if the score is at least 0.5. A null or empty text scores 0.
        """
        scored = docs.select("doc_id", self._score_of_text(docs).alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= TOXIC_THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of ``docs`` that are predicted to be toxic, without a shuffle."""
        return docs.filter(self._score_of_text(docs) < TOXIC_THRESHOLD)

    def _score_of_text(self, docs: DataFrame) -> Column:
        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scorer = _CompressionScorer(self.dictionaries)
            logits = []
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                normalised = (
                    _normalise_texts(batch["text"]).cast(pa.large_binary()).to_pylist()
                )
                logits += [
                    _extract_features(scorer.gains(text)) @ self.weights
                    for text in normalised
                ]
            return pa.array(
                _sigmoid(np.array(logits)) * (pc.binary_length(texts).to_numpy() > 0)
            )

        configure_workers(docs.sparkSession)
        return toxicity(_valid_text())


class _CompressionScorer:
    """Computes compression gains for normalised texts using a pair of dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        self._compressors = [
            _build_compressor(dictionaries.ordinary),
            _build_compressor(dictionaries.toxic),
        ]

    def gains(self, text: bytes) -> np.ndarray:
        """Return the compression gain of each window. Every text has at least one window."""
        starts = range(0, max(len(text) - WINDOW_BYTES + WINDOW_STEP, 1), WINDOW_STEP)
        windows = [
            _PADDING_TEMPLATE % text[start : start + WINDOW_BYTES] for start in starts
        ]
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(c.compress, windows)), int)
            for c in self._compressors
        )
        return non_toxic_sizes - toxic_sizes


def _prepare_examples(sample: DataFrame) -> DataFrame:
    """Normalise the sampled texts and assign each to a ``fold`` by its hash."""

    def normalise(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield {name: batch[name] for name in ("place", "fold", "toxic")} | {
                "text": _normalise_texts(batch["text"])
            }

    with_folds = sample.selectExpr(
        "place", f"pmod(text_hash, {CALIBRATION_FOLDS}) as fold", "toxic", "text"
    )
    return map_batches(
        with_folds, normalise, "place long, fold int, toxic int, text string"
    )


def _out_of_fold_gains(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> list[list[np.ndarray]]:
    """Return gains for the non-toxic and toxic examples, using dictionaries trained without each example's fold."""

    def compute_gains(batches: Batches) -> Iterator[Columns]:
        scorers = [
            _CompressionScorer(dictionaries) for dictionaries in fold_dictionaries
        ]
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            gains = [
                scorers[fold].gains(text)
                for fold, text in zip(batch["fold"].to_pylist(), texts)
            ]
            yield {"place": batch["place"], "toxic": batch["toxic"], "gains": gains}

    scored = (
        map_batches(
            examples, compute_gains, "place long, toxic int, gains array<short>"
        )
        .toArrow()
        .sort_by("place")
    )
    gains_by_class = (
        scored["gains"].filter(pc.equal(scored["toxic"], label)) for label in (0, 1)
    )
    return [list(gains.to_numpy()) for gains in gains_by_class]


def _extract_features(gains: np.ndarray) -> np.ndarray:
    """Build features from text length and the count, rate and peak rolling count of windows reaching each threshold.

    A window whose gain is n times the threshold is counted n times.
    """
    cumulative_counts = np.cumsum(
        np.maximum(gains, 0)[:, None] // GAIN_THRESHOLDS, axis=0
    )
    rolling_counts = cumulative_counts.copy()
    rolling_counts[DENSITY_WINDOWS:] -= cumulative_counts[:-DENSITY_WINDOWS]
    counts = cumulative_counts[-1]
    peak_counts = rolling_counts.max(axis=0)
    scaled_rates = 3 * np.sqrt(counts / len(gains))
    return np.concatenate(
        [[1, np.log(len(gains))], np.log1p(counts), scaled_rates, np.log1p(peak_counts)]
    )


def _calibrate(
    non_toxic: list[np.ndarray], toxic: list[np.ndarray], class_sizes: list[int]
) -> np.ndarray:
    """Fit the logistic regression weights on the gains of both classes.

    Some examples are augmented by prepending many non-toxic ones, so the model learns that a toxic
    passage matters in a text of any length, and that length alone does not imply toxicity.
    """
    rng = np.random.default_rng(0)
    features = []
    labels = []
    sample_weights = []
    for label, examples in enumerate([non_toxic, toxic]):
        augmented = (
            np.concatenate(
                [
                    *(
                        non_toxic[index]
                        for index in rng.choice(len(non_toxic), n_prepended)
                    ),
                    gains,
                ]
            )
            for gains, n_prepended in zip(
                examples[::AUGMENTATION_STRIDE] if non_toxic else [],
                cycle(AUGMENTATION_SIZES),
            )
        )
        rows = list(map(_extract_features, chain(examples, augmented)))
        # Reweight each class to its proportion of all labels, regardless of its proportion of the sample.
        weight = (
            (len(non_toxic) + len(toxic))
            * class_sizes[label]
            / max(sum(class_sizes) * len(rows), 1)
        )
        features = features + rows
        labels = labels + [label] * len(rows)
        sample_weights = sample_weights + [weight] * len(rows)
    n_features = len(_extract_features(np.zeros(1)))
    return _fit_logistic_regression(
        np.reshape(features, (-1, n_features)),
        np.array(labels),
        np.array(sample_weights),
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Delimit words with spaces and convert them to title case.

    This makes matching case-insensitive and prevents a word from matching inside another word.
    """
    data, offsets = flatten(texts)
    padded = np.insert(
        translate(data, _SEPARATORS_TO_SPACES),
        np.concatenate([offsets[:-1], offsets[1:]]),
        ord(" "),
    )
    return pc.utf8_title(
        split_at_offsets(padded, offsets + 2 * np.arange(len(offsets))).view(
            pa.large_string()
        )
    )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return a bounded sample indexed by ``place``, and the counts of documents labeled non-toxic and toxic."""
    doc_labels = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels, class_sizes = materialize_with_metrics(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
            "turn", xxhash64("doc_id")
        ),
        ordinary="count_if(toxic = 0)",
        toxic="count_if(toxic = 1)",
    )

    def sample_class(
        df: DataFrame, label: int, limit: int, *tiebreakers: str
    ) -> DataFrame:
        return (
            df.filter(col("toxic") == label).orderBy("turn", *tiebreakers).limit(limit)
        )

    sampled_ids = sample_class(doc_labels, 0, max_examples).union(
        sample_class(doc_labels, 1, max_examples)
    )
    by_text = (
        select_with_doc_key(docs)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("toxic", "text_hash", "text")
    )
    examples = materialize(
        by_text.agg(F.min("turn").alias("turn")).withColumn("text", _valid_text())
    )
    lengths = examples.select(
        "toxic", "turn", "text_hash", octet_length("text").alias("length")
    )
    selected_keys = []
    for label in (0, 1):
        rows = sample_class(
            lengths.filter(col("length") <= max_bytes), label, max_examples, "text_hash"
        ).collect()
        cumulative_bytes = accumulate(row.length for row in rows)
        selected_keys += [
            (row.turn, row.text_hash)
            for row, total in zip(rows, cumulative_bytes)
            if total <= max_bytes
        ]
    keys = np.array(sorted(selected_keys), np.int64).reshape(-1, 2)
    positions = pa.table(
        [*keys.T, np.arange(len(keys))], names=["turn", "text_hash", "place"]
    )
    sample = examples.join(
        broadcast(docs.sparkSession.createDataFrame(positions)), ["turn", "text_hash"]
    )
    return sample, [class_sizes["ordinary"], class_sizes["toxic"]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method, with a prior that favours the non-toxic class."""
    identity = np.eye(features.shape[1])
    weights = prior = -2 * identity[0]
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - labels)) + RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + RIDGE * identity
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return weights
