"""Classifies document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from corate.llm.kneser_ney import KneserNey
from corate.llm.selection import select_with_doc_key
from corate.operators.skew import look_up
from corate.sources.scratch import counted, materialize, materialize_result

# One in this many trusted texts is held out of training to calibrate thresholds on unseen good text.
CALIBRATION_STRIDE = 5
# Minimum held-out documents for a language to be calibrated on its own data alone.
MIN_CALIBRATION_DOCS = 20
# The sampling error of the mean log probability of n symbols is about this value / sqrt(n).
SAMPLING_ERROR = 2.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.98,
    tolerance: float = 1.2,
) -> DataFrame:
    """Return ``doc_id, lang, n_symbols, perplexity, threshold, kept, text_hash`` for each document.

    ``trusted_ids`` holds the ``doc_id`` of known good documents. The threshold for each ``lang`` is
    ``tolerance`` times the perplexity ``quantile`` of its held-out trusted documents. A language
    (including null) with too few of those falls back to the greater of the global quantile and its
    own median, so a language missing from the training data is not rejected entirely.

    A document is kept if its perplexity is at most its ``threshold``, which includes a length-based
    sampling error margin. Null and empty texts are never kept. Without trusted text, all others are.
    """

    def job() -> DataFrame:
        keyed_docs = select_with_doc_key(docs, "lang")
        trusted_flags = counted(
            trusted_ids.selectExpr("doc_id", "true as trusted").distinct()
        )
        # Split on the text hash so duplicates cannot leak between the training and calibration sets.
        is_held_out = pmod("text_hash", lit(CALIBRATION_STRIDE)) == 0
        training = look_up(
            keyed_docs.filter(~is_held_out).filter("text != ''"),
            trusted_flags,
            ["doc_id"],
            ["text_hash"],
        )
        scores = materialize(KneserNey.fit(training, order).perplexities(keyed_docs))
        scores = look_up(scores, trusted_flags, ["doc_id"], ["text_hash"], "left")
        is_calibration = is_held_out & expr("trusted is true and n_symbols > 1")
        return _apply_perplexity_threshold(
            scores.withColumn("calibrates", is_calibration), quantile, tolerance
        )

    return materialize_result(docs.sparkSession, job)


def _apply_perplexity_threshold(
    scores: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    scores = scores.withColumn("language", xxhash64("lang"))
    held_out_quantile = _approx_quantile(col("calibrates"), quantile)
    global_quantile = lit(scores.agg(held_out_quantile).first()[0]).cast("double")
    fallback = greatest(global_quantile, _approx_quantile(col("n_symbols") > 1, 0.5))
    baseline = when(
        count_if("calibrates") >= MIN_CALIBRATION_DOCS, held_out_quantile
    ).otherwise(fallback)
    thresholds = materialize(
        scores.groupBy("language").agg((tolerance * baseline).alias("threshold"))
    )
    kept_sql = "n_symbols > 1 and perplexity <= threshold as kept"
    joined = look_up(scores, thresholds, ["language"], ["doc_id", "text_hash"])
    joined = joined.withColumn(
        "threshold", col("threshold") * exp(SAMPLING_ERROR / sqrt("n_symbols"))
    )
    return joined.selectExpr(
        "doc_id", "lang", "n_symbols", "perplexity", "threshold", kept_sql, "text_hash"
    )


def _approx_quantile(condition: Column, quantile: float) -> Column:
    """Approximate a perplexity quantile, rounding logs up to thousandths to bound the histogram size."""
    log_bins = when(condition, ceil(1000 * log("perplexity")))
    return exp(percentile(log_bins, quantile) / 1000)
