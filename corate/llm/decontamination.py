"""Detects documents that contain benchmark passages, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, transform, xxhash64

from corate.llm.phrase_index import PhraseIndex, term_of, extract_words
from corate.operators.skew import look_up
from corate.sources.scratch import materialize, materialize_result, new_scratch_path


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id, text`` rows.

    A window is ``window_size`` consecutive words of an item, or the entire item if it is shorter.
    In addition to ``doc_id``, ``n_words`` and ``text_hash``, the result contains:

    * ``n_hit``: the number of words covered by exact window matches; ``contaminated`` is true if any exist.
    * ``n_items`` and ``items``: the count and ids (sorted as strings) of items with an exact match.
    * ``n_near_items``: the number of other items with a window that matches with up to ``slop`` inserted words.

    Null texts have no words, and an item without words matches nothing. Duplicate items count once.
    An item with a null id contributes to ``n_hit``, but is not listed or counted as an item.
    """
    spark = docs.sparkSession

    def build_report() -> DataFrame:
        index = PhraseIndex.build(docs, new_scratch_path(spark, "postings"))
        windows = materialize(_benchmark_windows(benchmark, window_size))
        matches = materialize(
            index.search(windows.select("phrase", "terms").distinct(), slop)
        )
        stats = _count_matched_words(matches).join(
            _aggregate_matched_items(matches, windows.drop("terms")), "doc", "right"
        )
        return (
            index.documents()
            .join(stats, "doc", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) as n_hit",
                "bigint(size(coalesce(items, array()))) as n_items",
                "coalesce(items, array()) as items",
                "n_hit is not null as contaminated",
                "coalesce(n_near_items, 0) as n_near_items",
                "text_hash",
            )
        )

    return materialize_result(spark, build_report)


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct ``item, phrase, terms`` rows. Identical windows share the same ``phrase`` hash."""
    terms = transform(extract_words("text"), term_of).alias("terms")
    items = benchmark.select(col("item_id").cast("string").alias("item"), terms).filter(
        "size(terms) > 0"
    )
    starts = items.withColumn(
        "start",
        expr(f"explode(sequence(1, greatest(size(terms) - {window_size - 1}, 1)))"),
    )
    windows = starts.select(
        "item", F.slice("terms", "start", window_size).alias("terms")
    ).distinct()
    return windows.withColumn("phrase", xxhash64("terms"))


def _count_matched_words(matches: DataFrame) -> DataFrame:
    positions = matches.filter("gaps = 0").selectExpr(
        "doc", "explode(sequence(first, last)) as position"
    )
    return positions.groupBy("doc").agg(count_distinct("position").alias("n_hit"))


def _aggregate_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    item_matches = look_up(matches, windows, ["phrase"], ["doc", "first"])
    best_matches = item_matches.groupBy("doc", "item").agg(F.min("gaps").alias("gaps"))
    return best_matches.groupBy("doc").agg(
        expr("array_sort(collect_list(item) filter (where gaps = 0)) as items"),
        expr("count(item) filter (where gaps > 0) as n_near_items"),
    )
