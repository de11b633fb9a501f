"""MinHash LSH: finds sets with a high Jaccard similarity without comparing all pairs.

Each set holds a movie's raters or a user's history, as rows of ``set_id, member``. LSH banding
generates candidate pairs, which are then verified exactly. False negatives are possible, but
every reported similarity is exact.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corate.operators.pairs import tiled_pairs
from corate.operators.similarity import jaccard
from corate.operators.skew import (
    KeySplit,
    look_up,
    materialize_lookup_table,
    hash_bucket,
    with_join_hint,
    spread,
)
from corate.sources.scratch import (
    counted,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# With 56 bands of 4 hashes, a pair is a candidate with probability 0.97 at similarity 0.5 and 0.09 at 0.2.
HASHES_PER_BAND = 4
BANDS_PER_ROW, ROWS_PER_SET = 8, 7
# Sets up to this size are compared as arrays, larger ones by joining on their members.
MAX_PACKED_SIZE = 2048
# Initial number of sets per sub-bucket ("lane") when searching for k matches, and its growth factor.
FIRST_WIDTH, WIDENING = 64, 8
# Large sub-buckets are split into blocks of about this many sets; query sets are replicated to each block.
SETS_PER_BLOCK = 16_384
# Cost of comparing a set with the rest of its sub-bucket, relative to processing one ordinary row.
LANE_WORK = 16

_LANE = ["bucket", "lane"]


class MinHashIndex:
    """An LSH index that assigns each set with at least ``min_size`` members to one bucket per band."""

    def __init__(self, members: DataFrame, min_size: int):
        sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
        sizes, metrics = materialize_with_metrics(
            sizes.filter(col("size") >= min_size),
            largest="max(size)",
            n_members="sum(size)",
        )
        n_members = metrics["n_members"] or 0
        self._has_large_sets = (metrics["largest"] or 0) > MAX_PACKED_SIZE
        # Co-locate each set's members, salting only the large sets.
        salt = hash_bucket(["member"], ceil(col("size") / MAX_PACKED_SIZE))
        members = members.join(sizes, "set_id").withColumn("part", salt)
        n_hashed_rows = n_members * ROWS_PER_SET
        self._members = materialize(
            spread(members, "set_id", "part", work=n_hashed_rows).drop("part")
        )
        small_sets = spread(
            self._members.filter(col("size") <= MAX_PACKED_SIZE),
            "set_id",
            work=n_hashed_rows,
        )
        member_arrays = materialize(
            small_sets.groupBy("set_id").agg(
                sort_array(collect_list("member")).alias("members")
            )
        )
        self._packed = with_join_hint(member_arrays, n_members)

        # A small set is smaller than its MinHash signature, so hash it in its existing partition.
        buckets = _band_buckets(small_sets)
        if self._has_large_sets:
            buckets = buckets.union(
                _band_buckets(self._members.filter(col("size") > MAX_PACKED_SIZE))
            )
        buckets = materialize(buckets)
        bucket_sizes = (
            buckets.groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
            .filter("crowd > 1")
        )
        self._buckets = materialize(buckets.join(materialize(bucket_sizes), "bucket"))

    def similar_pairs(self, threshold: float) -> DataFrame:
        """Find pairs ``set_a < set_b`` with a ``similarity`` of at least ``threshold``.

        Identical sets would collide in every band, so they are deduplicated before the search and
        each representative's matches are expanded to all of its duplicates.
        """
        fingerprint = struct(
            *(expr(f"bit_xor(xxhash64({seed}, member))") for seed in range(2))
        ).alias("contents")
        fingerprints = materialize(self._members.groupBy("set_id").agg(fingerprint))
        representatives = counted(
            fingerprints.groupBy("contents").agg(F.min("set_id").alias("first"))
        )
        duplicate_map = counted(
            look_up(fingerprints, representatives, ["contents"], ["set_id"]).select(
                "first", "set_id"
            )
        )

        entries = self._buckets.join(
            representatives.selectExpr("first as set_id"), "set_id"
        ).select("bucket", "set_id", "size")
        pairs = tiled_pairs(materialize(entries), ["bucket"], "set_id").filter(
            "a.set_id < b.set_id"
        )
        matches = self._verified(pairs, threshold).union(
            representatives.selectExpr("first", "first", "1d")
        )
        for join_key, other_col in (("set_a", "set_b"), ("set_b", "set_a")):
            matches = materialize(matches)
            split = KeySplit.measure(
                duplicate_map.toDF(join_key, "twin"), [join_key], FIRST_WIDTH
            )
            matches = split.join(
                duplicate_map.toDF(join_key, "twin"), matches, ["twin"], split.n_pairs
            )
            matches = matches.select(
                col("twin").alias(join_key), other_col, "similarity"
            )
        # Pairs of identical sets appear in both orders; all other pairs appear once.
        return matches.filter("set_a < set_b or similarity < 1").selectExpr(
            "least(set_a, set_b) as set_a",
            "greatest(set_a, set_b) as set_b",
            "similarity",
        )

    def some_matches(self, threshold: float, k: int) -> DataFrame:
        """For each ``set_a``, find up to ``k`` sets ``set_b`` with a similarity of at least ``threshold``.

        Popular members produce large buckets, whose sets usually have more than enough matches.
        Buckets are therefore split into small sub-buckets first, and only sets with too few matches
        retry with larger ones, up to the whole bucket. Member arrays are shuffled to the sub-bucket
        and compared there, so a pair of small sets is only shuffled if it matches.
        """
        entries, n_entries = materialize_with_count(
            self._buckets.join(self._packed, "set_id", "left")
        )
        max_bucket_sizes = materialize(
            entries.groupBy("set_id").agg(F.max("crowd").alias("crowd"))
        )
        top_matches = pending = None
        for attempt in count():
            width = FIRST_WIDTH * WIDENING**attempt
            sub_bucket = hash_bucket(["set_id", "bucket"], ceil(col("crowd") / width))
            queries = candidates = entries.withColumn("lane", sub_bucket)
            if pending is not None:
                queries = candidates.join(pending, "set_id", "left_semi")
                candidates = candidates.join(
                    materialize_lookup_table(queries.select(*_LANE).distinct()),
                    _LANE,
                    "left_semi",
                )
            pairs = _candidate_pairs(queries, candidates, width, n_entries * LANE_WORK)
            matches = _packed_matches(pairs, threshold)
            if self._has_large_sets:
                large_pairs = pairs.filter(
                    greatest("a.size", "b.size") > MAX_PACKED_SIZE
                )
                matches = matches.unionByName(self._verified(large_pairs, threshold))
            top_matches = materialize(
                _best_matches(
                    (
                        matches
                        if top_matches is None
                        else matches.unionByName(top_matches)
                    ),
                    k,
                )
            )

            completed = (
                top_matches.groupBy(col("set_a").alias("set_id"))
                .count()
                .filter(col("count") >= k)
            )
            pending = max_bucket_sizes.filter(col("crowd") > width).join(
                completed, "set_id", "left_anti"
            )
            pending, n_pending = materialize_with_count(pending.select("set_id"))
            if not n_pending:
                return top_matches
            entries = entries.filter(col("crowd") > width)
            pending = with_join_hint(pending, n_pending)

    def _verified(self, pairs: DataFrame, threshold: float) -> DataFrame:
        """Return the distinct pairs whose exact similarity meets ``threshold``, prefiltering by set size."""
        flat_pairs = pairs.selectExpr(
            "a.set_id set_a", "b.set_id set_b", "a.size n_a", "b.size n_b"
        )
        larger_size = greatest("n_a", "n_b")
        candidates = flat_pairs.filter(
            least("n_a", "n_b") >= threshold * larger_size
        ).distinct()
        if self._has_large_sets:
            candidates = materialize(candidates)
        overlaps = (
            candidates.join(self._packed.toDF("set_a", "of_a"), "set_a")
            .join(self._packed.toDF("set_b", "of_b"), "set_b")
            .select(
                *flat_pairs.columns,
                size(array_intersect("of_a", "of_b")).alias("n_both"),
            )
        )
        if self._has_large_sets:
            members = self._members.filter(col("size") >= threshold * MAX_PACKED_SIZE)
            members = members.select("set_id", "member")
            overlaps = overlaps.unionByName(
                candidates.filter(larger_size > MAX_PACKED_SIZE)
                .join(members.toDF("set_a", "member"), "set_a")
                .join(members.toDF("set_b", "member"), ["set_b", "member"])
                .groupBy(*flat_pairs.columns)
                .agg(F.count("*").alias("n_both"))
            )
        similarities = overlaps.select("set_a", "set_b", jaccard().alias("similarity"))
        return similarities.filter(col("similarity") >= threshold)


def _candidate_pairs(
    queries: DataFrame, candidates: DataFrame, width: int, work: float
) -> DataFrame:
    """Pair each set in ``queries`` (``a``) with every other set in its sub-bucket (``b``).

    Both sides include ``bits``, a 64-bit bitmap in which each member's hash sets one bit.
    """
    n_blocks = ceil(least("crowd", lit(width)) / SETS_PER_BLOCK).cast("int")
    assigned_block = hash_bucket(["set_id"], n_blocks)
    probe_block = (
        assigned_block
        if width <= SETS_PER_BLOCK
        else explode(sequence(lit(0), n_blocks - 1))
    )
    bitmap_expr = "aggregate(members, 0L, (bits, member) -> bits | shiftleft(1L, hash(member) & 63)) as bits"

    def prepare_join_side(sets: DataFrame, alias: str) -> DataFrame:
        partitioned = spread(sets.drop("crowd"), *_LANE, "block", work=work)
        return partitioned.selectExpr(
            *_LANE, "block", f"struct(set_id, size, members, {bitmap_expr}) as {alias}"
        )

    left = prepare_join_side(queries.withColumn("block", probe_block), "a")
    right = prepare_join_side(candidates.withColumn("block", assigned_block), "b")
    return left.join(right.hint("merge"), [*_LANE, "block"]).filter(
        "a.set_id != b.set_id"
    )


def _packed_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the ``_candidate_pairs`` of small sets whose exact similarity meets ``threshold``."""
    flat_pairs = pairs.selectExpr(
        "a.set_id set_a", "b.set_id set_b", "a.size n_a", "b.size n_b", "a", "b"
    )
    # The Hamming distance between the bitmaps is a lower bound on the size of the symmetric difference.
    may_match = expr("bit_count(a.bits ^ b.bits)") <= ceil(
        expr("n_a + n_b") * (1 - threshold) / (1 + threshold)
    )
    overlaps = flat_pairs.withColumn(
        "n_both", size(array_intersect("a.members", "b.members"))
    )
    similarities = overlaps.select(
        "set_a", "set_b", when(may_match, jaccard()).alias("similarity")
    )
    return similarities.filter(col("similarity") >= threshold)


def _best_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each set's top ``k`` distinct matches.

    Duplicates share a dense rank, so Spark can apply the rank limit before the shuffle.
    """
    window = Window.partitionBy("set_a").orderBy(desc("similarity"), "set_b")
    return (
        matches.withColumn("rank", dense_rank().over(window))
        .filter(col("rank") <= k)
        .drop("rank")
        .distinct()
    )


def _band_buckets(members: DataFrame) -> DataFrame:
    """Compute one LSH ``bucket`` per set and band.

    Min-hashes are partially aggregated before the shuffle, so sets of any size are supported.
    """

    def build_band_expr(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        min_hashes = ", ".join(f"min(xxhash64(mixed, {seed}))" for seed in seeds)
        return f"xxhash64({min_hashes})"

    replicated = members.withColumn("row", explode(lit(list(range(ROWS_PER_SET)))))
    hashed = replicated.withColumn("mixed", xxhash64("member", "row"))
    bands = expr(f"array({', '.join(map(build_band_expr, range(BANDS_PER_ROW)))})")
    signatures = hashed.groupBy("set_id", "size", "row").agg(bands.alias("bands"))
    return signatures.select("set_id", "size", explode("bands").alias("bucket"))
