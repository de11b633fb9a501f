"""Sparse multiplication of user profiles by matrix rows, partitioned so that no product term is shuffled.

Terms far outnumber ratings and cells. Each user is therefore assigned to a task, and each matrix row
is packed into arrays and replicated once to every task whose users need it. Only then are the arrays
exploded into terms, which are summed locally.

* Users with the same most expensive movie are co-located, because they need many of the same rows.
  So are users whose most expensive movies have similar rows.
* The candidates of a user with very many terms are split into stripes, each scored in a separate task.

If the measured size of the required rows is small enough, they are broadcast instead.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from corate.operators import skew
from corate.operators.matrix import row_totals
from corate.operators.tasks import Tasks
from corate.sources.scratch import (
    counted,
    materialize,
    materialize_with_metrics,
    project_columns,
    row_count,
)

# Approximate maximum number of cells in each packed chunk of a matrix row.
STRIPE_WIDTH = 1024
# Number of cells per row that the top-k search scans first.
HEAD_WIDTH = 128
# Target number of terms per task, subject to the task limit. Aggregation is fastest in small hash tables.
TERMS_PER_TASK = 400_000

CANDIDATE = ["user_id", "task", "item_id"]

# Values per weighted cell: two movie ids, a count and a total.
_CELL_VALUES = 4
_REQUEST = ["task", "item_id", "stripes", "stripe"]


@dataclass(frozen=True)
class UserPartitioning:
    """Assignment of users to the tasks that score them.

    ``homes`` maps each user to their first ``task`` and their number of ``stripes``, a power of two up to
    ``max_stripes``. Profiles have at most ``longest`` rows. Without ``homes``, users are hashed by id.
    """

    tasks: Tasks
    homes: DataFrame | None = None
    max_stripes: int = 1
    longest: int = 0

    @property
    def per_user(self) -> list[str]:
        """Grouping keys for per-user aggregation, which avoid a shuffle if no user is striped."""
        return ["task", "user_id"] if self.max_stripes == 1 else ["user_id"]

    def of_profiles(self, profiles: DataFrame, n_rows: int) -> DataFrame:
        """Like ``of_users``, for ``n_rows`` materialized profile entries. The result is cheap to rescan."""
        if self.homes is None:
            return self.of_users(profiles)
        if self.longest > skew.ROWS_PER_TASK:
            assigned = skew.look_up(profiles, self.homes, ["user_id"], ["item_id"])
        else:
            unsalted_split = skew.KeySplit(
                ["user_id"], None, row_count(self.homes), n_rows
            )
            assigned = unsalted_split.look_up(profiles, self.homes, ["item_id"], 2)
        return materialize(self._in_every_stripe(assigned))

    def of_users(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``task`` of its user, adding ``stripe`` and ``stripes``."""
        return self._in_every_stripe(self._at_home(rows))

    def of_candidates(self, rows: DataFrame) -> DataFrame:
        """Add the ``task`` that scores each row's movie for its user. Users without terms may be dropped."""
        if "task" in rows.columns:
            return rows
        task = (col("task") + _id_bucket("item_id", col("stripes"))) % self.tasks.count
        return self._at_home(rows).withColumn("task", task).drop("stripes")

    def with_users(
        self, rows: DataFrame, user_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``user_values``, which has one row per user, without shuffling ``rows``."""
        return self.tasks.join(
            rows, self.of_users(user_values).drop("stripes", "stripe"), ["user_id"], how
        )

    def _at_home(self, rows: DataFrame) -> DataFrame:
        if self.homes is None:
            return rows.withColumns(
                {"task": _id_bucket("user_id", self.tasks.count), "stripes": lit(1)}
            )
        return rows.join(
            skew.with_join_hint(self.homes, 3 * row_count(self.homes)), "user_id"
        )

    def _in_every_stripe(self, rows: DataFrame) -> DataFrame:
        stripe = (
            lit(0)
            if self.max_stripes == 1
            else expr("explode(sequence(0, stripes - 1))")
        )
        return rows.withColumn("stripe", stripe).withColumn(
            "task", expr(f"(task + stripe) % {self.tasks.count}")
        )


@dataclass(frozen=True)
class Workload:
    """Cost statistics for a sparse product, collected in one pass over its two materialized inputs.

    ``rows`` has the ``total``, ``width`` and ``n_terms`` of each movie's matrix row, and ``pieces``
    has the number of chunks for each wide row. Similar rows tend to have the same ``landmarks``:
    their lowest movie id and their strongest neighbour.
    ``n_cells`` counts the cells used in the product. If that is a subset of the matrix, ``needed_rows``
    has the ``item_a`` of the required rows. ``widest`` is the maximum width of a required row.
    """

    profiles: DataFrame
    matrix: DataFrame
    rows: DataFrame
    landmarks: DataFrame
    raters: skew.KeySplit
    pieces: skew.KeySplit
    needed_rows: DataFrame | None
    n_cells: int
    widest: int
    n_terms: float
    n_head_terms: float
    has_negative_cells: bool
    given_owners: UserPartitioning | None

    @classmethod
    def measure(
        cls,
        profiles: DataFrame,
        matrix: DataFrame,
        owners: UserPartitioning | None = None,
    ) -> "Workload":
        """Count the cells and profile entries of each movie.

        For a subset of a larger product, pass that product's ``owners`` to reuse its user partitioning.
        """
        entries = profiles.selectExpr("item_id as item_a")
        row_stats = row_totals(
            matrix.select("item_a", "item_b", "n").unionByName(
                entries, allowMissingColumns=True
            ),
            expr("min(n) as lowest"),
            expr("min(item_b) as first_id"),
            expr("max_by(item_b, if(item_b = item_a, null, n)) as strongest_id"),
            F.count("n").alias("width"),
            expr("double(count_if(n is null)) as entries"),
        )
        shares_expr = f"int(ceil(entries / {skew.ROWS_PER_TASK})) as shares"
        items, metrics = materialize_with_metrics(
            row_stats.selectExpr("*", shares_expr),
            keep="width > 0",
            n_items="count(item_id)",
            n_entries="sum(entries)",
            n_hot="count_if(shares > 1)",
            n_wide=f"count_if(width > {STRIPE_WIDTH})",
            n_negative="count_if(lowest < 0)",
            n_cells="sum(width)",
            n_needed="sum(if(entries > 0, width, 0))",
            widest="max(if(entries > 0, width, 0))",
            n_terms="sum(entries * width)",
            n_head_terms=f"sum(entries * least(width, {HEAD_WIDTH}))",
        )
        stats = {name: value or 0 for name, value in metrics.items()}
        hot_items = skew.hot_keys(items, ["item_id"], stats["n_hot"])
        chunks = items.selectExpr(
            "item_id", f"int(ceil(width / {STRIPE_WIDTH})) as shares"
        )
        needed_rows = items.filter("entries > 0").selectExpr("item_id as item_a")
        should_prune = 2 * stats["n_needed"] < stats["n_cells"]
        return cls(
            profiles=profiles,
            matrix=matrix,
            rows=project_columns(
                items, "item_id", "total", "width", "entries * width as n_terms"
            ),
            landmarks=items.selectExpr("first_id", "strongest_id", "item_id as anchor"),
            raters=skew.KeySplit(
                ["item_id"], hot_items, stats["n_items"], int(stats["n_entries"])
            ),
            pieces=skew.KeySplit(
                ["item_id"],
                skew.hot_keys(chunks, ["item_id"], stats["n_wide"]),
                stats["n_items"],
            ),
            needed_rows=needed_rows if should_prune else None,
            n_cells=stats["n_needed" if should_prune else "n_cells"],
            widest=stats["widest"],
            n_terms=stats["n_terms"],
            n_head_terms=stats["n_head_terms"],
            has_negative_cells=stats["n_negative"] > 0,
            given_owners=owners,
        )

    @cached_property
    def owners(self) -> UserPartitioning:
        """The assignment of users to scoring tasks."""
        if self.given_owners:
            return self.given_owners
        tasks = Tasks(
            skew.task_count(self.rows.sparkSession, self.n_terms, TERMS_PER_TASK)
        )
        if (
            skew.fits_broadcast(self.n_cells * _CELL_VALUES)
            and self._has_bounded_users()
        ):
            return UserPartitioning(tasks)
        costs = self.raters.look_up(
            self.profiles.select("user_id", "item_id"),
            self.rows.drop("total"),
            ["user_id"],
            2,
        )
        log2_stripes = f"least(ceil(log2(ceil(sum(width) / {skew.ROWS_PER_TASK}))), {tasks.count.bit_length() - 1})"
        users = costs.groupBy("user_id").agg(
            expr("max_by(item_id, n_terms) as anchor"),
            expr("sum(width) as work"),
            expr("count(*) as length"),
            expr(f"shiftleft(1, int({log2_stripes})) as stripes"),
        )
        users, metrics = materialize_with_metrics(
            users,
            max_stripes="max(stripes)",
            of_other_users="sum(length) - max(length)",
        )
        assignments = counted(
            tasks.deal_in_order(
                users.drop("length"), "user_id", self.n_terms, self.landmarks
            )
        )
        # Entries without a matrix row were not counted here, and might all belong to the longest profile.
        max_profile_length = self.raters.n_rows - (metrics["of_other_users"] or 0)
        return UserPartitioning(
            tasks, assignments, metrics["max_stripes"] or 1, max_profile_length
        )

    def _has_bounded_users(self) -> bool:
        """Check for oversized profiles. Only heavy duplication gives a user more terms than the matrix has cells."""
        max_profile_length = (
            self.profiles.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
        )
        return max(max_profile_length, self.widest) <= max(
            STRIPE_WIDTH, self.raters.n_keys
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The profile entries, replicated for each ``task`` of their user."""
        return self.owners.of_profiles(self.profiles, self.raters.n_rows)

    @cached_property
    def requests(self) -> tuple[DataFrame, float]:
        """A materialized table of the row stripes each task needs, and the total number of replicated cells."""
        distinct_requests = self.entries.select(*_REQUEST).distinct()
        widths = self.raters.look_up(
            distinct_requests, self.rows.select("item_id", "width"), ["task"]
        )
        materialized, metrics = materialize_with_metrics(
            widths, n_copied="sum(width / stripes)"
        )
        return materialized.select(*_REQUEST), metrics["n_copied"] or 0

    @property
    def totals(self) -> DataFrame:
        """``item_id, total`` for each row of the matrix."""
        return project_columns(self.rows, "item_id", "total")

    def costliest_rows(self, count: int, min_terms: float) -> dict[int, float]:
        """Return term counts by movie for the ``count`` most expensive rows with at least ``min_terms`` terms."""
        if self.n_terms < min_terms:
            return {}
        rows_by_cost = self.rows.filter(col("n_terms") >= min_terms).orderBy(
            desc("n_terms"), "item_id"
        )
        return {row.item_id: row.n_terms for row in rows_by_cost.take(count)}

    def needed(self, cells: DataFrame) -> DataFrame:
        """Filter ``cells`` to the matrix rows in ``needed_rows``, if set."""
        return (
            cells
            if self.needed_rows is None
            else cells.join(self.needed_rows, "item_a", "left_semi")
        )

    def with_items(
        self, rows: DataFrame, item_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join candidates to ``item_values`` by movie, without shuffling or recomputing the candidates."""
        lookup_keys = _packed_rows(self, self.matrix, []).selectExpr(
            "task", "explode(item_b) as item_id"
        )
        return self.owners.tasks.look_up(
            rows, item_values, ["item_id"], how, wanted=lookup_keys
        )


def multiply(
    load: Workload, cells: DataFrame, *profile_cols: str, by_user: bool = True
) -> DataFrame:
    """Return one term per profile entry of ``load`` and cell in its movie's row, partitioned by ``task``.

    The profile's movie becomes ``source_id`` and the cell's ``item_b`` becomes ``item_id``. The result
    includes ``profile_cols`` and all columns of ``cells``, so pass only those needed.
    Disable ``by_user`` to skip sorting by user when the terms are only filtered, not summed.
    """
    owners = load.owners
    if owners.max_stripes == 1 and skew.fits_broadcast(
        load.n_cells * len(cells.columns)
    ):
        entries = owners.tasks.send(
            load.entries.selectExpr(
                "task", "user_id", "item_id as source_id", *profile_cols
            )
        )
        renamed_cells = load.needed(cells).withColumnsRenamed(
            {"item_a": "source_id", "item_b": "item_id"}
        )
        return entries.join(broadcast(renamed_cells), "source_id")

    join_keys = _REQUEST if owners.max_stripes > 1 else ["task", "item_id"]
    value_cols = [name for name in cells.columns if name not in ("item_a", "item_b")]
    entries = owners.tasks.send(
        load.entries.select(*join_keys, "user_id", *profile_cols)
    )
    joined = entries.join(
        _packed_rows(load, cells, value_cols).hint("merge"), join_keys
    ).drop("stripes", "stripe")
    # Sorting by user keeps each user's sums in the CPU cache, and few of them are split across spills.
    ordered = joined.sortWithinPartitions("user_id") if by_user else joined
    sources = ordered.withColumnRenamed("item_id", "source_id")
    exploded = sources.select("*", posexplode("item_b").alias("position", "item_id"))
    fields = {name: expr(f"{name}[position]") for name in value_cols}
    return exploded.withColumns(fields).drop("item_b", "position")


def group_by_candidate(terms: DataFrame) -> GroupedData:
    """Group the output of ``multiply`` by user and candidate, without a shuffle."""
    return terms.groupBy(*CANDIDATE)


def _packed_rows(load: Workload, cells: DataFrame, value_cols: list[str]) -> DataFrame:
    """Send each task the row chunks it needs, as arrays of ``item_b`` and of each of ``value_cols``.

    A row's chunk count is a multiple of every stripe count, so each chunk falls within one stripe.
    """
    max_stripes = load.owners.max_stripes
    # Sizing these shuffles by term count would put nearly every row in its own shuffle block.
    requests, n_replicated = load.requests
    work = max(n_replicated, load.n_cells)
    n_chunks = expr(f"int(ceil(shares / {max_stripes}) * {max_stripes})")
    chunked = load.pieces.with_shares(
        load.needed(cells).withColumnRenamed("item_a", "item_id")
    )
    chunked = chunked.select(
        "item_id", _id_bucket("item_b", n_chunks).alias("piece"), "item_b", *value_cols
    )
    # One array per field takes little more than half the bytes of an array of structs.
    packed = (
        skew.spread(chunked, "item_id", "piece", work=work)
        .groupBy("item_id", "piece")
        .agg(sort_array(collect_list(struct("item_b", *value_cols))).alias("cells"))
        .select(
            "item_id", "piece", *(f"cells.{name}" for name in ("item_b", *value_cols))
        )
    )
    requests = load.pieces.with_shares(requests)
    requests = requests.select(
        *_REQUEST, explode(sequence("stripe", n_chunks - 1, "stripes")).alias("piece")
    )
    requests = skew.spread(requests, "item_id", "piece", work=work)
    return load.owners.tasks.send(
        requests.join(packed.hint("merge"), ["item_id", "piece"]).drop("piece")
    )


def _id_bucket(column: str, n_buckets: Column | int) -> Column:
    """Return the hash bucket of an id, consistent across tables that use different integer widths."""
    return skew.hash_bucket([col(column).cast("string")], n_buckets)
