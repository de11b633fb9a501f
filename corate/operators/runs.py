"""Packs scores into sorted runs: each row holds a user and arrays for a consecutive range of their movies.

Scores are by far the largest table. Packing reduces them to a fraction of the shuffle size, and
sorting the runs is enough to sort all scores.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from corate.operators.product import UserPartitioning
from corate.sources.scratch import materialize

# Maximum number of scores per run.
RUN_LENGTH = 256

_OWNER = ["task", "user_id"]


@dataclass(frozen=True)
class ScoreRuns:
    """Scores in runs. ``packed`` is a materialized table of ``task, user_id`` and one array per remaining column."""

    packed: DataFrame
    owners: UserPartitioning

    @classmethod
    def store(cls, scores: DataFrame, owners: UserPartitioning) -> "ScoreRuns":
        """Pack scores without shuffling them. They must be partitioned by ``owners`` and unique per user and movie."""
        fields = [
            "item_id",
            *(name for name in scores.columns if name not in (*_OWNER, "item_id")),
        ]
        run = floor(
            (row_number().over(Window.partitionBy(*_OWNER).orderBy("item_id")) - 1)
            / col("run_length")
        )
        if owners.max_stripes == 1:
            scores = scores.withColumn("run_length", lit(RUN_LENGTH))
        else:
            # Movies within a stripe are not consecutive, so striped users get runs of length 1.
            striped_users = owners.homes.filter("stripes > 1").selectExpr(
                "user_id", "1 as run_length"
            )
            scores = owners.with_users(scores, striped_users, "left").fillna(
                RUN_LENGTH, ["run_length"]
            )
        entries = sort_array(collect_list(struct(*fields))).alias("entries")
        runs = scores.withColumn("run", run).groupBy(*_OWNER, "run").agg(entries)
        return cls(
            materialize(runs.select(*_OWNER, *(f"entries.{name}" for name in fields))),
            owners,
        )

    def rows(self) -> DataFrame:
        """Return one row per score."""
        return _explode_runs(self.packed).drop("task")

    def owned_rows(self) -> DataFrame:
        """Return one row per score, repartitioned by ``task`` so later steps can reuse the partitioning."""
        return _explode_runs(self.owners.tasks.send(self.packed))

    def with_items(
        self, rows: DataFrame, item_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a subset of ``owned_rows`` to ``item_values`` by movie, without shuffling ``rows``."""
        lookup_keys = _explode_runs(self.packed.select(*_OWNER, "item_id"))
        return self.owners.tasks.look_up(
            rows, item_values, ["item_id"], how, lookup_keys
        )


def _explode_runs(runs: DataFrame) -> DataFrame:
    return runs.select(
        *_OWNER,
        inline(arrays_zip(*(name for name in runs.columns if name not in _OWNER))),
    )
