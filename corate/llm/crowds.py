"""Exact set similarity search for the missing edges in a large group of candidate sets.

With shingles globally ordered from rare to common, the overlap of two sets is bounded by their
suffixes starting at the first shared shingle (Xiao, Wang, Lin and Yu, 2008), so only a set's prefix
is needed to find candidates. Sets that are already connected need no comparison, which makes large
groups of near-duplicates cheap. Sets just below the threshold, such as pages generated from one
template, are compared in tiles so that their pairs are never materialised as rows.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from corate.functions.batches import Columns
from corate.llm.shingles import intersection_sizes, meets_jaccard_threshold
from corate.llm.tiles import map_tiles
from corate.operators.connectivity import (
    connected_components,
    local_connected_components,
)
from corate.operators.skew import look_up, with_join_hint
from corate.sources.scratch import counted, materialize, row_count

# Shingles per tile slot. A set's weight in a tile is its size divided by this, rounded up.
SHINGLES_PER_PLACE = 1024


class ShinglePrefixIndex:
    """Inverted index of prefix shingles, built from materialised ``node, shingles`` rows.

    A shingle's *hub* is the set whose suffix from that shingle is the largest fraction of its size,
    making it the most likely match for the other sets.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets = sets.select("node", "shingles")
        self._threshold = threshold
        exploded = sets.selectExpr(
            "node", "bigint(size(shingles)) as size", "explode(shingles) as shingle"
        )
        shared = counted(exploded.groupBy("shingle").count().filter("count > 1"))
        suffix_size = "bigint(row_number() over (partition by node order by count desc, shingle)) as rest"
        ranked = look_up(exploded, shared, ["shingle"], ["node"]).selectExpr(
            "shingle", "node", "size", suffix_size
        )
        prefixes = materialize(
            ranked.filter(
                meets_jaccard_threshold(col("rest"), expr("size + rest"), threshold)
            )
        )
        hubs = prefixes.groupBy("shingle").agg(
            expr("max(struct(rest / size, node, size, rest)) as hub"),
            F.min("size").alias("smallest"),
        )
        hub_columns = (
            f"hub.{name} as other_{name}" for name in ("node", "size", "rest")
        )
        hubs = counted(hubs.selectExpr("shingle", "smallest", *hub_columns))
        is_candidate = meets_jaccard_threshold(
            col("rest"), expr("size + smallest"), threshold
        )
        self._postings = look_up(prefixes, hubs, ["shingle"], ["node"]).filter(
            is_candidate
        )

    def likely_pairs(self) -> DataFrame:
        """Return candidate pairs ``a, b`` of each set and its highest-ranked hub."""
        candidates = self._postings.filter(
            self._may_link() & expr("node != other_node")
        )
        best_hub = expr(
            "max_by(other_node, struct(other_rest / other_size, other_node)) as b"
        )
        return candidates.groupBy(col("node").alias("a")).agg(best_hub)

    def complete(self, components: DataFrame) -> DataFrame:
        """Merge the materialised ``components`` wherever two indexed sets meet the similarity threshold."""
        members = self._pools(components)
        if not row_count(members):
            return components
        sets = self._sets.join(
            with_join_hint(members.select("node"), row_count(members)),
            "node",
            "left_semi",
        )
        connect = partial(_tile_components, threshold=self._threshold)
        weight = f"ceil(size / {SHINGLES_PER_PLACE})"
        # Materialise here: a task with two Python steps starts two workers, and the executor keeps both alive.
        edges = materialize(
            map_tiles(members, sets, connect, "node long, component long", weight)
        )
        return connected_components(components.union(edges))

    def _pools(self, components: DataFrame) -> DataFrame:
        """Materialise candidate pools of probes and targets, keyed by hub.

        Any two similar sets from different components share at least one pool.
        """
        postings = look_up(self._postings, components, ["node"], ["shingle"], "left")
        postings = look_up(
            postings,
            components.toDF("other_node", "of_hub"),
            ["other_node"],
            ["node"],
            "left",
        )
        # If two sets are in different components, at least one is outside the hub's component.
        probes = materialize(
            postings.filter("coalesce(component, node) != coalesce(of_hub, other_node)")
        )
        bounds = probes.groupBy("shingle").agg(
            F.min("size").alias("other_size"), F.max("rest").alias("other_rest")
        )
        candidates = look_up(
            self._postings.drop("other_size", "other_rest"),
            counted(bounds),
            ["shingle"],
            ["node"],
        )
        columns = ["other_node as pool", "node", "size"]
        targets = candidates.filter(self._may_link()).selectExpr(*columns, "0")
        return counted(
            probes.selectExpr(*columns, "1 as wanted").union(targets).distinct()
        )

    def _may_link(self) -> Column:
        return meets_jaccard_threshold(
            least("rest", "other_rest"), expr("size + other_size"), self._threshold
        )


def _tile_components(tile: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Map each set in a tile to the lowest node it is connected to through similar probe-target pairs."""
    nodes, sizes, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "wanted")
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_probe == 0)
    overlaps = intersection_sizes(
        tile["shingles"].take(probes), tile["shingles"].take(targets)
    )
    rows, columns = np.nonzero(
        meets_jaccard_threshold(
            overlaps, sizes[probes, None] + sizes[targets], threshold
        )
    )
    roots = nodes[local_connected_components(len(tile), probes[rows], targets[columns])]
    return {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
