"""Group near-duplicate embeddings by cosine similarity using NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one point. Random projection trees initialize each point's
neighbour list. Points whose lists changed are then compared with their two-hop neighbours until the
lists converge. A list holds the point's *links* (neighbours at or above the threshold) and the
nearest few below the threshold, regardless of distance. A list that fills up with links is expanded.

A point is *dense* if its list is full of links even at the maximum size. Storing its links would
materialize all pairs of a large group, so they are instead counted exactly and exhaustively in tiles.

Finally, recall is measured against an exact search on a deterministic sample of vectors. If recall
for non-dense points is too low, more trees are added and the descent continues.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from math import acos, cos, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from corate.llm.vector_search import (
    pool_neighbours,
    count_pool_matches,
    tree_neighbours,
)
from corate.operators.connectivity import connected_components
from corate.operators.ranking import top_per_group
from corate.operators.skew import look_up
from corate.sources.scratch import (
    counted,
    materialize,
    materialize_with_metrics,
    materialize_result,
    release,
    row_count,
)

log = logging.getLogger(__name__)

# Growth factor for the number of neighbours requested once a list is full of links.
LIST_GROWTH = 4

# Sentinel for the ``wanted`` column: the probe requests all of its neighbours.
_ALL = 2**62
_RECALL = "coalesce(n_reached, 0) / n_true"
_USABLE = """label is not null and exists(vector, x -> x != 0)
    and forall(vector, x -> x is not null and abs(x) < double('inf'))"""


@dataclass(frozen=True)
class NNDescent:
    """Configuration for an NN-descent search.

    :param threshold: minimum cosine similarity for a link.
    :param n_neighbours: size of a neighbour list before it is expanded.
    :param max_neighbours: maximum number of links in an expanded list.
    :param n_trees: initial number of projection trees, doubled after each failed recall audit.
    :param max_trees: tree count at which doubling stops. A warning is logged if recall is still too low.
    :param audit_stride: the recall audit samples vectors whose id is divisible by this value.
    :param min_recall: minimum fraction of links found, averaged over sampled non-dense vectors.
        Dense vectors are excluded because their links are exact and would inflate the recall.
    """

    threshold: float = 0.98
    n_neighbours: int = 8
    max_neighbours: int = 32
    n_trees: int = 8
    max_trees: int = 128
    audit_stride: int = 100
    min_recall: float = 0.99

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id, n_links, component_id, kept, audited_recall`` for rows of ``vec_id, embedding, label``.

        Vectors with the same label and dimension are compared in double precision. A vector has no
        links if its label is null, if it is null, empty or zero, or if any element is null or
        non-finite. ``component_id`` is the lowest id in the connected component, and that vector is
        marked ``kept``.

        Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the
        greatest ``(label, embedding)``. Other columns are ignored. Empty input gives an empty result.
        """

        def compute_groups() -> DataFrame:
            vectors = materialize(_prepare_vectors(embeddings))
            is_audited = bool_or(col("vec_id") % self.audit_stride == 0).alias(
                "audited"
            )
            points = vectors.filter("digest is not null").groupBy(
                "digest", "space", "vector"
            )
            points = points.agg(
                F.min("vec_id").alias("node"), count("*").alias("copies"), is_audited
            )
            return self._search(vectors, materialize(points))

        return materialize_result(embeddings.sparkSession, compute_groups)

    def _search(self, vectors: DataFrame, points: DataFrame) -> DataFrame:
        exact_counts = count_pool_matches(
            _brute_force_pools(points.filter("audited"), points), points, self.threshold
        )
        ground_truth = materialize(
            exact_counts.filter("probe")
            .groupBy("node")
            .agg(F.sum("n_linked").alias("n_true"))
        )
        graph = points.limit(0).selectExpr(
            "node", "node as other", "0d as cosine", "false as new"
        )
        trees = range(self.n_trees)
        while True:
            graph = self._descend(
                graph, tree_neighbours(points, trees, self.n_neighbours), points
            )
            graph_links = graph.filter(self._linked).select("node", "other")
            dense_nodes = self._dense(graph_links)
            links = materialize(self._links(graph_links, dense_nodes, points))
            link_counts = links.groupBy("node").agg(
                F.sum("n_linked").alias("n_reached")
            )
            point_stats = (
                points.drop("vector")
                .join(link_counts, "node", "left")
                .join(ground_truth, "node", "left")
            )
            point_stats, metrics = materialize_with_metrics(
                point_stats.join(dense_nodes, "node", "left"),
                overall=f"coalesce(avg({_RECALL}), 1)",
                sparse=f"coalesce(avg(if(pool is null, {_RECALL}, null)), 1)",
            )
            recall = metrics["sparse"]
            if recall >= self.min_recall or trees.stop >= self.max_trees:
                break
            trees = range(trees.stop, 2 * trees.stop)
        if recall < self.min_recall:
            log.warning(
                "the audited recall outside dense groups is only %.3f with %d trees",
                recall,
                trees.stop,
            )
        components = connected_components(links.select("node", "lowest"))
        return _assign_groups(vectors, point_stats, components).withColumn(
            "audited_recall", lit(metrics["overall"])
        )

    @property
    def _linked(self) -> Column:
        return col("cosine") >= self.threshold

    @property
    def _reach(self) -> float:
        """Lower bound on the cosine similarity of two points at most three links apart."""
        return cos(min(3 * acos(self.threshold), pi)) - 1e-9

    def _descend(
        self, graph: DataFrame, found: DataFrame, points: DataFrame
    ) -> DataFrame:
        while True:
            merged, metrics = materialize_with_metrics(
                self._merge(graph, found), n_new="count_if(new)"
            )
            release(graph)
            graph = merged
            if not metrics["n_new"]:
                return graph
            found = pool_neighbours(
                self._pools(graph),
                points.join(self._floors(graph), "node"),
                col("floor"),
            )

    def _floors(self, graph: DataFrame) -> DataFrame:
        """Return the minimum cosine needed to enter each list. A pair below both points' minimums has no effect."""
        is_full = count_if(~self._linked) >= self.n_neighbours
        return graph.groupBy("node").agg(
            when(is_full, F.min("cosine")).otherwise(float("-inf")).alias("floor")
        )

    def _merge(self, graph: DataFrame, found: DataFrame) -> DataFrame:
        """Merge the ``found`` pairs into the neighbour lists in both directions. Existing links are never evicted."""
        found = found.selectExpr("stack(2, node, other, other, node)", "cosine", "true")
        cosine = coalesce(F.max(when(~col("new"), col("cosine"))), F.max("cosine"))
        entries = (
            graph.withColumn("new", lit(False)).union(found).groupBy("node", "other")
        )
        entries = entries.agg(
            cosine.alias("cosine"), bool_and("new").alias("new")
        ).withColumn("link", self._linked)
        priority = when(expr("link and not new"), 2).otherwise(col("cosine"))
        ranked = top_per_group(
            entries, ["node", "link"], priority, "other", self.max_neighbours
        )
        return ranked.filter(col("link") | (col("rank") <= self.n_neighbours)).drop(
            "link", "rank"
        )

    def _pools(self, graph: DataFrame) -> DataFrame:
        """Build search pools with points that gained a neighbour as probes and their two-hop neighbours as targets.

        Each pool is keyed by the intermediate neighbour, so a vector is shuffled once per list
        entry rather than once per two-hop path.
        """
        n_links = count_if(self._linked)
        expanded_size = least(LIST_GROWTH * n_links, lit(self.max_neighbours))
        list_stats = graph.groupBy("node").agg(
            when(n_links >= self.n_neighbours, expanded_size)
            .otherwise(self.n_neighbours)
            .alias("wanted"),
            (bool_or("new") & (n_links < self.max_neighbours)).alias("open"),
        )
        probes = graph.join(list_stats.filter("open"), "node").selectExpr(
            "other as pool", "node", "wanted"
        )
        targets = graph.selectExpr("node as pool", "other as node", "0 as wanted")
        return materialize(
            probes.union(
                targets.join(probes.select("pool").distinct(), "pool", "left_semi")
            )
        )

    def _dense(self, graph_links: DataFrame) -> DataFrame:
        """Materialize the dense points, with ``pool`` set to the lowest id among each point and its stored links."""
        degrees = graph_links.groupBy("node").agg(
            least("node", F.min("other")).alias("pool"), count("*").alias("n")
        )
        return counted(degrees.filter(col("n") >= self.max_neighbours).drop("n"))

    def _links(
        self, graph_links: DataFrame, dense_nodes: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Return rows that each count ``n_linked`` links for a ``node`` and define an edge to ``lowest``."""
        dense_counts = []
        if row_count(dense_nodes):
            counts = count_pool_matches(
                self._dense_pools(graph_links, dense_nodes, points),
                points,
                self.threshold,
            )
            counts = look_up(
                materialize(counts), dense_nodes, ["node"], ["lowest"], "left"
            )
            dense_counts.append(
                counts.filter("probe or pool is null").select(
                    "node", "n_linked", "lowest"
                )
            )
            for join_key, salt in (("node", "other"), ("other", "node")):
                graph_links = look_up(
                    graph_links,
                    dense_nodes.toDF(join_key, "pool"),
                    [join_key],
                    [salt],
                    "left_anti",
                )
        duplicate_counts = counted(
            points.filter("copies > 1").selectExpr("node as other", "copies")
        )
        weighted_links = look_up(
            graph_links, duplicate_counts, ["other"], ["node"], "left"
        )
        links = weighted_links.selectExpr(
            "node", "coalesce(copies, 1) as n_linked", "other as lowest"
        )
        return reduce(DataFrame.union, dense_counts, links)

    def _dense_pools(
        self, graph_links: DataFrame, dense_nodes: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Build search pools with each dense point as a probe, keyed by the lowest id within two links of it.

        By the triangle inequality, every point linked to a probe has a cosine similarity of at
        least ``_reach`` with the pool's centre.
        """
        two_hop = look_up(
            graph_links, dense_nodes.toDF("other", "pool"), ["other"], ["node"]
        ).select("node", "pool")
        pool_ids = (
            two_hop.union(dense_nodes).groupBy("node").agg(F.min("pool").alias("pool"))
        )
        probes = materialize(
            pool_ids.join(dense_nodes, "node", "left_semi").selectExpr(
                "pool", "node", "1 as wanted"
            )
        )
        centres = materialize(
            points.join(probes.selectExpr("pool as node").distinct(), "node").drop(
                "vector"
            )
        )
        neighbours = pool_neighbours(
            _brute_force_pools(centres, points), points, self._reach
        )
        targets = neighbours.selectExpr("node", "other", "0").union(
            centres.selectExpr("node", "node", "0")
        )
        return materialize(probes.union(targets))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and give each valid vector a ``digest`` of its label and values."""
    grouped = embeddings.filter("vec_id is not null").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    deduplicated = grouped.agg(
        F.max(struct("label", col("embedding").alias("vector"))).alias("row")
    )
    return deduplicated.select("vec_id", "row.*").selectExpr(
        "vec_id",
        "vector",
        "xxhash64(label, size(vector)) as space",
        f"if({_USABLE}, struct(xxhash64(0, label, vector), xxhash64(1, label, vector)), null) as digest",
    )


def _brute_force_pools(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Build one pool per vector space, with ``queries`` as probes and all points as targets."""
    probes = queries.selectExpr("space as pool", "node", f"{_ALL} as wanted")
    return probes.union(points.selectExpr("space", "node", "0"))


def _assign_groups(
    vectors: DataFrame, points: DataFrame, components: DataFrame
) -> DataFrame:
    members = points.join(components, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(n_reached, 0) as n_links",
        "coalesce(component, node) as lowest",
    )
    members = counted(members.filter("n_links > 0"))
    return look_up(
        vectors.select("vec_id", "digest"), members, ["digest"], ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(lowest, vec_id) as component_id",
        "coalesce(lowest = vec_id, true) as kept",
    )
