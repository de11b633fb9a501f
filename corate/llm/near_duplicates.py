"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated into one *node*. An LSH forest generates
candidate node pairs, and each pair is verified against its full sets. When a bucket is too large
for all-pairs comparison, each node is compared with its nearest neighbours, and a
``ShinglePrefixIndex`` then finds any missing edges.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from corate.functions.batches import Batches, Columns, map_batches
from corate.llm.crowds import ShinglePrefixIndex
from corate.llm.lsh_forest import LSHForest
from corate.llm.selection import (
    DOC_KEY_COLUMNS,
    keep_docs,
    select_with_doc_key,
    exclude_docs,
)
from corate.llm.shingles import confirmed, shingle_sets
from corate.llm.texts import slice_batches
from corate.operators.connectivity import connected_components
from corate.operators.ranking import top_per_group
from corate.operators.skew import look_up
from corate.sources.scratch import counted, materialize, materialize_result

# In an oversized bucket, a node is first compared with this many neighbours, by longest common prefix.
CLOSEST_NEIGHBOURS = 2


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, text_hash`` for each document.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Two documents are connected
    if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.

    A text shorter than ``width`` words forms a single shingle. Null texts and texts without words
    match nothing. Null ids sort last. If the lowest id in a group has several texts, one is kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )

    def compute_groups() -> DataFrame:
        forest = LSHForest(threshold)
        sketches = materialize(_compute_sketches(docs, forest, width))
        first_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS, "node")
        ).alias("first")
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, count("*").alias("copies"))
        )
        nodes = materialize(nodes.withColumn("node", col("first.node")))
        duplicated_nodes = counted(
            nodes.filter("copies > 1").selectExpr("digest", "node as chosen")
        )
        lsh_keys = look_up(sketches, duplicated_nodes, ["digest"], ["node"], "left")
        lsh_keys = lsh_keys.filter("n_shingles > 0 and coalesce(node = chosen, true)")
        components = _duplicate_components(
            docs, nodes, forest.neighbours(lsh_keys), Fraction(str(threshold)), width
        )
        return _assign_groups(sketches, nodes, components)

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one row of ``docs`` per near-duplicate group, with all columns, even if that row is duplicated."""
    groups = near_duplicate_groups(docs, threshold, width)
    key_counts = groups.groupBy(*DOC_KEY_COLUMNS, "kept").count()
    duplicate_keys = materialize(key_counts.filter("not kept or count > 1"))
    unique_docs = exclude_docs(docs, duplicate_keys)
    repeated_kept_keys = duplicate_keys.filter("kept")
    if repeated_kept_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_docs(docs, repeated_kept_keys).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, forest: LSHForest, width: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            heads, tails = forest.readings(sets)
            yield {name: batch[name] for name in DOC_KEY_COLUMNS} | {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxh3_128_digest(shingles) for shingles in sets],
                "head": list(heads),
                "tail": list(tails),
            }

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, head array<long>, tail array<long>"
    return map_batches(select_with_doc_key(docs), sketch_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _duplicate_components(
    docs: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    width: int,
) -> DataFrame:
    candidates = candidates.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    candidates = materialize(
        candidates.agg(
            F.max("depth").alias("depth"), bool_or("crowded").alias("crowded")
        )
    )
    endpoints = candidates.selectExpr("explode(array(a, b)) as node", "crowded")
    candidate_nodes = counted(
        endpoints.groupBy("node").agg(bool_or("crowded").alias("crowded"))
    )
    node_sets = _rebuild_shingle_sets(
        docs, materialize(look_up(nodes, candidate_nodes, ["node"], ["node"])), width
    )
    prefix_index = ShinglePrefixIndex(node_sets.filter("crowded"), threshold)
    node_sets = node_sets.select("node", "shingles")

    nearest = top_per_group(
        candidates.filter("crowded and depth > 0"),
        ["a"],
        "depth",
        "b",
        CLOSEST_NEIGHBOURS,
    )
    pairs = (
        candidates.filter("not crowded")
        .select("a", "b")
        .union(nearest.select("a", "b"))
    )
    pairs = materialize(pairs.union(prefix_index.likely_pairs()))
    return prefix_index.complete(
        connected_components(confirmed(pairs, node_sets, threshold))
    )


def _rebuild_shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, width: int
) -> DataFrame:
    """Recompute the shingle set of each candidate node from one representative document."""

    def compute_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], width)
            ]
            yield {
                "digest": [xxh3_128_digest(shingles) for shingles in sets],
                "shingles": sets,
            }

    texts = (
        keep_docs(docs.select("doc_id", "text"), candidate_nodes.select("first.*"))
        .select("text")
        .distinct()
    )
    sets = map_batches(texts, compute_shingles, "digest binary, shingles array<long>")
    node_sets = look_up(
        sets,
        candidate_nodes.select("digest", "node", "crowded"),
        ["digest"],
        ["digest"],
    )
    return materialize(node_sets.drop("digest"))


def _assign_groups(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    members = look_up(nodes, components, ["node"], ["node"], "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    leaders = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("size")
    )
    leaders = leaders.filter("size > 1").select(
        "component", "leader.doc_id", "leader.text_hash"
    )
    leaders = counted(leaders.toDF("component", "leader_id", "leader_hash"))
    leader_by_digest = look_up(members, leaders, ["component"], ["node"]).select(
        "digest", "leader_id", "leader_hash"
    )
    assignments = look_up(
        sketches.drop("head", "tail"),
        counted(leader_by_digest),
        ["digest"],
        ["node"],
        "left",
    )
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader_hash is null, doc_id, leader_id) as component_id",
        "leader_hash is null or (doc_id <=> leader_id and text_hash = leader_hash) as kept",
        "text_hash",
    )
