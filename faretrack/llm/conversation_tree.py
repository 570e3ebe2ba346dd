"""The prefix tree of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. Most of its figures are counts over the turns
that reach it. Those of its whole subtree come from a centroid decomposition: each component
of the tree is split at its centroid, the deepest node that holds over half of the component. The totals
at or below the centroid are added to all nodes on the path from it to the component's top,
and the parts that are left go through the same. As parts halve, a chain of any depth needs no
more rounds than a bushy tree. A round is a few joins over all components at once; components
small enough for a task are finished there in the same way.

Two facts about the tree replace what a walk would find out. A node lies on the path of every
conversation that reaches it, so the path between two nodes is a range of turns of one
conversation. And the turns at or below a node are counted from the turns left in each of its
conversations, so sizes are known from the start.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrack.llm.tables import join_shared_keys, written

# A component with fewer turns than this is finished in one task.
TASK_TURNS = 20_000
# Stands for a missing conversation id, which is ordered after all others.
NO_ID = (1 << 63) - 1


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The node at each depth of each conversation: conv, depth, turns_left, node, parent, n_chars.

    A node is named by a digest of its parent's name and its last turn. ``turns_left`` counts
    this turn and all after it; the root stands before the first.
    """
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    ids = turns.select(conv) if conversations is None else turns.select(conv).union(conversations.select(conv))
    roots = ids.distinct().select("conv", F.lit(True).alias("is_root"))
    rows = turns.select(conv, "turn", role.alias("role"), text.alias("text"), F.lit(False).alias("is_root"))
    latest_first = Window.partitionBy("conv").orderBy(
        "is_root", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    ordered = (rows.unionByName(roots, allowMissingColumns=True)
               .withColumn("turns_left", F.row_number().over(latest_first).cast("long"))
               .select("conv", "turns_left", "is_root", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"))
               .sortWithinPartitions("conv", F.desc("turns_left")))

    def name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, depth = b"", 0
        for batch in batches:
            depths, nodes, parents = [], [], []
            for is_root, role, text in zip(*(batch.column(i).to_pylist() for i in (2, 4, 5))):
                if is_root:
                    node, depth, parent = b"", 0, None
                else:
                    parent = node
                    own = len(role).to_bytes(8, "little") + role + text
                    node, depth = hashlib.blake2b(parent + own, digest_size=16).digest(), depth + 1
                depths.append(depth)
                nodes.append(node)
                parents.append(parent)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths, pa.int64()), batch.column(1), pa.array(nodes, pa.binary()),
                 pa.array(parents, pa.binary()), batch.column(3)],
                names=["conv", "depth", "turns_left", "node", "parent", "n_chars"])

    return ordered.mapInArrow(name_nodes, "conv long, depth long, turns_left long, node binary, parent binary, n_chars long")


def subtree_sums(parents: list[int], sizes: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Both values summed over each node's subtree, by centroid decomposition.

    ``parents`` gives each node's parent by position, or -1 for the top of a tree. ``sizes``
    are positive weights summed over each subtree.
    """
    children: dict[int, list[int]] = defaultdict(list)
    for node, parent in enumerate(parents):
        children[parent].append(node)
    sizes, split = list(sizes), [False] * len(parents)
    sums = [(0, 0)] * len(parents)
    tops = list(children[-1])
    while tops:
        top = centroid = tops.pop()
        while True:
            heavy = [c for c in children[centroid] if not split[c] and 2 * sizes[c] > sizes[top]]
            if not heavy:
                break
            centroid = heavy[0]
        first = second = 0
        waiting = [centroid]
        while waiting:
            node = waiting.pop()
            first, second = first + values[node][0], second + values[node][1]
            waiting += [c for c in children[node] if not split[c]]
        node, below = centroid, sizes[centroid]
        while True:
            sums[node] = (sums[node][0] + first, sums[node][1] + second)
            sizes[node] -= below
            if node == top:
                break
            node = parents[node]
        split[centroid] = True
        tops += [c for c in children[centroid] if not split[c]]
        if centroid != top:
            tops.append(top)
    return sums


def _finish(group: pa.Table) -> pa.Table:
    """Subtree sums within the components of a group."""
    nodes, parents, tops = (group[name].to_pylist() for name in ("node", "parent", "top"))
    places = {node: i for i, node in enumerate(nodes)}
    inner = [-1 if node == top else places[parent] for node, parent, top in zip(nodes, parents, tops)]
    sums = subtree_sums(inner, group["size"].to_pylist(), list(zip(group["leaves"].to_pylist(), group["saved"].to_pylist())))
    leaves, saved = zip(*sums)
    return pa.table({"node": group["node"], "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64())})


def roll_up(nodes: DataFrame, paths: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """Per node, leaves and saved summed over its subtree.

    ``nodes`` has node, parent, conv (any conversation that reaches it), depth, size (the turns
    at or below it), leaves and saved.
    """
    steps = paths.select("conv", "depth", F.col("node").alias("step"), F.col("parent").alias("step_parent"))
    rest = nodes.withColumn("top", F.lit(b""))
    added = []
    while True:
        parts = written(rest.groupBy("top").agg(F.max("size").alias("whole"), F.min("depth").alias("top_depth"),
                                                F.count("*").alias("uses")), "parts")
        if parts.where(F.col("whole") > task_turns).isEmpty():
            break
        # Nodes with over half of a component are a chain from its top; the centroid is the last of them.
        sized = join_shared_keys(rest, parts, "top", "uses")
        centroids = sized.where((F.col("whole") > task_turns) & (2 * F.col("size") > F.col("whole"))).groupBy("top").agg(
            F.max_by(F.struct("node", "conv", "depth", "size"), "depth").alias("centroid"), F.first("top_depth").alias("top_depth"))
        centroids = written(centroids.join(parts.select("top", "uses"), "top"), "centroids")
        # The next step from the centroid towards a node, if the node lies below it, is the top of a part.
        dealt = join_shared_keys(rest, centroids, "top", "uses")
        onward = dealt.withColumn("next_depth", F.col("centroid.depth") + 1).join(
            steps.withColumnsRenamed({"conv": "step_conv", "depth": "step_depth"}),
            (F.col("conv") == F.col("step_conv")) & (F.col("next_depth") == F.col("step_depth")), "left")
        below = F.coalesce((F.col("depth") >= F.col("next_depth")) & (F.col("step_parent") == F.col("centroid.node")), F.lit(False))
        onward = written(onward.select(
            *rest.columns, F.when(below, F.col("step")).otherwise(F.col("top")).alias("next_top"),
            F.coalesce(F.col("node") == F.col("centroid.node"), F.lit(False)).alias("is_centroid"), below.alias("is_below")), "dealt")
        totals = onward.where("is_below or is_centroid").groupBy("top").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        to_top = centroids.join(totals, "top").select(
            F.col("centroid.conv").alias("conv"), F.col("centroid.depth").alias("last"), "top_depth", "leaves", "saved",
            F.col("centroid.size").alias("less"))
        path = written(steps.join(to_top, "conv").where(F.col("depth").between(F.col("top_depth"), F.col("last"))).select(
            F.col("step").alias("node"), "leaves", "saved", "less"), "path")
        added.append(path.drop("less"))
        rest = written(onward.where("not is_centroid").join(path.select("node", "less"), "node", "left").select(
            "node", "parent", "conv", "depth", (F.col("size") - F.coalesce("less", F.lit(0))).alias("size"), "leaves", "saved",
            F.col("next_top").alias("top")), "rest")
    turns = parts.agg(F.coalesce(F.sum("whole"), F.lit(0))).first()[0]
    groups = F.pmod(F.xxhash64("top"), F.lit(turns // task_turns + 1)).alias("group")
    sums = rest.groupBy(groups).applyInArrow(_finish, "node binary, leaves long, saved long")
    for path in added:
        sums = sums.unionByName(path)
    return sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Rows pass one by one, so a conversation repeated any number of times needs no memory.
    """
    ends = paths.where((F.col("turns_left") == 1) & (F.col("conv") < NO_ID)).select("node", "conv")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    running.update(b",%d" % conv)
                    continue
                if running:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = own, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                             names=["node", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])],
                                             names=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids that
    have no turns. Returned: conv_id, the smallest id among the conversations that start this way;
    depth, the number of turns; parent_conv_id, that of the sequence without its last turn;
    n_convs; n_children, the ways in which it goes on; n_leaves, the sequences at or below it that
    nothing follows; saved_tokens, the characters that need not be processed again at or
    below it if shared turns are processed once; and ends_sha256, a digest of the ids that end here.

    Turns go by ``turn``, nulls first, ties by role, then text. A null role or text counts as
    empty and repeated rows are turns of their own. Turns without a conv_id form one
    conversation that counts like any other; its id is null and no digest has it. Without any conversation there are
    no rows. One task follows the turns of a conversation, one by one.
    """
    paths = written(conversation_paths(turns, conversations), "paths")
    reached = paths.groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("n_chars").alias("n_chars"), F.count("*").alias("n_convs"), F.sum("turns_left").alias("size"))
    reached = written(reached, "nodes")
    children = reached.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(reached.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))),
                    "counted")
    values = nodes.select("node", "parent", "conv", "depth", "size", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"),
                                                   F.col("n_children").alias("uses"))
    found = join_shared_keys(nodes, parents, "parent", "uses").join(roll_up(values, paths, task_turns), "node").join(
        end_digests(paths), "node", "left")
    no_ends = hashlib.sha256(b"").hexdigest()
    return found.select(
        F.nullif("conv", F.lit(NO_ID)).alias("conv_id"), "depth", F.nullif("parent_conv", F.lit(NO_ID)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(no_ends)).alias("ends_sha256"))
