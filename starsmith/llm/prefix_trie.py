"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share the nodes of those turns.
A node is known by its smallest member and its depth, as a conversation has one
node of each depth.

Sums over subtrees come from an Euler tour: every node has an arc that enters it
and one that leaves it, linked in the order of a walk around the tree.  The sums
of all weights that follow an arc are found by ranking this list
(:mod:`.list_sums`); a subtree's sum is the difference between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.list_sums import ONE_TASK, sums_from_here

SIBLING_GROUPS = 4096
EXIT = 1 << 40  # steps of the arcs that leave a node count down from here, after all that enter one
NODE = ["depth", "first", "second"]
PIECE = 1 << 16


def conversation_prefixes(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row per conversation and depth from 0: conv_id, depth, node and parent digests, bytes of the last text, and whether it ends there."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = turns.select("conv_id", "turn", F.octet_length("text").cast("bigint").alias("bytes"),
                         F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("depth", F.row_number().over(in_order).cast("bigint")).withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    # A node's digest is the sum without carry of its turns' digests, each bound to its place.
    deeper = placed.select("conv_id", "depth", F.bit_xor("a").over(so_far).alias("first"), F.bit_xor("b").over(so_far).alias("second"), "a", "b", "bytes",
                           F.lead("depth").over(in_order).isNull().alias("ends"))
    deeper = deeper.select("conv_id", *NODE, F.col("first").bitwiseXOR(F.col("a")).alias("up_first"), F.col("second").bitwiseXOR(F.col("b")).alias("up_second"), "bytes", "ends")
    members = turns.select("conv_id", F.lit(1).alias("n"))
    if ids is not None:
        members = members.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.lit(0).alias("n")))
    zero = F.lit(0).cast("bigint")
    root = members.groupBy("conv_id").agg(F.sum("n").alias("n")).select(
        "conv_id", *(zero.alias(c) for c in ("depth", "first", "second", "up_first", "up_second", "bytes")), (F.col("n") == 0).alias("ends"))
    return root.unionByName(deeper)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as few rows of ids with commas between."""
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in NODE), strict=True))
        ids = batch.column("conv_id").to_pylist()
        out, lo = [], 0
        for hi in range(1, len(keys) + 1):
            if hi == len(keys) or keys[hi] != keys[lo]:
                out.append((*keys[lo], ids[lo], ",".join(map(str, ids[lo:hi]))))
                lo = hi
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out, strict=True))), [*NODE, "least", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces in order, one piece held at a time."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
            if node == key:
                digest.update(b",")
            else:
                if key is not None:
                    out.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out, strict=True))), [*NODE, "digest"])
    if key is not None:
        yield pa.record_batch([pa.array([x]) for x in (*key, digest.hexdigest())], [*NODE, "digest"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """(node, digest) of the sorted ids of the conversations that end at a node; any number may end at one."""
    kinds = "depth long, first long, second long"
    pieces = (prefixes.where("ends").select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(_joined_ids, f"{kinds}, least long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "least").mapInArrow(_digests, f"{kinds}, digest string")


def _siblings(tops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of each parent's ``tops`` (conv_id, depth, parent), and the one that follows each.

    A parent can have any number of them, so they are linked within groups, and the groups with each other.
    """
    grouped = tops.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SIBLING_GROUPS)))
    parts = grouped.groupBy("parent", "depth", "part").agg(F.min("conv_id").alias("least"), F.max("conv_id").alias("conv_id"))
    first = parts.groupBy("parent", "depth").agg(F.min(F.struct("part", "least")).alias("x")).select(
        F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("x.least").alias("first_child"))
    after = parts.select("conv_id", "depth", F.lead("least").over(Window.partitionBy("parent", "depth").orderBy("part")).alias("next_part"))
    inside = grouped.select("conv_id", "depth", F.lead("conv_id").over(Window.partitionBy("parent", "depth", "part").orderBy("conv_id")).alias("inside"))
    return first, inside.join(after, ["conv_id", "depth"], "left").select("conv_id", "depth", F.coalesce("inside", "next_part").alias("sibling"))


def _arc(conv_id: str | Column, step: Column) -> Column:
    return F.struct((F.col(conv_id) if isinstance(conv_id, str) else conv_id).alias("conv_id"), step.cast("bigint").alias("step"))


def euler_tour(nodes: DataFrame) -> DataFrame:
    """Two arcs per node (conv_id, depth, parent), each with the arc that follows it: (arc, next, enters, conv_id, depth).

    A node's first child is the one with the same smallest member, if any.
    """
    first, sibling = _siblings(nodes.where("parent <> conv_id").select("conv_id", "depth", "parent"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    linked = (nodes.join(first, ["conv_id", "depth"], "left").join(sibling, ["conv_id", "depth"], "left")
              .select("conv_id", "depth", "parent", "first_child", "sibling", F.lead("depth").over(path).isNotNull().alias("goes_on"),
                      F.lag("first_child").over(path).alias("aunt")))
    depth = F.col("depth")
    leave = _arc("conv_id", F.lit(EXIT) - depth)
    down = F.when(F.col("goes_on"), _arc("conv_id", depth + 1)).when(F.col("first_child").isNotNull(), _arc("first_child", depth + 1)).otherwise(leave)
    turn = F.when(F.col("parent") == F.col("conv_id"), F.col("aunt")).otherwise(F.col("sibling"))
    up = F.when(depth == 0, None).when(turn.isNotNull(), _arc(turn, depth)).otherwise(_arc("parent", F.lit(EXIT) - depth + 1))
    return linked.select("conv_id", "depth", F.inline(F.array(
        F.struct(_arc("conv_id", depth).alias("arc"), down.alias("next"), F.lit(True).alias("enters")),
        F.struct(leave.alias("arc"), up.alias("next"), F.lit(False).alias("enters")))))


def subtree_sums(nodes: DataFrame, weights: list[str], one_task: int = ONE_TASK) -> DataFrame:
    """(conv_id, depth, weights): for each of ``nodes`` (conv_id, depth, parent, weights) the sums over its subtree."""
    arcs = euler_tour(nodes).join(nodes.select("conv_id", "depth", *weights), ["conv_id", "depth"])
    arcs = arcs.select("conv_id", "depth", "arc", "next", "enters", *(F.when(F.col("enters"), F.col(w)).otherwise(0).alias(w) for w in weights))
    # Most arcs follow one of the same conversation.  Such runs are ranked as one item.
    path = Window.partitionBy("conv_id").orderBy("arc.step")
    so_far = path.rowsBetween(Window.unboundedPreceding, 0)
    runs = (arcs.withColumn("starts", ~F.lag("next").over(path).eqNullSafe(F.col("arc")))
            .withColumn("item", F.last(F.when(F.col("starts"), F.col("arc")), ignorenulls=True).over(so_far)).checkpoint())
    items = runs.groupBy("item").agg(F.max_by("next", "arc.step").alias("next"), *(F.sum(w).alias(w) for w in weights)).checkpoint()
    later = sums_from_here(items, weights, one_task).select("item", *(F.col(w).alias(f"from_{w}") for w in weights))
    before = Window.partitionBy("item").orderBy("arc.step").rowsBetween(Window.unboundedPreceding, -1)
    here = runs.select("item", "conv_id", "depth", "enters", *((F.coalesce(F.sum(w).over(before), F.lit(0))).alias(w) for w in weights)).join(later, "item")
    return here.groupBy("conv_id", "depth").agg(
        *(F.sum((F.col(f"from_{w}") - F.col(w)) * F.when(F.col("enters"), 1).otherwise(-1)).alias(w) for w in weights))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, one_task: int = ONE_TASK) -> DataFrame:
    """The nodes of all beginnings of ``conversations`` (conv_id, turn, role, text), from the root at depth 0.

    Turns are in the order of ``turn``, NULL first; rows that tie are ordered by
    their content.  A NULL role or text is empty, rows without a conv_id are left
    out.  ``ids`` (conv_id) may name conversations that have no turns: they end at
    the root.  Without conversations there are no nodes.

    Per node: conv_id (its smallest member), depth, parent_conv_id (NULL for the
    root), n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (bytes of text that its subtree's nodes spare: a node's last text
    once for each member but one) and ends_sha256 (digest of the sorted ids of the
    conversations that end there, joined by commas).
    """
    prefixes = conversation_prefixes(conversations, ids).checkpoint()
    found = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                                        F.min("up_first").alias("up_first"), F.min("up_second").alias("up_second"))
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("up_first"), F.col("second").alias("up_second"), F.col("conv_id").alias("parent"))
    placed = found.join(above, ["depth", "up_first", "up_second"], "left").join(_ends(prefixes), NODE, "left")
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = (placed.join(children, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", F.coalesce("parent", "conv_id").alias("parent"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
             .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")).checkpoint())
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"], one_task)
    return nodes.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
