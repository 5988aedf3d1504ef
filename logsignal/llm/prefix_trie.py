"""A trie of conversations: which first turns they share, and what computing shared turns once would save.

A node is a sequence of turns that at least one conversation starts with.  Its
key combines a hash of each turn at its place, so the key of a longer prefix is
found from running totals and its parent's key by taking the last turn out
again; no text is compared or shuffled.

Nodes on an unbranched stretch belong to the same conversations and form one
chain.  Chains are laid out by the Euler tour technique: each has an arc that
enters and one that leaves it, every arc names its successor, and pointer
jumping ranks all arcs in a logarithmic number of joins.  A chain's subtree lies
between its two arcs, so prefix sums at the arcs' positions give its leaves and
savings.

Running totals are taken in blocks and then over the blocks' totals, so that a
conversation or node with very many rows is no single task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.llm.frames import saved

BLOCK = 1000
NODE = ["depth", "k1", "k2"]
CHAIN = ["conv_id", "n_convs"]


def _block(c: str) -> Column:
    """Number of the block that an integer falls into; nulls come first."""
    return F.coalesce(F.floor(F.col(c) / BLOCK), F.lit(-(1 << 62)))


def running(rows: DataFrame, keys: list[str], along: str, order: list, totals: dict[str, Column], xor: bool = False) -> DataFrame:
    """``rows`` with running ``totals`` within ``keys``, in blocks of the integer column ``along`` that ``order`` starts with."""
    total = F.bit_xor if xor else F.sum
    rows = rows.withColumn("_block", _block(along))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "_block").agg(*[total(v).alias(f"_{name}") for name, v in totals.items()])
    before = blocks.select(*keys, "_block", *[F.coalesce(total(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    local = rows.select("*", *[total(v).over(inside).alias(n) for n, v in totals.items()]).join(before, [*keys, "_block"])
    for n in totals:
        local = local.withColumn(n, F.col(n).bitwiseXOR(F.col(f"_{n}")) if xor else F.col(n) + F.col(f"_{n}"))
    return local.drop("_block", *[f"_{n}" for n in totals])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: the turns of each conversation from 1, in order of ``turn`` with null first.

    Null roles and texts become empty; equal turn numbers are ordered by role and
    text.  Rows without a ``conv_id`` belong to no conversation.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (running(rows, ["conv_id"], "turn", [F.asc_nulls_first("turn"), "role", "text"], {"depth": F.lit(1)})
            .select("conv_id", "depth", "role", "text"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, k1, k2, p1, p2, chars``: the key of each conversation's first turns and that of one turn less."""
    digest = F.md5(F.concat_ws(":", "depth", F.length("role"), "role", "text").cast("binary"))
    part = lambda start: F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
    rows = (numbered_turns(turns).select("conv_id", "depth", digest.alias("digest"), F.length("text").cast("long").alias("chars"))
            .select("conv_id", "depth", "chars", part(1).alias("h1"), part(16).alias("h2")))
    keyed = running(rows, ["conv_id"], "depth", ["depth"], {"k1": F.col("h1"), "k2": F.col("h2")}, xor=True)
    return keyed.select("conv_id", *NODE, F.expr("k1 ^ h1").alias("p1"), F.expr("k2 ^ h2").alias("p2"), "chars")


def list_ranks(arcs: DataFrame) -> DataFrame:
    """``arc, rank`` of linked lists given as ``arc, next``: the number of arcs that follow.

    Every arc knows how far it is to another one further on.  In each round it
    takes over what that one knows, so the distance doubles until all reach the end.
    """
    state = saved(arcs.select("arc", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("rank")), "list-ranks")
    for _ in range((max(1, state.count()) - 1).bit_length()):
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("rank").alias("more"))
        jumped = state.where("next is not null").join(ahead, "next").select("arc", F.col("after").alias("next"), (F.col("rank") + F.col("more")).alias("rank"))
        state = saved(jumped.unionByName(state.where("next is null")), "list-ranks")
    return state.select("arc", "rank")


def euler_tour(links: DataFrame) -> DataFrame:
    """``arc, next`` of the tour through a forest given as ``id, parent, place``; node i is entered by arc 2i and left by 2i + 1.

    ``parent`` is null at a root.  Children follow each other by the integer
    ``place``, which differs among the children of a node.
    """
    placed = links.where("parent is not null").withColumn("_block", _block("place"))
    inside = Window.partitionBy("parent", "_block").orderBy("place")
    blocks = placed.groupBy("parent", "_block").agg(F.min_by("id", "place").alias("first"))
    following = blocks.select("parent", "_block", F.lead("first").over(Window.partitionBy("parent").orderBy("_block")).alias("later"))
    siblings = (placed.withColumn("sibling", F.lead("id").over(inside)).join(following, ["parent", "_block"])
                .select("id", F.coalesce("sibling", "later").alias("sibling")))
    first = placed.groupBy("parent").agg(F.min_by("id", "place").alias("child")).select(F.col("parent").alias("id"), "child")
    known = links.select("id", "parent").join(siblings, "id", "left").join(first, "id", "left")
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    arcs = F.array(F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next")),
                   F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next")))
    return known.select(F.inline(arcs))


def _subtree_sums(chains: DataFrame) -> DataFrame:
    """``id, leaves, below``: sums of ``leaf`` and ``own`` over each chain's subtree, itself included."""
    ranks = list_ranks(euler_tour(chains.select("id", "parent", F.col("conv_id").alias("place"))))
    places = ranks.select(F.floor(F.col("arc") / 2).alias("id"), (F.col("arc") % 2 == 0).alias("enters"), (-F.col("rank")).alias("position"), F.lit(0).alias("tour"))
    weighed = places.join(chains.select("id", "leaf", "own"), "id")
    weight = lambda c: F.when(F.col("enters"), F.col(c)).otherwise(0)
    sums = running(weighed, ["tour"], "position", ["position"], {"leaves": weight("leaf"), "below": weight("own")})
    inside = lambda c, own: (F.max(c) - F.min(c) + F.max(own)).alias(c)
    return sums.groupBy("id").agg(inside("leaves", "leaf"), inside("below", "own"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, in blocks that one task reads in order."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, _block("conv_id").alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=state.hexdigest())],
                                                 pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())]))
        for batch in batches:
            for *key, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row()
                node, state = key, hashlib.sha256(ids.encode())
        if node:
            yield row()

    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
            .mapInArrow(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts with it, ``depth`` its
    number of turns and ``parent_conv_id`` the ``conv_id`` of the sequence without
    its last turn.  ``n_convs`` conversations start with it, ``n_children``
    sequences are one turn longer, and ``n_leaves`` of those that it starts have no
    longer one.  ``saved_tokens`` adds up, over all that it starts, the characters
    of the last text for every conversation but one.  ``ends_sha256`` is the digest
    of the conversations that consist of just these turns.

    The root has no turns and all conversations.  ``conversations (conv_id)`` adds
    those that have no turn at all.  Without any conversation there are no rows.
    Turns are read as ``numbered_turns`` does; repeated rows are repeated turns.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = saved(ids.distinct(), "conversations")

    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(*[zero.alias(c) for c in NODE], none.alias("p1"), none.alias("p2"), "conv_id", "n_convs", zero.alias("own")))
    inner = (prefixes.groupBy(*NODE, "p1", "p2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
             .select(*NODE, "p1", "p2", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("own")))
    nodes = saved(root.union(inner), "trie-nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n"))
    nodes = saved(nodes.join(children, NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
                  .withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")

    # A chain is named by its smallest conversation and their number; its top node hangs on the parent's chain.
    top = F.min_by(F.struct("parent_conv_id", "parent_n"), "depth")
    chains = saved(nodes.groupBy(*CHAIN).agg(F.sum("own").alias("own"), top.alias("top"), F.min_by("n_children", -F.col("depth")).alias("last"))
                   .select(*CHAIN, "own", "top.*", F.when(F.col("last") == 0, 1).otherwise(0).cast("long").alias("leaf"))
                   .withColumn("id", F.monotonically_increasing_id()), "trie-chains")
    owners = chains.select(F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n"), F.col("id").alias("parent"))
    sums = _subtree_sums(saved(chains.join(owners, ["parent_conv_id", "parent_n"], "left"), "trie-chains"))
    whole = chains.select(*CHAIN, "id").join(sums, "id").drop("id")

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    ends = ids.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(c, zero).alias(c) for c in NODE])
    return (running(nodes, CHAIN, "depth", ["depth"], {"passed": F.col("own")}).join(whole, CHAIN).join(_digests(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    (F.col("below") - F.col("passed") + F.col("own")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
