"""All pairs of vectors above a cosine threshold, by dual traversal of cover trees.

Vectors are points on the unit sphere, where a cosine threshold is a distance.
The top of the tree is a set of centres; every vector belongs to its nearest
one, and each centre knows the distance to its farthest vector.  Pairs of
centres that are further apart than the threshold and both radii allow are
skipped with all their vectors.  The others are compared in blocks of bounded
size.  Each block has nested levels of nodes whose radii halve, and two blocks
are traversed together: a pair of nodes that the same bound rules out is never
opened.  What remains is compared vector by vector, so the result is exact.

Blocks are dealt into groups, and each task compares two groups.  Only counts of
links and a spanning forest leave a pair of blocks, never all pairs of a dense
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.components import connected_components
from logsignal.llm.frames import checkpointed, saved

THRESHOLD = 0.9
# Centres come from a bounded sample; every vector is then placed below one of them.
SAMPLE_VECTORS, CENTRES = 4096, 64
BLOCK_VECTORS = 2048
# Groups of blocks: enough for many tasks, and none with more numbers than a task can well hold twice.
GROUPS, GROUP_NUMBERS = 8, 1 << 23
RADII = (0.5, 0.25)
# Single-precision bounds are widened by this much; closer calls are settled in double precision.
SLACK = 1e-4


def distance(cosine: float) -> float:
    """The distance of two unit vectors with this cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine)))


def spread_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` points, each the farthest from those before it."""
    chosen, far = [], np.full(len(points), np.inf)
    for _ in range(min(count, len(points))):
        chosen.append(0 if not chosen else int(far.argmax()))
        far = np.minimum(far, 1 - points @ points[chosen[-1]])
        if far.max() <= 1e-6:
            break
    return points[chosen]


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one level: the points that are centres, and each point's centre within ``radius``."""
    centres, of = [], np.full(len(points), -1)
    bound = 1 - radius**2 / 2
    near = points @ points.T >= bound
    for i in range(len(points)):
        if of[i] < 0:
            fresh = near[i] & (of < 0)
            of[fresh] = len(centres)
            centres.append(i)
    return np.array(centres, np.int64), of


class CoverTree:
    """Nested levels over one block: each level's nodes have centres, true radii and parents in the level above."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.levels = []
        members, of = np.arange(len(points)), None
        below = np.arange(len(points))
        for radius in reversed(RADII):                      # from the leaves up, so that levels nest
            centres, group = cover(points[members], radius)
            self.levels.append((members[centres], group))
            below = group[below]
            gap = np.linalg.norm(points - points[members[centres]][below], axis=1)
            reach = np.zeros(len(centres))
            np.maximum.at(reach, below, gap)
            self.levels[-1] += (reach,)
            members = members[centres]
        self.levels.reverse()


def close_pairs(a: CoverTree, b: CoverTree, limit: float) -> np.ndarray:
    """A table of the points of ``a`` by those of ``b``: whether the traversal reaches a pair and it is within ``limit``."""
    open_pairs = None
    for (at_a, into_a, reach_a), (at_b, into_b, reach_b) in zip(a.levels, b.levels, strict=True):
        gap = np.sqrt(np.maximum(0, 2 - 2 * (a.points[at_a] @ b.points[at_b].T)))
        near = gap <= limit + reach_a[:, None] + reach_b + SLACK
        open_pairs = near if open_pairs is None else near & open_pairs
        if not open_pairs.any():
            return np.zeros((len(a.points), len(b.points)), bool)
        open_pairs = open_pairs[np.ix_(into_a, into_b)]     # children of open pairs
    rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
    out = np.zeros((len(a.points), len(b.points)), bool)
    near = a.points[rows] @ b.points[columns].T >= 1 - limit**2 / 2 - SLACK
    out[np.ix_(rows, columns)] = near & open_pairs[np.ix_(rows, columns)]
    return out


class Block:
    """Vectors of one part of a cell, with their ids, numbers of copies and cover tree."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray):
        self.ids, self.copies = ids, copies
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.tree = CoverTree(self.unit.astype(np.float32))


def block_links(left: Block, right: Block, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids with their numbers of links between two blocks, and the links of a spanning forest.

    A block may be compared with itself; each link then counts once for each end.
    """
    same = left is right
    ids_a, ids_b, unit_a, unit_b, copies_a, copies_b = left.ids, right.ids, left.unit, right.unit, left.copies, right.copies
    a, b = unit_a, unit_b
    found = close_pairs(left.tree, right.tree, distance(threshold))
    if same:
        found = np.triu(found, 1)
    i, j = np.nonzero(found)
    exact = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
    i, j = i[exact], j[exact]
    links_a = np.bincount(i, copies_b[j], len(a)).astype(np.int64)
    links_b = np.bincount(j, copies_a[i], len(b)).astype(np.int64)
    # Groups within these two blocks: the smallest place spreads along the links.
    shift = 0 if same else len(a)
    root, ids = np.arange(len(a) + len(b)), np.concatenate([ids_a, ids_b])
    while len(i):
        low = np.minimum(root[i], root[j + shift])
        if (low == root[i]).all() and (low == root[j + shift]).all():
            break
        np.minimum.at(root, i, low)
        np.minimum.at(root, j + shift, low)
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(root)))
    if same:
        root, ids, links_a, links_b = root[:len(a)], ids_a, links_a + links_b, links_b[:0]
    counts = np.concatenate([links_a, links_b])
    linked = np.flatnonzero(counts)
    return ids[linked], counts[linked], ids[moved], ids[root[moved]]


_LINKS = T.StructType().add("node", T.ArrayType(T.LongType())).add("links", T.ArrayType(T.LongType())).add(
    "a", T.ArrayType(T.LongType())).add("b", T.ArrayType(T.LongType()))


def _nested(column: pa.Array) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for row in column]


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every different row of id and vector.

    ``n_links`` counts the other vectors at or above ``threshold``, copies
    included; ``component_id`` is the smallest id that links reach.  Vectors
    that are null, empty, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different lengths.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).distinct()
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v"))).withColumn("node", F.when(usable, F.xxhash64("v")))
    nodes = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "vectors")
    counts, forest = [], []
    for size in [r[0] for r in nodes.select(F.size("v")).distinct().collect()]:
        found = _links(spark, nodes.where(F.size("v") == size), threshold)
        counts.append(found.select(F.explode(F.arrays_zip("node", "links")).alias("x")).select("x.*"))
        forest.append(found.select(F.explode(F.arrays_zip("a", "b")).alias("x")).select("x.*"))
    own = nodes.select("node", (F.col("copies") - 1).alias("links"))
    links = own
    edges = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for c, f in zip(counts, forest, strict=True):
        links, edges = links.union(c), edges.union(f)
    parts = connected_components(edges)
    placed = nodes.select("node", "id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    totals = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = placed.join(names, "component").join(totals, "node").select("node", "component_id", "n_links")
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def pairs_of_groups(blocks: DataFrame, groups: int) -> DataFrame:
    """Blocks with every pair ``low, high`` of groups that their ``group`` is in, itself included."""
    return blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), *blocks.columns)


def _links(spark, nodes: DataFrame, threshold: float) -> DataFrame:
    """Links between vectors of one length, as counts and forests of pairs of blocks."""
    sample = nodes.orderBy("node").limit(SAMPLE_VECTORS).select("v").toPandas()["v"]
    points = np.array(sample.tolist(), np.float64)
    centres = spread_centres(points / np.linalg.norm(points, axis=1, keepdims=True), CENTRES)
    sent = spark.sparkContext.broadcast(centres)

    @F.arrow_udf(T.StructType().add("cell", T.IntegerType()).add("gap", T.DoubleType()))
    def nearest(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("cell", pa.int32()), ("gap", pa.float64())]))
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        cosines = x @ sent.value.T
        cell = cosines.argmax(axis=1)
        gap = np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(x)), cell]))
        return pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(gap)], ["cell", "gap"])

    placed = saved(nodes.select("node", "copies", "v", nearest.asNondeterministic()("v").alias("c"))
                   .select("node", "copies", "v", "c.*"), "vector-cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("reach")).collect()      # CENTRES rows
    reach = {r["cell"]: r["reach"] for r in cells}
    parts = {r["cell"]: -(-r["n"] // BLOCK_VECTORS) for r in cells}
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    close = {(a, b) for a in reach for b in reach if a <= b and gaps[a, b] <= distance(threshold) + reach[a] + reach[b] + SLACK}
    part_of = F.create_map(*[F.lit(x) for item in parts.items() for x in item])
    blocks = saved(placed.withColumn("part", F.pmod("node", part_of[F.col("cell")]).cast("int")).groupBy("cell", "part").agg(
        F.collect_list(F.struct("node", "copies", "v")).alias("x")).select(
        "cell", "part", F.col("x.node").alias("node"), F.col("x.copies").alias("copies"), F.flatten("x.v").alias("v")), "vector-blocks")
    # Blocks are dealt into groups, and one task compares all blocks of two groups: a block is sent once for each
    # group, not once for each block that it is compared with.
    groups = max(GROUPS, -(-sum(r["n"] for r in cells) * centres.shape[1] // GROUP_NUMBERS))
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    first_of = F.create_map(*[F.lit(x) for item in first.items() for x in item])
    dealt = blocks.withColumn("group", F.pmod(first_of[F.col("cell")] + F.col("part"), F.lit(groups)).cast("int"))

    def compare(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in tile:
            low, high = batch.column("low")[0].as_py(), batch.column("high")[0].as_py()
            for cell, part, group, ids, copies, v in zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "group")),
                                                         *(_nested(batch.column(c)) for c in ("node", "copies", "v")), strict=True):
                held.append((cell, part, group, Block(ids, copies, v.reshape(len(ids), -1))))
        held.sort(key=lambda x: x[:2])
        for i, (cell_a, _, group_a, a) in enumerate(held):
            for cell_b, _, group_b, b in held[i:]:
                if (cell_a, cell_b) in close and (low == high or group_a != group_b):
                    found = block_links(a, b, threshold)
                    if len(found[0]):
                        yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(pa.int64())) for x in found], ["node", "links", "a", "b"])

    return checkpointed(pairs_of_groups(dealt, groups).groupBy("low", "high").applyInArrow(compare, _LINKS))
