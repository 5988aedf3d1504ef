"""Pack documents into as few token sequences of a fixed length as possible.

Every document ends with a separator token.  One that is longer than a sequence
is cut into full pieces, with the shorter rest first; all others stay whole.
Pieces are dealt at random into groups of bounded size, which are packed in
parallel: best fit on pieces in falling order of length gives a first packing,
and a local search then moves or exchanges pieces between underfull bins.  Each
step raises the sum of squared fills, so fuller bins fill up and the emptiest
ones run out of pieces.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import saved
from logsignal.llm.tokens import Tokens

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# Pieces in a group: enough for bins to fill to within a few tokens, and packed in seconds.
GROUP_PIECES = 20_000


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """``start, length`` of the pieces of a document of ``length`` tokens: full ones after a shorter first one."""
    first = length % size or min(length, size)
    return [(0, first)] + [(start, size) for start in range(first, length, size)]


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The bin of each piece when the longest are placed first, each in the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]     # by room left
    rooms = 0                                                     # bit r: some bin has room r
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, b, used = size, used, used + 1
        bins[i] = b
        if room > n:
            open_bins[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Exchange pieces between underfull bins while that raises the sum of squared fills; returns the new bins.

    The emptiest bin gives: a piece moves to a bin with room, or one or two of
    its pieces change places with a shorter one of a bin at least as full.  The
    step that adds most to the other bin is taken.  Every step raises the sum,
    and an emptied bin stays closed, so the search ends.  Pieces of equal
    length are interchangeable: a step is looked for among lengths, of which
    there are at most ``size``, however many pieces there are.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // size)
    waiting = [b for b in np.argsort(fill, kind="stable").tolist() if 0 < fill[b] < size]
    left = int(np.count_nonzero(fill))
    for giver in waiting:
        if left <= fewest:
            break
        while 0 < fill[giver] < size:
            room = np.where((fill >= fill[giver]) & (fill > 0), size - fill, 0)
            room[giver] = 0
            # reach[n]: the longest offer that can replace a piece of length n (or none, at 0) somewhere.
            others = np.flatnonzero(room[bins])
            reach = np.zeros(size + 1, np.int64)
            np.maximum.at(reach, lengths[others], room[bins[others]] + lengths[others])
            reach[0] = room.max()
            reach = np.maximum.accumulate(reach)
            own = np.flatnonzero(bins == giver)
            own = own[np.argsort(lengths[own], kind="stable")]
            same = np.flatnonzero(lengths[own][1:] == lengths[own][:-1])
            twins = {int(lengths[own[k]]): (int(own[k]), int(own[k + 1])) for k in same.tolist()}
            own = np.delete(own, same + 1).tolist()      # one piece of each length
            offers = [(i,) for i in own] + [(i, j) for k, i in enumerate(own) for j in own[k + 1:]] + list(twins.values())
            sums = np.array([int(lengths[list(o)].sum()) for o in offers])
            back = np.searchsorted(reach, sums)          # shortest length that each offer can replace
            gain = np.where((back < sums) & (sums <= size), sums - back, 0)
            gain[len(own):][back[len(own):] == 0] = 0    # two pieces move one after the other
            top = int(gain.argmax())
            if not gain[top]:
                break
            offer, n = list(offers[top]), int(back[top])
            if n:
                fits = others[(lengths[others] == n) & (room[bins[others]] >= gain[top])]
                piece = int(fits[room[bins[fits]].argmin()])
                taker = int(bins[piece])
                bins[piece] = giver
            else:
                fits = np.flatnonzero(room >= gain[top])
                taker = int(fits[room[fits].argmin()])
            bins[offer] = taker
            fill[taker] += gain[top]
            fill[giver] -= gain[top]
        left -= fill[giver] == 0
    return bins


def pack(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bins of all pieces: full pieces fill their own, the others are packed by best fit and local search."""
    lengths = np.asarray(lengths, np.int64)
    return empty_bins(lengths, best_fit(lengths, size), size)


_PIECES = T.ArrayType(T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("ids_crc32", T.LongType()))


def document_pieces(docs: DataFrame, tokens: Tokens, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of every row; a null text is empty and has one piece."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = tokens.ids(text.as_py() or "")
            ids.append(SEPARATOR)
            data = memoryview(array("I", ids)).cast("B")
            rows.append([{"start": s, "length": n, "ids_crc32": zlib.crc32(data[4 * s:4 * (s + n)])} for s, n in cut(len(ids), size)])
        return pa.array(rows, kind)

    return (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(pieces(F.col(text_col))).alias("piece", "p"))
            .select("doc_id", "piece", "p.*"))


def packed_sequences(docs: DataFrame, tokens: Tokens, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each piece with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The pieces of a sequence lie side by side from offset 0.  Repeated rows are
    packed as documents of their own.
    """
    pieces = saved(document_pieces(docs, tokens, size, id_col, text_col).withColumn("deal", F.rand(7)), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    fields = [*pieces.columns[:-1], "sequence_id", "offset"]

    def place(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = pack(lengths, size)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        ranked = bins[order]
        offset = np.empty(len(order), np.int64)
        offset[order] = before - before[np.searchsorted(ranked, ranked)]
        group = key[0].as_py()
        return (table.select(fields[:-2]).append_column("sequence_id", pa.array((group << 32) + bins))
                .append_column("offset", pa.array(offset)))

    kind = dict(pieces.dtypes)["doc_id"]
    return (pieces.groupBy(F.floor(F.col("deal") * groups).cast("long").alias("group")).applyInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
