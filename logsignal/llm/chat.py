"""Conversations as training texts of limited length.

Running sums of turn tokens cut a conversation into windows at turn borders,
each as long as the budget allows.  Every window starts with the system turn
and repeats the latest history before its own turns, so that an answer is never
without its question if both fit.  The loss mask covers each assistant turn
once, in the window where it is new; repeated turns are masked out.

The template marks turns with control strings such as ``<|user|>``.  Control
strings inside texts, also those of other common templates, get a backslash
after their first character, which ``unescaped`` takes away again.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import saved
from logsignal.llm.tokens import Tokens

WINDOW_TOKENS = 1024
# History that has precedence over further new turns; more is repeated where the new turns leave room.
HISTORY_TURNS, HISTORY_TOKENS = 2, 256
# Turns whose running sums one task takes; longer conversations are summed in several parts.
PART_TURNS = 1000

_CONTROL = r"\||/?s>|/?INST\]|<SYS>>|</SYS>>"
_END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1$2\\")


def unescaped(text: str) -> str:
    """The inverse of ``escaped``."""
    return re.sub(rf"([<\[])\\(\\*)(?={_CONTROL})", r"\1\2", text)


def _running(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add running sums over each conversation, in two levels, so that no task sorts all of a very long one."""
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(f"_{n}") for n, c in columns.items()]).select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
        *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in columns])
    rows = rows.select("*", *[F.sum(c).over(inside).alias(n) for n, c in columns.items()])
    rows = rows.join(sums, rows["conv_id"].eqNullSafe(sums["_conv"]) & rows["part"].eqNullSafe(sums["_part"]))
    return rows.withColumns({n: F.col(n) + F.col(f"_{n}") for n in columns}).drop("_conv", "_part", *[f"_{n}" for n in columns])


def window_borders(tokens: np.ndarray, answers: np.ndarray, system: bool, budget: int) -> list[tuple[int, int, int]]:
    """Cut a conversation: each window's first repeated turn, first new turn, and the turn after its last, from 0.

    ``system`` says that turn 0 is a system turn, which every window has besides.
    """
    n = len(tokens)
    total = np.concatenate([[0], np.cumsum(tokens)])
    places = np.arange(n)
    question = np.maximum.accumulate(np.where(answers, -1, places))                     # the latest one up to each turn
    answer = np.minimum.accumulate(np.where(answers, places, n)[::-1])[::-1]            # the next one from each turn on
    earliest = lambda end, room: int(np.searchsorted(total, total[end] - room))         # the turns from there to ``end`` fit
    new = min(n, max(1 + system, int(np.searchsorted(total, budget, "right")) - 1))
    borders = [(0, 0, new)]
    room = budget - int(tokens[0]) * system
    while new < n:
        over = int(answer[new]) + 1
        if over > n or total[over] - total[new] > room:
            over = new + 1
        wanted = max(new - HISTORY_TURNS, earliest(new, HISTORY_TOKENS))
        if answers[new] and question[new] >= 0:
            wanted = min(wanted, int(question[new]))
        first = min(new, max(wanted, earliest(over, room), int(system)))
        end = max(new + 1, int(np.searchsorted(total, total[first] + room, "right")) - 1)
        first = min(first, max(earliest(end, room), int(system)))
        borders.append((first, new, end))
        new = end
    return borders


def chat_windows(turns: DataFrame, tokens: Tokens, budget: int = WINDOW_TOKENS) -> DataFrame:
    """``conv_id, window, text, repeated, loss``: formatted windows of ``conv_id, turn, role, text`` rows.

    ``window`` is the number of the first new turn, ``repeated`` the number of
    turns at the start that earlier windows hold, and ``loss`` lists the
    characters to learn from as ``first, length``.  A window has at most
    ``budget`` tokens unless a system turn or a single turn alone is longer;
    such a turn is kept whole.  Null texts and roles count as empty, null
    conversation ids as one conversation; equal rows are turns of their own.
    """
    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(tokens.ids(t.as_py())) for t in texts], pa.int64())

    @F.arrow_udf(_PLACES)
    def cut(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations:
            sizes, answers, system = (turns.values.field(k).to_numpy(zero_copy_only=False) for k in ("tokens", "answer", "system"))
            head = [1] if system[0] else []
            rows.append([{"window": new + 1, "places": (head if first else []) + list(range(first + 1, end + 1))}
                         for first, new, end in window_borders(sizes, answers, bool(system[0]), budget)])
        return pa.array(rows, pa.list_(pa.struct([("window", pa.int64()), ("places", pa.list_(pa.int64()))])))

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    head, body = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n")), escaped(F.col("text"))
    rows = rows.select("*", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("part"),
                       count.asNondeterministic()(F.concat(head, body, F.lit(_END))).alias("tokens"))
    rows = saved(rows, "chat-tokens")
    placed = saved(_running(rows, {"n": F.lit(1)}), "chat-turns")
    sizes = F.struct("n", "tokens", (F.col("role") == "assistant").alias("answer"), (F.col("role") == "system").alias("system"))
    windows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(sizes)).alias("sizes")).select(
        F.col("conv_id").alias("_conv"), F.inline(cut("sizes")))
    places = windows.select("_conv", "window", F.explode("places").alias("place"))
    own = F.col("n") >= F.col("window")
    parts = (placed.join(places, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("n") == F.col("place")))
             .select("conv_id", "window", "n", own.alias("own"), (own & (F.col("role") == "assistant")).alias("learn"),
                     head.alias("head"), body.alias("body")))
    grouped = parts.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(F.struct("n", "own", "learn", "head", "body"))).alias("t"))
    text = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(_END))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("loss"))
    masks = F.aggregate("t", start, lambda done, t: F.struct(
        (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(_END)).alias("at"),
        F.when(t["learn"], F.concat(done["loss"], F.array(F.struct(
            (done["at"] + F.length(t["head"])).alias("first"), F.length(t["body"]).alias("length"))))).otherwise(done["loss"]).alias("loss")))
    repeated = F.size(F.filter("t", lambda t: ~t["own"]))
    return grouped.select("conv_id", "window", text.alias("text"), repeated.alias("repeated"), masks["loss"].alias("loss"))


_PLACES = T.ArrayType(T.StructType().add("window", T.LongType()).add("places", T.ArrayType(T.LongType())))


class _Digest:
    """What one conversation's windows say, read in order."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        for turn in text.split(_END)[repeated:-1]:
            head, _, body = turn.partition("|>\n")
            self.turns.update(f"{unquote_plus(head[2:])}\n{unescaped(body)}\n".encode())
            self.n_turns += 1
        for span in loss:
            learned = unescaped(text[span["first"]:span["first"] + span["length"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted_chars += len(text)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def read_back(windows: DataFrame) -> DataFrame:
    """One row for each conversation, parsed from its formatted windows, to compare with the turns that went in.

    ``turns_sha256`` covers role, line break, text and line break of every turn
    in order, ``loss_sha256`` all text under the loss mask.  The windows of a
    conversation pass through one task in order and are not held in memory.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        now, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    if state:
                        out.append((now, *state.row()))
                    now, state = row["conv_id"], _Digest()
                state.add(row["text"], row["repeated"], row["loss"])
            yield _table(out)
        if state:
            yield _table([(now, *state.row())])

    types = [pa.string() if kind == "string" else pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", *names])

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
