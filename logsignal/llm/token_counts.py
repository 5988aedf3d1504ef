"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at word gaps where the tokenizer always cuts too,
so the counts of segments add up to the text's count.  The counts are the
leaves of a segment tree.  An edit encodes only the segments that it touches,
with their neighbours where the edit reaches a gap, and then updates the sums
above them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.tokens import Tokens

SEGMENT_CHARS = 512

# A blank after something else: no token spans this gap.
_BLANKS = " \n\r\t"
_GAP = re.compile(rf"(?<=\S)(?=[{_BLANKS}])")


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text in pieces of at least ``size`` characters (the last may be shorter), cut at gaps only."""
    out, at = [], 0
    while at < len(text):
        gap = _GAP.search(text, at + size)
        end = gap.start() if gap else len(text)
        out.append(text[at:end])
        at = end
    return out or [""]


class CountTree:
    """The segments of one text, their lengths and token counts, and sums of both in a binary tree."""

    def __init__(self, text: str, count, size: int = SEGMENT_CHARS):
        self.count = count
        self.pieces = segments(text, size)
        self.base = 1 << (len(self.pieces) - 1).bit_length()
        self.tokens, self.chars = [0] * (2 * self.base), [0] * (2 * self.base)
        self.encoded_chars = 0
        for k, piece in enumerate(self.pieces):
            self.tokens[self.base + k], self.chars[self.base + k] = count(piece), len(piece)
        for k in range(self.base - 1, 0, -1):
            self._add(k)

    def _add(self, k: int) -> None:
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]

    def _segment_at(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where that segment starts; the last one for the text's end."""
        k, start = 1, 0
        place = min(place, self.chars[1] - 1)
        while k < self.base:
            k *= 2
            if place - start >= self.chars[k]:
                start += self.chars[k]
                k += 1
        return k - self.base, start

    @property
    def total(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end`` and bring the counts up to date.

        The text that is encoded again grows to both sides until it begins and
        ends at gaps, also after the edit.
        """
        if not self.chars[1]:
            first = last = offset = 0
        else:
            first, offset = self._segment_at(start)
            last = self._segment_at(max(start, end - 1))[0]
        old = "".join(self.pieces[first:last + 1])
        text = old[:start - offset] + new + old[end - offset:]
        while first and not (text and text[0] in _BLANKS and self._ends_in_word(first - 1)):
            first -= 1
            text = self.pieces[first] + text
        while last + 1 < len(self.pieces) and not (
                text and not text[-1].isspace() and self.pieces[last + 1] and self.pieces[last + 1][0] in _BLANKS):
            last += 1
            text += self.pieces[last]
        self.encoded_chars += len(text)
        for k in range(first, last + 1):
            self.pieces[k] = text if k == first else ""
            self.tokens[self.base + k] = self.count(text) if k == first else 0
            self.chars[self.base + k] = len(self.pieces[k])
        low, high = (self.base + first) // 2, (self.base + last) // 2
        while low:
            for k in range(low, high + 1):
                self._add(k)
            low, high = low // 2, high // 2

    def _ends_in_word(self, k: int) -> bool:
        """Whether the text before segment ``k + 1`` ends in something other than white space."""
        while k and not self.pieces[k]:
            k -= 1
        return bool(self.pieces[k]) and not self.pieces[k][-1].isspace()


def repeated_lines(text: str) -> list[tuple[int, int]]:
    """``start, end`` of every line that an earlier line of the text equals, with the line break before it; blank lines stay."""
    seen, out, at = set(), [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            out.append((at - 1, at + len(line)))
        seen.add(line)
        at += len(line) + 1
    return out


def edited_token_counts(docs: DataFrame, tokens: Tokens, edits=repeated_lines, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens, edits, edited_tokens, encoded_chars``: counts before and after ``edits`` are cut out of each text.

    ``edits`` gives the spans to cut, in order and apart from each other; the
    default takes repeated lines.  ``encoded_chars`` is how much text the edits
    had encoded again.  A null text counts as empty and has no tokens.
    """
    kind = T.StructType()
    for name in ("tokens", "edits", "edited_tokens", "encoded_chars"):
        kind = kind.add(name, T.LongType())

    @F.arrow_udf(kind)
    def counts(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            cuts = edits(text)
            if not cuts:
                n = len(tokens.ids(text))
                rows.append((n, 0, n, 0))
                continue
            tree = CountTree(text, lambda piece: len(tokens.ids(piece)))
            before = tree.total
            for start, end in reversed(cuts):
                tree.replace(start, end, "")
            rows.append((before, len(cuts), tree.total, tree.encoded_chars))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
        return pa.StructArray.from_arrays(columns, kind.names)

    return (docs.select(F.col(id_col).alias("doc_id"), counts.asNondeterministic()(F.col(text_col)).alias("c"))
            .select("doc_id", "c.*"))
