"""Personal data in texts: fixed patterns, and a semi-Markov model for other notations.

Four kinds are found: ``email``, ``ip``, ``card`` and ``phone``.  Fixed patterns
give the base spans.  Around numbers and spelled-out addresses that no pattern
takes ("tel. (030) 1234 5678", "name (at) host.org"), a semi-Markov conditional
random field scores whole candidate spans; a dynamic program over spans of
bounded length picks boundaries and kinds together.  Its spans are added to the
base spans and never replace one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.frames import checkpointed, free_name
from logsignal.llm.words import mix

KINDS = ["email", "ip", "card", "phone"]
TRAINING_SPANS = 2000
MAX_ATOMS = 12

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit also fails from the later ones, so the search starts at first digits only.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Address spans, found from their @ signs, so that long runs of letters are read once."""
    spans, since = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = since + len(text[since:at].rstrip(_LOCAL))
        since = at + 1
        if domain and start < at:
            since = domain.end()
            spans.append((start, since))
        at = text.find("@", since)
    return spans


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of the fixed patterns, kinds in order, in code points."""
    found = [(0, *s) for s in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return found


# Where other notations may stand: seven digits or more with separators, or a spelled-out @.
_PLACE = re.compile(r"(?<![A-Za-z0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,30}(?![A-Za-z0-9])|[(\[] ?at ?[)\]]")
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_BEFORE, _AFTER = 40, 40
_CUES = [("mail", "contact"), ("ip", "host", "server", "address"), ("card", "visa", "credit", "pay"),
         ("phone", "tel", "call", "fax", "mobile", "telefon")]
_FEATURES = 24


def span_features(text: str, atoms: list[tuple[int, int]], i: int, j: int) -> np.ndarray:
    """What the model sees of atoms ``i`` to ``j`` as a whole, with the words just before and the characters around."""
    start, end = atoms[i][0], atoms[j - 1][1]
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    n = len(digits)
    parts = re.split(r"[^0-9]+", span.strip("+()"))
    before = text[max(0, start - 24):start].lower()
    letters = sum(c.isalpha() for c in span)
    spelled = bool(re.search(r"[(\[] ?at ?[)\]]", span))
    x = np.zeros(_FEATURES)
    x[0] = 1
    x[1 + int(np.searchsorted([1, 7, 8, 10, 13, 16, 20], n, "right"))] = 1
    x[9] = n >= 13 and luhn(digits)
    x[10] = len(parts) == 4 and span.count(".") == 3 and all(p and int(p[:4]) <= 255 for p in parts)
    x[11] = spelled or "@" in span
    x[12] = bool(re.fullmatch(r"[\w.-]+ ?(?:@|[(\[] ?at ?[)\]]) ?[\w-]+(?:(?:\.| ?dot ?)[\w-]+)+", span))
    x[13] = letters > 0 and not x[11]
    x[14] = span[0] == "+" or span.startswith(("00", "(0", "0"))
    x[15] = len(parts) == 4 and all(len(p) == 4 for p in parts)
    x[16] = text[end:end + 2].strip(" .-")[:1].isdigit() or before[-2:].strip(" .-")[-1:].isdigit()
    x[17] = not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum()
    x[18] = len(parts) > 1 and letters == 0
    for k, cues in enumerate(_CUES):
        x[19 + k] = any(c in before for c in cues)
    x[23] = j - i == 1
    return x


def _spans_of(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """The atoms of a short text, its candidate spans by atom numbers, and their features."""
    atoms = [m.span() for m in _ATOM.finditer(text)]
    spans = [(i, j) for j in range(1, len(atoms) + 1) for i in range(max(0, j - MAX_ATOMS), j)]
    return atoms, spans, np.array([span_features(text, atoms, i, j) for i, j in spans]).reshape(-1, _FEATURES)


def best_spans(atoms: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The highest-scoring way to cut the atoms into spans with a kind and single atoms outside, which score 0."""
    total, back = [0.0] + [-np.inf] * atoms, [(0, -1)] * (atoms + 1)
    kinds = scores.argmax(axis=1).tolist() if len(scores) else []
    tops = scores.max(axis=1).tolist() if len(scores) else []
    for k, (i, j) in enumerate(spans):
        if i == j - 1 and total[i] > total[j]:
            total[j], back[j] = total[i], (i, -1)
        if total[i] + tops[k] > total[j]:
            total[j], back[j] = total[i] + tops[k], (i, kinds[k])
    out, j = [], atoms
    while j:
        i, kind = back[j]
        if kind >= 0:
            out.append((kind, i, j))
        j = i
    return out[::-1]


def fit_spans(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 12, rate: float = 0.5,
              ridge: float = 1e-3) -> np.ndarray:
    """Weights (features by kinds) that make the marked spans of short texts likely, by stochastic gradient steps.

    Each step takes the difference between the marked spans and the spans
    expected under the model, which forward and backward sums give.  Texts that
    look the same to the model, such as numbers of one layout, count once.
    """
    weights = np.zeros((_FEATURES, len(KINDS)))
    ready = {}
    for text, marked in examples:
        atoms, spans, x = _spans_of(text)
        place = {(atoms[i][0], atoms[j - 1][1]): k for k, (i, j) in enumerate(spans)}
        gold = [(place[s, e], kind) for kind, s, e in marked if (s, e) in place]
        if len(gold) == len(marked) and atoms:
            ready[x.tobytes(), tuple(gold)] = (len(atoms), spans, x, gold)
    for step in range(rounds):
        for n, spans, x, gold in ready.values():
            scores = x @ weights
            gains = np.logaddexp.reduce(scores, axis=1).tolist()
            ahead, behind = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
            for k, (i, j) in enumerate(spans):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + (np.logaddexp(gains[k], 0.0) if j - i == 1 else gains[k]))
            for k in range(len(spans) - 1, -1, -1):
                i, j = spans[k]
                behind[i] = np.logaddexp(behind[i], behind[j] + (np.logaddexp(gains[k], 0.0) if j - i == 1 else gains[k]))
            outside = np.array([ahead[i] + behind[j] for i, j in spans]) - ahead[n]
            slope = -np.exp(np.minimum(scores + outside[:, None], 0))
            for k, kind in gold:
                slope[k, kind] += 1
            weights += rate / (1 + step) * (x.T @ slope - ridge * weights)
    return weights


def training_examples(found: list[tuple[int, str]]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Short texts with marked spans: base spans of a corpus as written and in other notations, and numbers that are neither.

    Rewritten spans stand behind a word that names their kind, as they do in
    prose.  The plain numbers have the same digits without such a word.
    """
    examples = []
    for k, (kind, span) in enumerate(found):
        digits = re.sub(r"[^0-9]", "", span)
        written = [span]
        if kind == 0:
            name, _, host = span.partition("@")
            written += [f"{name} (at) {host}", f"{name} [at] {host}"]
        elif kind == 2:
            written += [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))]
        elif kind == 3:
            written += [f"({digits[:3]}) {digits[3:7]} {digits[7:]}".rstrip(), f"00{digits[:-4]} {digits[-4:]}"]
            examples.append((f"number {digits} in total", []))
            examples.append((f"from {digits[:4]}-{digits[4:8]} to {digits[-4:]}", []))
        for w, text in enumerate(written):
            cue = _CUES[kind][k % len(_CUES[kind])] + " " if w else ""
            examples.append((f"see {cue}{text} now", [(kind, 4 + len(cue), 4 + len(cue) + len(text))]))
        if kind == 2:
            wrong = digits[:-1] + str((int(digits[-1]) + 1 + k % 8) % 10)
            examples.append((f"see {wrong} now", []))
    return examples


def _added(text: str, base: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The model's spans that touch no base span."""
    out = []
    since = 0
    for m in _PLACE.finditer(text):
        if m.start() < since or any(s < m.end() and m.start() < e for _, s, e in base):
            continue
        low, high = max(since, m.start() - _BEFORE), min(len(text), m.end() + _AFTER)
        part = text[low:high]
        atoms, spans, x = _spans_of(part)
        for kind, i, j in best_spans(len(atoms), spans, x @ weights):
            start, end = low + atoms[i][0], low + atoms[j - 1][1]
            if start >= since and not any(s < end and start < e for _, s, e in base):
                out.append((kind, start, end))
                since = end
        since = max(since, m.end())
    return out


SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
                    .add("base", T.BooleanType()))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


@F.arrow_udf(T.ArrayType(T.StructType().add("kind", T.IntegerType()).add("text", T.StringType())))
def _base_texts(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "text": t[s:e]} for k, s, e in base_spans(t)] if t else [] for t in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())])))


@dataclass
class PersonalDataModel:
    """Weights of the span features, by kind."""

    weights: np.ndarray

    def spans(self, text: str | None) -> list[dict]:
        """All spans of a text, by kind and start; none for a null text."""
        if not text:
            return []
        base = base_spans(text)
        every = [(*s, True) for s in base] + [(*s, False) for s in _added(text, base, self.weights)]
        return [{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in sorted(every)]


def fit_personal_data(docs: DataFrame, text_col: str = "text", spans: int = TRAINING_SPANS) -> PersonalDataModel:
    """Fit the model on at most ``spans`` different base spans of the documents, chosen by hash, as many of each kind.

    Without base spans there is nothing to learn from, and the model adds none.
    """
    found = checkpointed(docs.select(F.explode(_base_texts(text_col)).alias("s")).select("s.*").where("length(text) <= 60").distinct())
    chosen = [(kind, r["text"]) for kind in range(len(KINDS))
              for r in found.where(F.col("kind") == kind).orderBy(F.xxhash64("text"), "text").limit(spans // len(KINDS)).collect()]
    examples = training_examples(chosen)
    if not examples:
        return PersonalDataModel(np.vstack([np.full((1, len(KINDS)), -50.0), np.zeros((_FEATURES - 1, len(KINDS)))]))
    order = np.argsort(mix(np.arange(len(examples), dtype=np.uint64)))
    return PersonalDataModel(fit_spans([examples[i] for i in order]))


def personal_data(docs: DataFrame, model: PersonalDataModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a column of ``kind, start, end, base`` spans in code points, and its name."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.spans(t) for t in texts.to_pylist()], _SPANS)

    name = free_name(docs, "personal_data")
    return docs.withColumn(name, find.asNondeterministic()(F.col(text_col))), name


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; of overlapping spans the first stays."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    cut = F.aggregate(ordered, start, lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))))
    return F.when(F.size(spans) <= 0, text).otherwise(F.concat(cut["out"], F.substring(text, cut["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, model: PersonalDataModel, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced; other columns stay as they are."""
    marked, name = personal_data(docs, model, text_col)
    return marked.withColumn(text_col, redacted(F.col(text_col), F.col(name))).drop(name)
