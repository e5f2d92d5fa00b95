"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with their checks (octets up to 255, Luhn, digit counts) always
count. Beyond them, loose generators propose overlapping candidates for the ways
people also write such data (``ann [at] example [dot] org``, ``555.010.7788``).
Boosted trees score each candidate by its format and its context, and a
threshold per kind, calibrated on held-out documents, decides.

The trees learn from all the documents themselves: each strict match is rewritten in
a looser form where it stands (a positive), or in a form whose check fails (a
negative). Of the loose candidates that no strict pattern confirms, only those that
fail a check or are clearly something else, such as dates, are negatives: the others
may be personal data and teach nothing.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.boosting import BoostedTrees, fit_counted_trees
from shopflow.llm.rows import with_computed
from shopflow.llm.stores import stored

KINDS = ("email", "ip", "card", "phone")
#: Share of redactions that must be right on held-out documents, and the fewest to judge by.
PRECISION, FEWEST = 0.99, 20
#: Thresholds are whole multiples of its inverse.
STEPS = 1 << 14

#: Candidates whose features are held at once.
SCORED = 20_000

Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE_AT = re.compile(r"@|[\[({<] ?at ?[\])}>]", re.I)
_LOOSE_DOMAIN = re.compile(r" ?[A-Za-z0-9-]{1,63}(?:(?:\.| \. | ?[\[({<] ?dot ?[\])}>] ?)[A-Za-z0-9-]{1,63}){1,6}", re.I)
_LOOSE_NUMBER = re.compile(r"(?<![0-9])[(+]?[0-9]{1,19}(?:[ ()./_-]{1,3}[0-9]{1,19}){0,7}(?![0-9])")
#: Digits alone, dates, spans of years, and amounts in thousands.
_LOOKALIKE = re.compile(r"""[(+]?[0-9]+
    | (?:1[0-9]|20)[0-9]{2} ([-/._ ]) [0-9]{1,2} \1 [0-9]{1,2} (?:[ _-][0-9]{1,2}){0,3}
    | [0-9]{1,2} ([-/._ ]) [0-9]{1,2} \2 (?:1[0-9]|20)[0-9]{2} (?:[ _-][0-9]{1,2}){0,3}
    | (?:1[0-9]|20)[0-9]{2} [ ]?[-/][ ]? (?:1[0-9]|20)[0-9]{2}
    | [0-9]{1,2} ([. ]) [0-9]{3} (?:\3[0-9]{3})+""", re.X)
_HINTS = {"email": r"mail|contact|write", "ip": r"\bip\b|host|server|address",
          "card": r"card|visa|credit|pay", "phone": r"phone|call|tel|fax|mobil"}
_HINTS = {kind: re.compile(words, re.I) for kind, words in _HINTS.items()}


class Covered:
    """The parts of a text that spans cover, in order, so that a search by halves tells
    whether another span meets them."""

    def __init__(self, spans: list[Span] = ()):
        self.starts, self.ends = [], []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        at = bisect_right(self.ends, span[0])
        return at < len(self.starts) and self.starts[at] < span[1]

    def add(self, span: Span) -> None:
        """Cover a span that meets none so far."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[1])


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost first and apart within a kind; a
    match that fails its check is dropped and the search goes on behind it."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if _octets(m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_candidates(text: str) -> Iterator[Span]:
    """Whatever might be personal data; spans overlap and kinds compete."""
    end = 0
    for at in _LOOSE_AT.finditer(text):
        left = text[end:at.start()].removesuffix(" ")
        start = end + len(left.rstrip(_LOCAL))
        domain = _LOOSE_DOMAIN.match(text, at.end()) if start < end + len(left) else None
        if domain:
            yield start, domain.end(), "email"
        end = at.end()
    if _DIGIT.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            size = len(_digits(m[0]))
            if 7 <= size <= 15:
                yield *m.span(), "phone"
            if 12 <= size <= 19:
                yield *m.span(), "card"
            if 4 <= size <= 12 and len(re.findall("[0-9]+", m[0])) == 4:
                yield *m.span(), "ip"


def is_something_else(kind: str, value: str) -> bool:
    """Whether a loose candidate fails the check of its kind or is a clear lookalike."""
    if kind == "email":
        return not re.search("[a-z]{2}[\\])}>]?$", value, re.I)
    if kind == "card":
        return not passes_luhn(_digits(value))
    if kind == "ip":
        return not (re.fullmatch(r"[0-9]+(?: ?\. ?[0-9]+){3}", value) and _octets(re.findall("[0-9]+", value)))
    return bool(_LOOKALIKE.fullmatch(value))


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    start, end, kind = span
    value, groups = text[start:end], re.findall("[0-9]+", text[start:end])
    digits, left = "".join(groups), text[max(0, start - 40):start]
    shape = [len(g) for g in groups[:4]] + [0] * (4 - len(groups[:4]))
    return [*(float(kind == k) for k in KINDS), len(value), len(digits), len(groups), *shape, len(set(value) - set("0123456789")),
            *(value.count(c) for c in " -./(@[+_"), float(bool(digits) and passes_luhn(digits)), float(_octets(groups)),
            float(start == 0 or text[start - 1].isspace()), float(end == len(text) or text[end].isspace()),
            *(float(bool(hint.search(left))) for hint in _HINTS.values())]


def _rewritten(kind: str, value: str) -> Iterator[tuple[str, float]]:
    """A strict match in looser forms, and lookalikes whose check fails."""
    pick, digits = zlib.crc32(value.encode()), _digits(value)
    if kind == "email":
        at, dot = ((" [at] ", " [dot] "), (" (at) ", "."), (" @ ", "."), ("(at)", "(dot)"))[pick % 4]
        yield value.replace("@", at).replace(".", dot) if dot != "." else value.replace("@", at), 1.0
    elif kind == "ip":
        parts = value.split(".")
        yield (" . ", "-", "_")[pick % 3].join(parts), 1.0 if pick % 3 == 0 else 0.0
        yield " . ".join([*parts[:3], str(256 + pick % 700)]), 0.0
    elif kind == "card":
        join = (".", "/", "  ", "_")[pick % 4]
        yield join.join(digits[i:i + 4] for i in range(0, len(digits), 4)), 1.0
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + pick % 9) % 10)
        yield join.join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), 0.0
        yield wrong, 0.0
    else:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        yield (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}")[pick % 4], float(len(digits) >= 10)
        yield (f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", digits, f"{digits[:2]} {digits[2:]}")[pick % 3], 0.0


def _examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Features and labels of what a text teaches."""
    strict = strict_spans(text)
    known = Covered(strict)
    for span in loose_candidates(text):
        if is_something_else(span[2], text[span[0]:span[1]]) and not known.meets(span):
            yield features(text, span), 0.0
    for start, end, kind in strict:
        for value, label in _rewritten(kind, text[start:end]):
            near = text[max(0, start - 40):start] + value + text[end:end + 1]
            at = start - max(0, start - 40)
            yield features(near, (at, at + len(value), kind)), label


def _all_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ((apart.as_py(), text.as_py()) for apart, text in zip(batch.column("apart"), batch.column("text")))
        every = ((apart, x, y) for apart, text in texts for x, y in _examples(text))
        while some := list(islice(every, SCORED)):
            apart, x, y = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(apart), pa.array(x, pa.list_(pa.float64())), pa.array(y)], ["apart", "x", "y"])


@dataclass
class CandidateModel:
    """Trees and the probability from which each kind is redacted; kinds without a threshold never are."""
    trees: BoostedTrees | None
    thresholds: dict[str, float]


def fit_candidates(docs: DataFrame) -> CandidateModel:
    """Trees and thresholds from all of ``docs``.

    Every third document only calibrates. Without strict matches to learn from,
    the model proposes nothing.
    """
    apart = F.crc32(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).cast("string")) % 3 == 0
    examples = stored(docs.where("text is not null").select(apart.alias("apart"), "text")
                      .mapInArrow(_all_examples, "apart boolean, x array<double>, y double")
                      .groupBy("apart", "x", "y").agg(F.count("*").alias("n")))
    learnt = examples.where("not apart")
    if learnt.select("y").distinct().count() < 2:
        return CandidateModel(None, {})
    trees = fit_counted_trees(learnt)
    return CandidateModel(trees, _thresholds(examples.where("apart"), trees))


def _thresholds(examples: DataFrame, trees: BoostedTrees) -> dict[str, float]:
    """For each kind the lowest probability from which enough redactions are right."""
    def judged(batch: pa.RecordBatch) -> list[pa.Array]:
        x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
        return [pa.array(x[:, :len(KINDS)].argmax(axis=1)), pa.array((trees.probability(x) * STEPS).astype(np.int64))]

    steps = (with_computed(examples, {"kind": T.LongType(), "step": T.LongType()}, judged)
             .groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("y")).alias("right")).collect())
    found, thresholds = {kind: (0, 0) for kind in KINDS}, {}
    for row in sorted(steps, key=lambda r: -r.step):
        kind = KINDS[row.kind]
        n, right = found[kind] = found[kind][0] + row.n, found[kind][1] + row.right
        if n >= FEWEST and right >= PRECISION * n:
            thresholds[kind] = max(0.5, row.step / STEPS)
    return thresholds


def selected_spans(text: str, strict: list[Span], model: CandidateModel) -> list[Span]:
    """Loose candidates that the model accepts, apart from strict ones and each other."""
    if not model.thresholds:
        return []
    known, likely = Covered(strict), []
    free = (c for c in loose_candidates(text) if c[2] in model.thresholds and not known.meets(c))
    while some := list(islice(free, SCORED)):
        chance = model.trees.probability(np.array([features(text, c) for c in some])).tolist()
        likely += [(-p, c) for p, c in zip(chance, some) if p >= model.thresholds[c[2]]]
    taken, covered = [], Covered()
    for _, span in sorted(likely, key=lambda c: (c[0], c[1][0])):
        if not covered.meets(span):
            covered.add(span)
            taken.append(span)
    return taken


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``docs`` with the personal data of each whole ``text``.

    ``strict`` and ``spans`` list ``kind:start:end`` by start and then kind, in
    code points with exclusive ends, for the strict patterns and for all.
    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the strict ones. A null
    text counts as empty. Columns of these names are replaced; others pass unread.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        strict, every = [], []
        for text in batch.column("text").to_pylist():
            found = strict_spans(text or "")
            strict.append(found)
            more = selected_spans(text or "", found, shared.value)
            every.append(sorted(found + more, key=lambda s: (s[0], KINDS.index(s[2]))))
        counts = [pa.array([sum(s[2] == kind for s in found) for found in strict], pa.int64()) for kind in KINDS]
        return [*counts, pa.array(map(_listed, strict), pa.string()), pa.array(map(_listed, every), pa.string())]

    columns = {f"n_{kind}": T.LongType() for kind in KINDS} | {"strict": T.StringType(), "spans": T.StringType()}
    return with_computed(docs, columns, compute, by_parts=True)


def redact(text: str, spans: str) -> str:
    """``text`` with each listed span replaced by its kind in brackets; spans that
    overlap are replaced together under the first one's kind."""
    out, end = [], 0
    for kind, start, stop in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= end:
            out += [text[end:int(start)], f"[{kind.upper()}]"]
        end = max(end, int(stop))
    return "".join(out) + text[end:]


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data per document, with a digest of the strict ones."""
    found = find_personal_data(docs.select("doc_id", "text"), fit_candidates(docs))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS],
                        F.sha2(F.col("strict").cast("binary"), 256).alias("base_sha256"), "spans")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` redacted and ``n_chars`` kept right."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_candidates(docs))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text in batch.column("text").to_pylist():
            strict = strict_spans(text or "")
            spans = sorted(strict + selected_spans(text or "", strict, shared.value))
            texts.append(redact(text, _listed(spans)) if spans else text)
        return [pa.array(texts, pa.string())]

    clean = with_computed(docs, {"text": T.StringType()}, compute, by_parts=True)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
