"""Find personal data and secrets in texts.

Generators with high recall propose overlapping spans. Four kinds with a strict
format (email, ip, card, phone) are certain and always kept, and so is a
proposal with evidence: an issued prefix, a passing checksum or a telling word
before it. Every other proposal is scored by boosted trees over its format and
the words around it, and kept above a calibrated threshold.

No labelled spans are needed to fit the trees: proposals with evidence are the
positive examples, all others the negative ones, from every distinct text. The
evidence is no feature, so the trees learn what such spans look like without it.
The threshold comes from texts held back from fitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.shap import booster_trees
from faultline.session import materialize

CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "secret", "id_number", "iban", "email_words")
#: Numbers that describe a proposal to the trees.
FEATURES = 9
#: A proposal without evidence is redacted when at least this share of equally scored proposals was personal data.
PRECISION = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals of uncertain kinds; the span is group 1.
_PROPOSALS = {
    "secret": re.compile(r"(?<![A-Za-z0-9/+_-])([A-Za-z0-9/+_-]{16,128})(?![A-Za-z0-9/+_-])"),
    "id_number": re.compile(r"(?<![0-9A-Za-z.-])([0-9]{2,4}[ -][0-9]{2,4}[ -][0-9]{3,4})(?![0-9A-Za-z-])"),
    "iban": re.compile(r"(?<![0-9A-Za-z])([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![0-9A-Za-z])"),
    "email_words": re.compile(r"(?<![\w.])([\w.+-]{1,64}(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]{1,63}){1,4})(?!\w)"),
}
#: What a text must hold for a proposal of the kind.
_NEEDS = {
    "secret": re.compile(r"[0-9]"), "id_number": re.compile(r"[0-9][ -][0-9]"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}"), "email_words": re.compile(r" dot |[\[(]dot[\])]"),
}
#: Words that announce personal data or a secret.
_TELLING = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|bearer|credential|ssn|social security|passport|tax id|iban|account|e-?mail|contact|phone|tel)\W{0,6}\Z")
#: Words that announce a harmless identifier.
_HARMLESS = re.compile(r"(?i)(?:commit|revision|changeset|sha-?[0-9]*|md5|hash|digest|checksum|version|build|isbn|issn|doi|page|figure|table)\W{0,6}\Z")
#: Prefixes that issuers put before their keys.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}\Z|gh[pousr]_|sk-|xox[abp]-|AIza")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the kinds whose format settles them.

    Per kind, matches are leftmost and don't overlap; one that fails its check
    (ip parts up to 255, a card's length and checksum, a phone's length) is dropped.
    """
    out = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            out.append((start, 0, m.end()))
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "") if m.end() - m.start() <= 37 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def proposals(text: str, certain: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, list[float], bool]]:
    """``(start, kind, end, features, evidence)`` of uncertain spans that touch no certain one."""
    for kind, rule in _PROPOSALS.items():
        if not _NEEDS[kind].search(text):
            continue
        for m in rule.finditer(text):
            start, end = m.span(1)
            span = m.group(1)
            if kind == "secret" and not (any(c.isdigit() for c in span) and any(c.isalpha() for c in span)):
                continue
            if any(a < end and start < b for a, _, b in certain):
                continue
            yield start, KINDS.index(kind), end, _features(text, start, end, span, kind), _evidence(text, start, span, kind)


def _features(text: str, start: int, end: int, span: str, kind: str) -> list[float]:
    n = len(span)
    digits, upper = sum(c.isdigit() for c in span), sum(c.isupper() for c in span)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    _, counts = np.unique(np.frombuffer(span.encode("utf-32-le"), np.uint32), return_counts=True)
    shares = counts / n
    return [float(KINDS.index(kind)), float(n), digits / n, upper / n, turns / n, float(-(shares * np.log2(shares)).sum()),
            float(bool(_HARMLESS.search(text, max(0, start - 30), start))),
            float(text[start - 1:start] in ('"', "'", "=", ":")), float(text[end:end + 1] in ('"', "'"))]


def _iban_ok(span: str) -> bool:
    flat = span.replace(" ", "")
    return 15 <= len(flat) <= 34 and int("".join(str(int(c, 36)) for c in flat[4:] + flat[:4])) % 97 == 1


def _evidence(text: str, start: int, span: str, kind: str) -> bool:
    """Whether a proposal is surely personal data: issued prefix, checksum, or a telling word."""
    return bool(_ISSUED.match(span) or (kind == "iban" and _iban_ok(span)) or _TELLING.search(text, max(0, start - 30), start))


def redaction_threshold(margins: np.ndarray, labels: np.ndarray, sizes: np.ndarray | None = None) -> float:
    """Lowest margin from which spans are personal data often enough.

    A row is one span, or ``sizes`` spans of which ``labels`` are personal data.
    Rows of equal margin stand or fall together. Groups are pooled until their
    share of personal data falls with the margin; each pool must reach
    ``PRECISION`` with one more wrong span than was seen.
    """
    pools: list[tuple[float, float, float]] = []
    values, at = np.unique(margins, return_inverse=True)
    for margin, right, size in list(zip(values, np.bincount(at, labels), np.bincount(at, sizes)))[::-1]:
        while pools and pools[-1][0] * size <= right * pools[-1][1]:
            right, size = right + pools[-1][0], size + pools[-1][1]
            pools.pop()
        pools.append((right, size, float(margin)))
    return min((margin for right, size, margin in pools if right >= PRECISION * (size + 1)), default=float("inf"))


@dataclass
class SpanScorer:
    """Boosted trees as plain arrays, and the margin from which spans are redacted."""

    trees: list
    weights: list[float]
    threshold: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for (left, right, feature, cut, value, _), weight in zip(self.trees, self.weights):
            node = np.zeros(len(rows), int)
            while (inner := left[node] >= 0).any():
                goes_left = rows[np.arange(len(rows)), np.maximum(feature[node], 0)] <= cut[node]
                node = np.where(inner, np.where(goes_left, left[node], right[node]), node)
            total += weight * value[node]
        return total


def _examples():
    """A column function: each proposal's features, and whether there is evidence for it."""
    @F.arrow_udf("array<struct<features:array<double>,label:double>>")
    def examples(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            found = proposals(t, certain_spans(t)) if t else ()
            out.append([{"features": f, "label": float(e)} for *_, f, e in found])
        return pa.array(out, pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("label", pa.float64())])))

    return examples


def _scored(scorer: Broadcast):
    """A column function: the trees' margin of a proposal's features."""
    @F.arrow_udf("double")
    def margins(features: pa.Array) -> pa.Array:
        return pa.array(scorer.value.margins(features.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)))

    return margins


def fit_scorer(docs: DataFrame, text: str = "text") -> SpanScorer | None:
    """Fit the trees on the proposals of all distinct texts; None when they hold no examples of both sorts.

    A quarter of the texts is held back to find the threshold.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("h"), _examples()(F.col(text)).alias("e"))
    held_back = F.pmod(F.shiftright("h", 32), F.lit(4)) == 0
    rows = materialize(texts.where(F.size("e") > 0).dropDuplicates(["h"]).select(held_back.alias("held_back"), F.explode("e").alias("e"))
                       .select("held_back", "e.*"))
    learned, judged = rows.where("not held_back"), rows.where("held_back")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learned.select("label", array_to_vector("features").alias("features")))
    spark = docs.sparkSession
    scorer = SpanScorer(*booster_trees(spark, model))
    # The trees have a fixed number of leaves, which bounds the different margins however many proposals there are.
    margin = _scored(spark.sparkContext.broadcast(scorer))(F.col("features")).alias("margin")
    groups = judged.select(margin, "label").groupBy("margin").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("size")).collect()
    scorer.threshold = redaction_threshold(*(np.array([r[c] for r in groups], float) for c in ("margin", "right", "size")))
    return scorer


def _finder(scorer: Broadcast):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,certain:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows, maybe = [], []
        for t in texts.to_pylist():
            sure = certain_spans(t) if t else []
            rows.append([(*s, True) for s in sure])
            if t:
                maybe += [(len(rows) - 1, *p) for p in proposals(t, sure)]
        if maybe:
            keep = np.array([p[5] for p in maybe])
            if scorer.value:
                keep |= scorer.value.margins(np.array([p[4] for p in maybe])) >= scorer.value.threshold
            for (row, start, k, end, *_), kept in zip(maybe, keep):
                if kept:
                    rows[row].append((start, k, end, False))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "certain": c} for a, k, b, c in sorted(r)] for r in rows], kind)

    return find


def find_personal_data(docs: DataFrame, text: str = "text", scorer: SpanScorer | None = None) -> Column:
    """A column with the spans of personal data in each text, by start and kind.

    Positions are code points, the end exclusive. NULL and empty texts have no
    spans. Without a ``scorer`` one is fitted on ``docs``.
    """
    scorer = scorer or fit_scorer(docs, text)
    return _finder(docs.sparkSession.sparkContext.broadcast(scorer))(F.col(text))


def redact(docs: DataFrame, text: str = "text", scorer: SpanScorer | None = None) -> DataFrame:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts.to_pylist(), spans.to_pylist()):
            at, parts = 0, []
            for s in found or ():
                if s["end"] <= at:
                    continue
                if s["start"] >= at:
                    parts += [t[at:s["start"]], f"<{s['kind']}>"]
                at = s["end"]
            out.append(t if t is None else "".join([*parts, t[at:]]))
        return pa.array(out, pa.string())

    return docs.withColumn(text, cut(F.col(text), find_personal_data(docs, text, scorer)))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the certain kinds, their digest, and every span found."""
    found = docs.select("doc_id", find_personal_data(docs).alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    certain = F.filter("s", lambda s: s.certain)
    count = lambda kind: F.size(F.filter("s", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in CERTAIN], F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
