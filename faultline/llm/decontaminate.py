"""Find benchmark passages in training documents with a suffix automaton.

The benchmark's items become one generalised suffix automaton over words. Each
document is read once, left to right; the automaton's state gives the longest
run of words, ending here, that stands in some item. A run of ``window`` words
or more, or a whole shorter item, marks its words as hit.

Documents never move: the automaton goes to them. It is built for at most
``block_words`` benchmark words at a time, so the broadcast has a fixed bound;
a larger benchmark is dealt into several blocks and their findings are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.textarrays import PLAIN_WORDS, chunks, utf8, words

WINDOW = 10
BLOCK_WORDS = 2_000_000


@dataclass
class SuffixAutomaton:
    """States of all word sequences that stand in an item.

    ``known`` maps a word's hash to its number. ``windows[s]`` lists the items
    holding the last ``window`` words of state ``s``; ``short[s]`` the lengths
    and items of short items that end in ``s``.
    """

    window: int
    known: dict[int, int] = field(default_factory=dict)
    arcs: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, set] = field(default_factory=dict)
    short: dict[int, tuple[int, set]] = field(default_factory=dict)

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.arcs.append(arcs)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int) -> int:
        """The target of ``word`` from ``at``, parted so that it continues ``at``'s longest run only."""
        target = self.arcs[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        copy = self._state(self.length[at] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.arcs[at].get(word) == target:
            self.arcs[at][word] = copy
            at = self.link[at]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.arcs[at]:
            self.arcs[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def add_all(self, items: Iterable[tuple[object, list[int]]]) -> None:
        numbered = [(name, [self.known.setdefault(w, len(self.known)) for w in run]) for name, run in items]
        for _, run in numbered:
            last = 0
            for word in run:
                last = self._append(last, word)
        for name, run in numbered:
            state = 0
            for i, word in enumerate(run):
                state = self.arcs[state][word]
                if i + 1 >= self.window:
                    state = self.cut(state)
                    self.windows.setdefault(state, set()).add(name)
            if 0 < len(run) < self.window:
                self.short.setdefault(state, (len(run), set()))[1].add(name)

    def cut(self, state: int) -> int:
        """The state of the last ``window`` words of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, run: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Hit ranges of word positions (end exclusive) and the items found."""
        hits, found = [], set()
        state = size = 0
        for i, word in enumerate(run):
            while state and word not in self.arcs[state]:
                state = self.link[state]
                size = self.length[state]
            if word not in self.arcs[state]:
                continue
            state = self.arcs[state][word]
            size += 1
            at = state
            if size >= self.window:
                hits.append((i + 1 - size, i + 1))
                at = self.cut(state)
                found |= self.windows[at]
            while self.short and at > 0:
                if at in self.short and self.short[at][0] <= size:
                    hits.append((i + 1 - self.short[at][0], i + 1))
                    found |= self.short[at][1]
                at = self.link[at]
        return hits, found

    def shortest(self) -> int:
        return min([self.window, *(n for n, _ in self.short.values())])


def build_automaton(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> SuffixAutomaton:
    """The automaton of ``(name, text)`` items; texts without words add nothing."""
    items = list(items)
    data, offsets = utf8(pa.array([t or "" for _, t in items], pa.large_string()))
    w = words(data, offsets, PLAIN_WORDS)
    out = SuffixAutomaton(window)
    out.add_all((name, w.hash[w.first[i]:w.first[i + 1]].tolist()) for i, (name, _) in enumerate(items))
    return out


def scan_texts(texts: pa.Array, automaton: SuffixAutomaton) -> Iterator[tuple[int, list[tuple[int, int, int, int]], set]]:
    """For each text: number of words, hit word ranges with their byte ranges, items found.

    Only stretches of words that all occur in the benchmark, and are as long as
    the shortest thing to find, go through the automaton; no match leaves them.
    """
    known = np.sort(np.fromiter(automaton.known, np.uint64, len(automaton.known)))
    slots = np.zeros(1 << 16, bool)
    slots[(known >> np.uint64(48)).astype(np.int64)] = True
    shortest = automaton.shortest()
    data, offsets = utf8(texts)
    for _, _, part, cuts in chunks(data, offsets):
        w = words(part, cuts, PLAIN_WORDS)
        inside = np.zeros(len(w.hash) + 2, bool)
        maybe = np.flatnonzero(slots[(w.hash >> np.uint64(48)).astype(np.int64)])
        if len(known):
            place = np.minimum(np.searchsorted(known, w.hash[maybe]), len(known) - 1)
            inside[maybe[known[place] == w.hash[maybe]] + 1] = True
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edge[::2], edge[1::2]
        long = end - begin >= shortest
        runs: dict[int, list[tuple[int, int]]] = {}
        for b, e in zip(begin[long].tolist(), end[long].tolist()):
            doc = int(np.searchsorted(w.first, b, "right")) - 1
            while b < e:  # a stretch may run on into the next documents
                stop = min(e, int(w.first[doc + 1]))
                if stop > b:
                    runs.setdefault(doc, []).append((b, stop))
                b, doc = stop, doc + 1
        for doc, count in enumerate(w.per_doc.tolist()):
            spans, items = [], set()
            first, at = int(w.first[doc]), int(cuts[doc])
            for b, e in runs.get(doc, ()):
                hits, found = automaton.scan([automaton.known[h] for h in w.hash[b:e].tolist()])
                spans += [(b - first + x, b - first + y, int(w.start[b + x]) - at, int(w.end[b + y - 1]) - at) for x, y in hits]
                items |= found
            yield count, merged(spans), items


def merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Union of overlapping or adjoining word ranges, in order."""
    out: list[tuple[int, int, int, int]] = []
    for a, b, x, y in sorted(spans):
        if out and a <= out[-1][1]:
            if b > out[-1][1]:
                out[-1] = (out[-1][0], b, out[-1][2], y)
        else:
            out.append((a, b, x, y))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_words: int) -> Iterator[SuffixAutomaton]:
    """Automata of the benchmark, each over about ``block_words`` words at most."""
    known = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (5 * block_words)))
    for k in range(blocks):
        part = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else known
        yield build_automaton([(r["item"], r["text"]) for r in part.toLocalIterator()], window)


SPAN = ("start", "end", "byte_start", "byte_end")
SPANS_TYPE = f"array<struct<{','.join(f'{c}:bigint' for c in SPAN)}>>"


def _matcher(automaton: Broadcast):
    """A column function: what a text shares with the automaton's items."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in SPAN]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(f"struct<n_words:bigint,spans:{SPANS_TYPE},items:array<string>>")
    def match(texts: pa.Array) -> pa.Array:
        return pa.array([{"n_words": n, "spans": [dict(zip(SPAN, s)) for s in spans],
                          "items": sorted(str(x) for x in items if x is not None)}
                         for n, spans, items in scan_texts(texts, automaton.value)], kind)

    # Filters that read the result would otherwise scan every text again, in workers of their own.
    return match.asNondeterministic()


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    New columns: ``match`` with ``n_words``, ``spans`` (hit word ranges and
    their UTF-8 byte ranges) and ``items`` (names of the items found, as sorted
    strings). NULL and empty texts have no words and no hits. A benchmark text
    without words is never found; one without a name marks words but is not
    listed. Repeated items count once. Other columns pass unchanged, except
    that a column named ``match`` is replaced.
    """
    send = docs.sparkSession.sparkContext.broadcast
    found = [_matcher(send(automaton))(F.col(text))
             for automaton in benchmark_blocks(benchmark, item, item_text, window, block_words)]
    if len(found) == 1:
        return docs.withColumn("match", found[0])
    names = [f"_match{k}" for k in range(len(found))]
    every = docs.withColumns(dict(zip(names, found)))
    spans = F.array_sort(F.flatten(F.array(*[F.col(c).spans for c in names])))
    joined = F.aggregate(spans, F.array().cast(SPANS_TYPE), _join_spans)
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in names]))))
    return every.withColumn("match", F.struct(F.col(names[0]).n_words.alias("n_words"), joined.cast(SPANS_TYPE).alias("spans"), items.alias("items"))).drop(*names)


def _join_spans(done, span):
    last = F.element_at(done, -1)
    longer = F.when(span.end > last.end, F.struct(last.start.alias("start"), span.end.alias("end"), last.byte_start.alias("byte_start"), span.byte_end.alias("byte_end"))).otherwise(last)
    return (F.when(F.size(done) == 0, F.array(span))
            .when(span.start <= last.end, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(span))))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_share: float = 0.5, **how) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly benchmark.

    A document whose hit words exceed ``max_share`` of its words goes; from the
    others the hit bytes are removed. Columns stay as they were.
    """
    columns = docs.columns
    checked = find_contamination(docs, benchmark, text, **how)
    hit = F.aggregate("match.spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    kept = checked.where(hit <= F.lit(max_share) * F.col("match.n_words"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            if t is not None and ranges:
                raw, at, parts = t.encode(), 0, []
                for s in ranges:
                    parts.append(raw[at:s["byte_start"]])
                    at = s["byte_end"]
                t = b"".join([*parts, raw[at:]]).decode()
            out.append(t)
        return pa.array(out, pa.string())

    return kept.withColumn(text, F.when(F.size("match.spans") > 0, cut(F.col(text), F.col("match.spans"))).otherwise(F.col(text))).select(*columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, hit words, and which benchmark items it holds."""
    hit = F.aggregate("match.spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", F.col("match.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
