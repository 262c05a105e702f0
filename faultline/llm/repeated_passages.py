"""Remove passages that stand more than once in a corpus: suffixes sorted in buckets.

A suffix array of the corpus would put equal passages side by side, but holds a
row for every byte. Here a difference cover keeps most suffixes out of it:

1. Only suffixes at the cover's places (17 of every 273) are sorted first. Two
   equal passages always have a pair of cover places at the same depth, so
   wherever a passage repeats, a string at a cover place repeats as well.
2. Only suffixes that reach such a place are sorted by all ``length`` bytes.

Either sort deals the suffixes into buckets by their key, the fingerprint of
the bytes to be compared, and sorts one bucket at a time. A string that repeats
within a run of documents is settled there and sent on once, so a passage that
stands in every document costs a bucket one entry a run, not one a document.
A bucket compares as many bytes of a fingerprint as keep chance matches rare in
a bucket of its size: few for the first sort, which only selects, more for the
second, which decides.

What a bucket finds goes back to the run of documents that it came from, packed
like the entries of the bucket. There the places found in all buckets are joined
into the few passages they belong to, so only these become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.textarrays import chunks, mix, powers, utf8

LENGTH = 400
#: Perfect difference sets: for each period, all values reached from these by doubling.
COVERS = {7: (1,), 21: (3, 7), 73: (1,), 273: (1, 91, 117)}
#: Text whose suffixes are compared with each other before they are sent to buckets.
RUN_BYTES = 4 << 20
#: Text for which there is one bucket.
BUCKET_BYTES = 24 << 20

#: Bytes of a fingerprint that the selecting and the deciding sort compare.
SELECT_KEY, DECIDE_KEY = 4, 7

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_KEYED = "bucket int, run bigint, settled boolean, node binary, count binary, at binary, key binary"
_FOUND = "run bigint, node binary, start binary, size binary"
_RANGES = "node bigint, start bigint, end bigint"


def difference_cover(length: int) -> tuple[int, np.ndarray]:
    """A period below ``length`` and the places in it whose differences give every distance."""
    fitting = [p for p in COVERS if 10 * p <= 7 * length]
    if not fitting:
        raise ValueError("length must be at least 10 bytes")
    period = max(fitting)
    places = {first * 2**k % period for first in COVERS[period] for k in range(period)}
    return period, np.isin(np.arange(period), sorted(places))


def fingerprints(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[at + length] - sums[at]) * down[at])


def _has_twin(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twin, first = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    twin[order[1:][same]] = True
    twin[order[:-1][same]] = True
    first[order[1:][same]] = False
    return twin, first


def _ranges(doc: np.ndarray, at: np.ndarray, before: int, after: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of ``[at - before, at + after)`` within each document; places come in order."""
    if not len(at):
        return doc, at, at
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > before + after)
    return doc[new[:-1]], np.maximum(at[new[:-1]] - before, 0), at[new[1:]] + after


def _planes(values: np.ndarray) -> bytes:
    """Four-byte numbers, all first bytes before all second ones: these compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _short(keys: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of each key; the bucket tells the lower ones apart."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes()


def _long(keys: bytes, width: int) -> np.ndarray:
    raw = np.frombuffer(keys, np.uint8).reshape(-1, width)
    return np.pad(raw, ((0, 0), (8 - width, 0))).view("<u8").ravel()


def _keyed_rows(nodes: np.ndarray, cuts: np.ndarray, at: np.ndarray, keys: np.ndarray, before: int, after: int,
                buckets: int, width: int) -> Iterator[tuple]:
    """Rows for the buckets: places whose key is alone in this run, and one key for those that aren't."""
    doc = np.searchsorted(cuts, at, "right") - 1
    inner = at - cuts[doc]
    twin, first = _has_twin(keys)
    d, start, end = _ranges(doc[twin], inner[twin], before, after)
    if len(d):
        yield int(keys[0] % np.uint64(buckets)), True, nodes[d].tobytes(), b"", _planes(start), _planes(end)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    alone, once = np.flatnonzero(~twin), np.flatnonzero(twin & first)
    alone, once = (x[np.argsort(bucket[x], kind="stable")] for x in (alone, once))
    edges = np.arange(buckets + 1)
    a, o = np.searchsorted(bucket[alone], edges), np.searchsorted(bucket[once], edges)
    for b in range(buckets):
        mine, known = alone[a[b]:a[b + 1]], once[o[b]:o[b + 1]]
        if len(mine) or len(known):
            inside, count = np.unique(doc[mine], return_counts=True)
            steps = np.diff(inner[mine], prepend=0)  # from place to place; a document's first counts from its start
            start = np.cumsum(count) - count
            steps[start] = inner[mine][start]
            yield b, False, nodes[inside].tobytes(), _planes(count), _planes(steps), _short(np.concatenate([keys[mine], keys[known]]), width)


def _repeated_in_bucket(rows: pa.Table, width: int, before: int, after: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of one bucket, by run: ranges settled before, then those around all places whose key has a twin."""
    docs, places, keys, asked, nodes, runs, n = [], [], [], [], [], [], 0
    for batch in rows.to_batches(max_chunksize=64):
        for r in batch.to_pylist():
            node, at = np.frombuffer(r["node"], np.int64), _numbers(r["at"])
            if r["settled"]:
                yield r["run"], node, at, _numbers(r["key"])
                continue
            key, count = _long(r["key"], width), _numbers(r["count"])
            start = np.cumsum(count) - count
            walked = np.cumsum(at)
            at = walked - np.repeat(walked[start] - at[start], count)
            docs.append(np.repeat(np.arange(n, n + len(node)), count))
            places.append(at)
            keys.append(key)
            asked.append(np.arange(len(key)) < len(at))
            nodes.append(node)
            runs.append((r["run"], n))
            n += len(node)
    if keys:
        twin = _has_twin(np.concatenate(keys))[0][np.concatenate(asked)]
        doc, start, end = _ranges(np.concatenate(docs)[twin], np.concatenate(places)[twin], before, after)
        node = np.concatenate(nodes)[doc]
        cuts = np.searchsorted(doc, [first for _, first in runs] + [n])
        for (run, _), a, b in zip(runs, cuts[:-1], cuts[1:]):
            if a < b:
                yield run, node[a:b], start[a:b], end[a:b]


def _joined_ranges(node: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of all ranges of each node."""
    if not len(node):
        return node, start, end
    order = np.lexsort((start, node))
    node, start, end = node[order], start[order], end[order]
    # Each node's places are moved beyond those of the nodes before it.
    moved = np.cumsum(np.r_[0, node[1:] != node[:-1]]) * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + moved)
    new = np.r_[True, (start + moved)[1:] > reached[:-1]]
    last = np.r_[new[1:], True]
    return node[new], start[new], (reached - moved)[last]


def _repeated(places: DataFrame, before: int, after: int, width: int) -> DataFrame:
    """Sort suffixes one bucket at a time; for each text, the ranges around those that repeat."""

    def sort_bucket(rows: pa.Table) -> pa.Table:
        found = [(run, node.tobytes(), _planes(start), _planes(end - start))
                 for run, node, start, end in _repeated_in_bucket(rows, width, before, after)]
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], ["run", "node", "start", "size"])

    def join_run(rows: pa.Table) -> pa.Table:
        node = np.frombuffer(b"".join(rows["node"].to_pylist()), np.int64)
        start, size = (np.concatenate([_numbers(x) for x in rows[c].to_pylist()]) for c in ("start", "size"))
        return pa.table(dict(zip(("node", "start", "end"), _joined_ranges(node, start, start + size))))

    found = places.groupBy("bucket").applyInArrow(sort_bucket, _FOUND)
    ranges = found.groupBy("run").applyInArrow(join_run, _RANGES)
    return ranges.groupBy(F.col("node").alias("_node")).agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))


def _marked(ranges: pa.Array, cuts: np.ndarray) -> np.ndarray:
    """Which bytes of a run of documents lie in their documents' ranges."""
    ranges = ranges.combine_chunks() if isinstance(ranges, pa.ChunkedArray) else ranges
    sizes = np.diff(cuts)
    count = np.array([0 if r is None else r for r in ranges.value_lengths().to_pylist()], np.int64)
    flat, doc = ranges.flatten(), np.repeat(np.arange(len(sizes)), count)
    start, end = (np.minimum(flat.field(k).to_numpy(zero_copy_only=False), sizes[doc]) + cuts[doc] for k in (0, 1))
    n = int(cuts[-1]) + 1
    return np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0


def _repeated_ranges(docs: DataFrame, text: str, length: int) -> DataFrame:
    """For each text that holds a string of ``length`` bytes standing anywhere else too: where.

    ``docs`` has the text's hash as ``_text``. Returns it as ``_node``, once for
    equal texts, and ``_ranges`` that together cover all such strings.
    """
    period, cover = difference_cover(length)
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def suffixes(compared: int, before: int, after: int, width: int, covered: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            run = TaskContext.get().partitionId() << 32
            for batch in batches:
                nodes = batch["_text"].to_numpy()
                for a, b, part, cuts in chunks(*utf8(batch[text]), RUN_BYTES):
                    if covered:
                        inner = np.arange(len(part)) - np.repeat(cuts[:-1], np.diff(cuts))
                        at = np.flatnonzero(cover[inner % period])
                    else:
                        at = np.flatnonzero(_marked(batch["_ranges"][a:b], cuts))
                    at = at[at + compared <= cuts[np.searchsorted(cuts, at, "right")]]
                    run += 1
                    if len(at):
                        keys = fingerprints(part, at, compared)
                        rows = _keyed_rows(nodes[a:b], cuts, at, keys, before, after, buckets, width)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*((b, run, *rest) for b, *rest in rows)),
                                                            (pa.int32(), pa.int64(), pa.bool_(), *[pa.binary()] * 4))],
                            ["bucket", "run", "settled", "node", "count", "at", "key"])
        return deal

    select = suffixes(length - period + 1, period - 1, 1, SELECT_KEY, True)
    near = _repeated(docs.select("_text", text).mapInArrow(select, _KEYED), period - 1, 1, SELECT_KEY)
    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    decide = suffixes(length, 0, length, DECIDE_KEY, False)
    return _repeated(docs.join(near, F.col("_text") == F.col("_node")).mapInArrow(decide, _KEYED), 0, length, DECIDE_KEY)


_CUT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def _cut_text(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Text without its ranges, and how much went."""
    out = []
    for a, b, part, cuts in chunks(*utf8(texts)):
        gone = _marked(ranges[a:b], cuts)
        for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            g = gone[x:y]
            out.append((len(g), int(g.sum()), int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()), part[x:y][~g].tobytes()))
    names = ("n_bytes", "n_removed", "n_spans", "kept")
    return pa.array([dict(zip(names, r)) for r in out], pa.struct([*((c, pa.int64()) for c in names[:3]), ("kept", pa.binary())]))


def cut_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``cut``: each text's UTF-8 bytes without all that is covered by repeated strings.

    ``cut`` has ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes. Every copy of a passage goes, in the same
    document too; strings are judged on the texts as given. A cut may part a
    character, so ``kept`` is binary. NULL counts as empty; empty tables give
    empty results. Other columns stay, save one named ``cut``, which is replaced.
    """
    hashed = docs.drop("cut").withColumn("_text", F.xxhash64(text))
    joined = hashed.join(_repeated_ranges(hashed, text, length), F.col("_text") == F.col("_node"), "left")
    cut = F.arrow_udf(_cut_text, _CUT)
    return joined.withColumn("cut", cut(F.col(text), F.col("_ranges"))).drop("_text", "_node", "_ranges")


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, removed bytes and runs, and a digest of what is left."""
    cut = cut_repeated_passages(docs.select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
