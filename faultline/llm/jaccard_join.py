"""Join texts whose word shingles overlap almost wholly, without missing a pair.

The pairs are found by signature trees: a leaf holds some shingle sets, every
node the OR of its sets' bitmaps and their range of sizes. Two trees are walked
together, and a pair of nodes is left as soon as no two sets below can overlap
enough, or when all of them are linked already. Two exact rules decide first
which sets share a tree:

1. A shingle that no other set holds is lost for any overlap. A set with too
   many of them links with nothing. A fixed share of the shingles is enough to
   prove that for most texts.
2. The shingles are dealt into more parts than similar sets can differ in, so
   similar sets agree in a whole part. Sets that agree in a part, directly or
   through others, form a cluster, and no link leaves a cluster.

A cluster of any size is cut into blocks. Each block is joined with itself and with the
cluster's first set, which ties the blocks of a group of copies together. What
is then still apart from the cluster's largest group meets every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.textarrays import mix, shingle_sets
from faultline.session import materialize

SHINGLE_WORDS = 3
MIN_PERCENT = 90
#: One of so many shingles is looked at to find sets with too many shingles of their own.
PROBED = 4
#: Shingle sets that are joined in one tree, in bytes.
BLOCK_BYTES = 16 << 20
#: Tasks that share the sets of one part.
SALTS = 16
#: Texts with a thousandth of all rows or more: no more than a thousand.
HOT_SHARE = 1000

BITS, LEAF, FAN = 1024, 32, 8


def _weight() -> Column:
    """Bytes that a set and its unpacked bitmap take in a tree."""
    return F.octet_length("shingles") + BITS


def _least_common(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Common shingles that sets of these sizes need for a link."""
    return -(-percent * (a + b) // (100 + percent))


class SignatureTree:
    """Shingle sets under nodes that bound what the sets below can have in common."""

    def __init__(self, sets: list[np.ndarray], label: np.ndarray) -> None:
        # Similar sets mostly agree in their least hash, which brings them together.
        order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.row = np.array(order)
        self.sets = [sets[i] for i in order]
        self.label = label[self.row]
        size = np.array([len(s) for s in self.sets])
        held = np.zeros((len(sets), BITS), bool)
        held[np.repeat(np.arange(len(sets)), size), (np.concatenate(self.sets) >> np.uint64(54)).astype(np.int64)] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        spare = size - np.bitwise_count(bits).sum(axis=1)
        #: Each level's bitmaps, least and greatest sizes, and shingles beyond the bits; then its nodes' first sets.
        self.levels = [(bits, size, size, spare)]
        self.span = [1]
        while len(self.levels[-1][0]) > 1:
            fan = LEAF if len(self.span) == 1 else FAN
            b, lo, hi, more = self.levels[-1]
            at = np.arange(0, len(b), fan)
            self.levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(lo, at), np.maximum.reduceat(hi, at), np.maximum.reduceat(more, at)))
            self.span.append(self.span[-1] * fan)


class _Walk:
    """Find links between two trees, or within one, and keep the labels of linked sets equal."""

    def __init__(self, left: SignatureTree, right: SignatureTree, percent: int) -> None:
        self.left, self.right, self.percent = left, right, percent
        self.found: list[tuple[int, int]] = []
        top = max(len(left.levels), len(right.levels)) - 1
        self.visit(min(top, len(left.levels) - 1), 0, min(top, len(right.levels) - 1), 0)

    def _joined(self, a: np.ndarray, b: np.ndarray) -> bool:
        return a[0] == b[0] and bool((a == a[0]).all()) and bool((b == b[0]).all())

    def visit(self, i_level: int, i: int, j_level: int, j: int) -> None:
        left, right = self.left, self.right
        s, t = left.span[i_level], right.span[j_level]
        if self._joined(left.label[i * s:(i + 1) * s], right.label[j * t:(j + 1) * t]):
            return
        # Both nodes are opened; a node of the lowest level stands for itself.
        down_i, down_j = max(i_level - 1, 0), max(j_level - 1, 0)
        from_i, from_j = i * s // left.span[down_i], j * t // right.span[down_j]
        a = [x[from_i:from_i + s // left.span[down_i]] for x in left.levels[down_i]]
        b = [x[from_j:from_j + t // right.span[down_j]] for x in right.levels[down_j]]
        common = np.bitwise_count(a[0][:, None] & b[0][None]).sum(axis=2) + np.minimum(a[3][:, None], b[3][None])
        possible = ((common >= _least_common(a[1][:, None], b[1][None], self.percent))
                    & (100 * a[2][:, None] >= self.percent * b[1][None]) & (100 * b[2][None] >= self.percent * a[1][:, None]))
        for x, y in zip(*(k.tolist() for k in np.nonzero(possible))):
            x, y = from_i + x, from_j + y
            if left is right and down_i == down_j and x > y:
                continue
            if down_i or down_j:
                self.visit(down_i, x, down_j, y)
            elif left.label[x] != right.label[y]:
                self.compare(x, y)

    def compare(self, x: int, y: int) -> None:
        a, b = self.left.sets[x], self.right.sets[y]
        at = np.minimum(a.searchsorted(b), len(a) - 1)
        common = int((a[at] == b).sum())
        if 100 * common >= self.percent * (len(a) + len(b) - common):
            self.found.append((int(self.left.row[x]), int(self.right.row[y])))
            old, new = self.right.label[y], self.left.label[x]
            for tree in (self.left, self.right):
                tree.label[tree.label == old] = new


def _tree_links(percent: int):
    """Links in each block of ``(cluster, block, visits, node, root, shingles)`` rows.

    A block's own sets are joined with each other unless its visitors have a
    root, that is, after they were; visitors are joined with the block's own.
    """
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("block", "ascending"), ("visits", "ascending")])
        cluster, block, visits, node = (table[c].to_numpy() for c in ("cluster", "block", "visits", "node"))
        root = table["root"].to_pandas()
        label = np.unique(root.fillna(0).astype("int64").to_numpy() if root.notna().all() else node, return_inverse=True)[1]
        new = np.flatnonzero(np.r_[True, (cluster[1:] != cluster[:-1]) | (block[1:] != block[:-1])]) if len(node) else []
        a, b = [], []
        for start, end in zip(new, [*new[1:], len(node)]):
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].slice(start, end - start).to_pylist()]
            own = int((~visits[start:end]).sum())
            resident = SignatureTree(sets[:own], label[start:start + own]) if own else None
            guests = SignatureTree(sets[own:], label[start + own:end]) if own < len(sets) else None
            found = []
            if resident and root.iloc[start:end].isna().any():
                found += _Walk(resident, resident, percent).found
            if resident and guests:
                guests.label = _carried(guests, label[start + own:end], resident, label[start:start + own])
                found += [(x + own, y) for x, y in _Walk(guests, resident, percent).found]
            a += [node[start + x] for x, _ in found]
            b += [node[start + y] for _, y in found]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _carried(guests: SignatureTree, before: np.ndarray, resident: SignatureTree, own: np.ndarray) -> np.ndarray:
    """The guests' labels after links among the residents changed some of these."""
    now = dict(zip(own[resident.row].tolist(), resident.label.tolist()))
    return np.array([now.get(x, x) for x in before[guests.row].tolist()])


def _described(size: int):
    """Each text's number of shingles, a fingerprint of its set, and the probed shingles."""
    def describe(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        probed = [s[s % np.uint64(PROBED) == 0] for s in sets]
        ends = np.cumsum([0, *map(len, probed)]).astype(np.int32)
        flat = np.concatenate([*probed, np.zeros(0, np.uint64)]).view(np.int64)
        prints = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
        return pa.StructArray.from_arrays([pa.array(list(map(len, sets)), pa.int64()), pa.array(prints.view(np.int64)),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["n", "node", "probed"])

    return F.arrow_udf(describe, "struct<n:bigint,node:bigint,probed:array<bigint>>")


def _size_class(n: int, percent: int) -> list[int]:
    """Greatest sizes of the class that ``n`` falls into and of the next one.

    A set and a similar one that is no smaller always share one of their two classes.
    """
    top = 1
    while top < n:
        top = max(top + 1, 100 * top // percent)
    return [top, max(top + 1, 100 * top // percent)]


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; two sets with a link have a key in common."""
    keys = []
    for top in _size_class(len(shingles), percent):
        # Sets of up to ``top`` shingles with a link differ in fewer shingles than there are parts.
        parts = 2 * top * (100 - percent) // (100 + percent) + 1
        own = np.zeros(parts, np.uint64)
        scattered = mix(shingles ^ np.uint64(top))
        np.add.at(own, ((scattered >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), scattered)
        keys.append(mix(own ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(top << 32))))
    return np.concatenate(keys)


def _keyed(size: int, percent: int):
    """Each text's shingles as bytes, and the keys of its parts."""
    def keyed(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        keys = [part_keys(s, percent) for s in sets]
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array([s.tobytes() for s in sets], pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                          ["shingles", "keys"])

    return F.arrow_udf(keyed, "struct<shingles:binary,keys:array<bigint>>")


def _clusters(sets: DataFrame) -> DataFrame:
    """``(node, cluster)`` of the sets that agree with another one in a part."""
    salt = F.pmod(F.xxhash64("node"), F.lit(SALTS))
    keyed = sets.select("node", F.explode("keys").alias("key")).withColumn("salt", salt)
    near = keyed.withColumn("least", F.min("node").over(Window.partitionBy("key", "salt")))
    far = near.groupBy("key", "salt").agg(F.min("node").alias("node")).withColumn("least", F.min("node").over(Window.partitionBy("key")))
    edges = near.select("node", "least").unionAll(far.select("node", "least")).where("node <> least").distinct()
    return connected_components(materialize(edges.toDF("a", "b"))).toDF("node", "cluster")


def _joined(rows: DataFrame, percent: int) -> DataFrame:
    """Links in all blocks; small blocks share a task."""
    total = rows.agg(F.sum(_weight())).first()[0] or 0
    task = F.pmod(F.xxhash64("cluster", "block"), F.lit(1 + total // BLOCK_BYTES))
    return materialize(rows.withColumn("task", task).groupBy("task").applyInArrow(
        _on_columns(_tree_links(percent)), "a bigint, b bigint"))


def _on_columns(links):
    return lambda table: links(table.drop_columns("task"))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect every group of similar sets.

    ``sets`` has ``node``, ``shingles`` (sorted hashes as bytes) and ``keys``: two
    sets are compared when keys that they have in common connect them.
    """
    clusters = _clusters(sets)
    members = sets.join(clusters, "node").select("cluster", "node", "shingles")
    blocks = members.groupBy("cluster").agg((F.sum(_weight()) / BLOCK_BYTES + 1).cast("long").alias("blocks"))
    members = materialize(members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["cluster", "block", "visits", "node", "root", "shingles"]
    unknown = F.lit(None).cast("bigint").alias("root")
    own = members.select("cluster", "block", F.lit(False).alias("visits"), "node", unknown, "shingles")
    first = members.where("node = cluster and blocks > 1").withColumn("at", all_blocks).where("at <> block")
    found = _joined(own.unionAll(first.select("cluster", F.col("at").alias("block"), F.lit(True).alias("visits"), "node", unknown, "shingles")), percent)

    large = members.where("blocks > 1")
    if large.isEmpty():
        return found
    roots = connected_components(found)
    rooted = materialize(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = rooted.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    apart = rooted.join(largest.where("groups > 1"), "cluster").where("root <> largest")
    # Visitors come in lots of a block's size, each lot to every block of its cluster.
    lots = apart.groupBy("cluster").agg((F.sum(_weight()) / BLOCK_BYTES + 1).cast("long").alias("lots"))
    guests = apart.join(lots, "cluster").withColumn("at", all_blocks).withColumn("lot", F.pmod(F.xxhash64("node", F.lit(1)), "lots"))
    hosts = rooted.join(lots, "cluster").withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)))
    visits = guests.select("cluster", (F.col("at") * F.col("lots") + F.col("lot")).alias("block"), F.lit(True).alias("visits"), "node", "root", "shingles")
    visited = hosts.select("cluster", (F.col("block") * F.col("lots") + F.col("lot")).alias("block"), F.lit(False).alias("visits"), "node", "root", "shingles")
    return found.unionAll(_joined(visits.unionAll(visited).select(*columns), percent))


def _similar_sets(docs: DataFrame, signed: DataFrame, text: str, doc_id: str, size: int, percent: int) -> DataFrame:
    """``(node, shingles, keys)`` of the distinct sets that can have a link."""
    shared = signed.select("node", F.explode("probed").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    lone = shared.where("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    nodes = signed.groupBy("node").agg(F.min("n").alias("n"), F.min("d").alias("d"),
                                       F.coalesce(F.min_by("print", "d"), F.min("print")).alias("print"))
    able = 100 * (F.col("n") - F.coalesce("lone", F.lit(0))) >= percent * F.col("n")
    wanted = nodes.join(lone, "node", "left").where(able).select("d", "print")
    texts = docs.select(F.col(doc_id).alias("d"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    some = texts.join(wanted, texts.d.eqNullSafe(wanted.d) & (texts.print == wanted.print), "left_semi")
    made = some.select(_described(size)("text")["node"].alias("node"), _keyed(size, percent)("text").alias("s"))
    return materialize(made.select("node", "s.*").dropDuplicates(["node"]))


def _named(signed: DataFrame, named: DataFrame) -> DataFrame:
    """Add each row's ``component``; texts with very many copies don't meet in one task."""
    total = signed.count()
    hot = F.broadcast(named.where(F.col("copies") * HOT_SHARE >= max(total, HOT_SHARE)).select("node", "component"))
    return signed.join(hot, "node").unionByName(
        signed.join(hot.select("node"), "node", "left_anti").join(named.select("node", "component"), "node"))


def similar_text_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = SHINGLE_WORDS,
                        percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: its id, number of distinct shingles and its group's least id.

    Documents are linked when the shingles they share are ``percent`` of their
    union or more; groups are what links connect. Words end at blanks and A-Z
    counts as a-z. A text of fewer than ``size`` words is one shingle. NULL
    texts and texts without words stay alone. Repeated rows stay rows. A group
    is named by its least id that isn't NULL, if it has one.
    """
    described = _described(size)(F.col(text)).alias("s")
    all_rows = materialize(docs.select(F.col(doc_id).alias("d"), F.xxhash64(text).alias("print"), described).select("d", "print", "s.*"))
    signed = all_rows.where("n > 0")
    links = link_sets(_similar_sets(docs, signed, text, doc_id, size, percent), percent)
    roots = connected_components(links)
    nodes = signed.groupBy("node").agg(F.min("d").alias("d"), F.count(F.lit(1)).alias("copies"))
    linked = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.groupBy("root").agg(F.min("d").alias("component"))
    named = materialize(linked.join(least, "root").select("node", "copies", "component"))
    grouped = _named(signed.select("d", "n", "node"), named).select("d", "n", "component")
    alone = all_rows.where("n = 0").select("d", "n", F.col("d").alias("component"))
    return grouped.unionAll(alone).select(F.col("d").alias(doc_id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
