"""Deal documents into shards of near-equal bytes with a k-d tree over their metadata.

The tree splits the documents at a weighted median of the dimension in which
they spread widest, again and again, so a shard holds documents that are alike
in source, language and length. Medians are found from distributed histograms
that narrow in on the cut: the driver sees bin totals, never documents. A value
shared by many documents is split by a hash of the document, so a source with
a third of all rows is dealt over many shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.stats import row_positions
from faultline.session import materialize

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
BINS = 1024
#: A cut may miss its median by this share of a shard.
TOLERANCE = 0.0005
_TIE_BITS = 30


@dataclass
class Node:
    """A part of the documents that goes to ``shards`` shards from number ``first`` on."""

    first: int
    shards: int
    dimension: int = 0
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None

    def number(self, keys: Column) -> Column:
        """The first shard number of the leaf that a document falls into."""
        if self.left is None:
            return F.lit(self.first)
        return F.when(keys[self.dimension] < self.cut, self.left.number(keys)).otherwise(self.right.number(keys))


def text_bytes(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def _keys(text: str, doc_id: str, metadata: Sequence[str]) -> Column:
    """One sortable number per dimension: the value, then a hash of the document."""
    codes = [F.pmod(F.xxhash64(F.col(c)), F.lit(1 << 20)) for c in metadata]
    codes.append((F.log2(text_bytes(text)) * (1 << 14)).cast("bigint"))
    return F.array(*[F.shiftleft(c, _TIE_BITS) + F.pmod(F.xxhash64(F.lit(i), F.col(doc_id), F.col(text)), F.lit(1 << _TIE_BITS))
                     for i, c in enumerate(codes)])


def _cuts(rows: DataFrame, root: Node, open_nodes: list[Node], totals: dict[int, int], ends: dict[int, tuple[int, int]]) -> None:
    """Set each open node's cut, so that its left half weighs what its shards should hold."""
    state = {n.first: [*ends[n.first], 0] for n in open_nodes}  # lowest and highest key, weight below
    by_first = {n.first: n for n in open_nodes}
    while state:
        size = max(state) + 1
        pick = lambda f: F.array(*[F.lit(f(i) if i in state else 0).cast("bigint") for i in range(size)])
        width = {i: max(1, -(-(hi - lo + 1) // BINS)) for i, (lo, hi, _) in state.items()}
        placed = rows.select(root.number(F.col("keys")).alias("node"), "keys", "size").where(F.col("node").isin(list(state)))
        key = F.element_at("keys", F.get(pick(lambda i: by_first[i].dimension + 1), F.col("node")).cast("int"))
        low, high, step = (F.get(pick(f), F.col("node")) for f in (lambda i: state[i][0], lambda i: state[i][1], lambda i: width[i]))
        placed = placed.select("node", key.alias("key"), low.alias("low"), high.alias("high"), step.alias("step"), "size")
        bins = (placed.where("key between low and high").groupBy("node", F.expr("(key - low) div step").alias("bin"))
                .agg(F.sum("size").alias("w")).orderBy("node", "bin").collect())
        for i in list(state):
            node, (low_end, _, below) = by_first[i], state[i]
            want = totals[i] * (node.shards // 2) / node.shards
            for r in (r for r in bins if r["node"] == i):
                if below + r["w"] >= want:
                    start = low_end + r["bin"] * width[i]
                    if width[i] == 1 or r["w"] <= TOLERANCE * totals[i] / node.shards:
                        node.cut = start + (width[i] if below + r["w"] - want < want - below else 0)
                        del state[i]
                    else:
                        state[i] = [start, start + width[i] - 1, below]
                    break
                below += r["w"]


def grow_tree(rows: DataFrame, shards: int) -> Node:
    """The tree over rows of ``keys`` (one number per dimension) and ``size``."""
    root = Node(0, shards)
    open_nodes, spread = [root] if shards > 1 else [], None
    dimensions = range(len(_first_keys(rows)))
    while open_nodes and dimensions:
        ends = [f(F.col("keys")[d]).alias(f"{f.__name__}{d}") for d in dimensions for f in (F.min, F.max)]
        found = {r["node"]: r for r in rows.groupBy(root.number(F.col("keys")).alias("node")).agg(F.sum("size").alias("w"), *ends).collect()}
        open_nodes = [n for n in open_nodes if n.first in found]
        wide = lambda r: [(r[f"max{d}"] >> _TIE_BITS) - (r[f"min{d}"] >> _TIE_BITS) for d in dimensions]
        spread = spread or [max(1, x) for x in wide(found[0])]
        for n in open_nodes:
            shares = [x / s for x, s in zip(wide(found[n.first]), spread)]
            n.dimension = shares.index(max(shares))
        _cuts(rows, root, open_nodes, {i: r["w"] for i, r in found.items()},
              {n.first: (found[n.first][f"min{n.dimension}"], found[n.first][f"max{n.dimension}"]) for n in open_nodes})
        for n in open_nodes:
            half = n.shards // 2
            n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)
        open_nodes = [c for n in open_nodes for c in (n.left, n.right) if c.shards > 1]
    return root


def _first_keys(rows: DataFrame) -> list[int]:
    row = rows.select("keys").first()
    return row["keys"] if row else []


def assign_shards(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None, text: str = "text",
                  doc_id: str = "doc_id", metadata: Sequence[str] = ("source", "lang"), name: str = "shard") -> DataFrame:
    """Add the shard number of each document, from 0.

    With ``target_bytes`` the number of shards follows from the size of the
    documents. NULL texts weigh ``ROW_BYTES``; NULL metadata is a value like
    any other. Rows with the same id and text can't be told apart and share a
    shard. An existing column ``name`` is replaced.
    """
    rows = materialize(docs.select(_keys(text, doc_id, metadata).alias("keys"), text_bytes(text).alias("size")))
    if target_bytes:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    keys = "keys"
    while keys in docs.columns:
        keys += "_"
    tree = grow_tree(rows, shards)
    return docs.withColumn(keys, _keys(text, doc_id, metadata)).withColumn(name, tree.number(F.col(keys))).drop(keys)


def shard_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's size, checksum, shard and gapless place in the shard."""
    rows = materialize(docs.select("doc_id", text_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                                   _keys("text", "doc_id", ("source", "lang")).alias("keys"), F.monotonically_increasing_id().alias("row")))
    placed = rows.withColumn("shard", grow_tree(rows, shards).number(F.col("keys")).cast("int")).drop("keys")
    return row_positions(placed, ["row"], ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
