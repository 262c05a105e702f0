"""Group documents whose word shingles overlap: MinHash, banding, verification, components.

1. Equal texts share one node of the graph, so large groups of copies cost one row.
2. Each text gets many universal hash minima; nodes that agree on all minima of a
   band meet in a bucket. A band takes so many minima that texts with only some
   phrases in common don't meet, however many texts there are.
3. Pages made from one template share buckets without being copies. A shingle that
   no other node in a bucket has is lost for any overlap; nodes with too many of
   them are left out.
4. Nodes connected by buckets are verified together on their full shingle sets,
   block by block. Bounds on what groups of sets can have in common replace most
   comparisons, so neither a template nor a group of copies is written out as pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.jaccard_join import link_sets
from faultline.llm.textarrays import BLANK_WORDS, chunks, mix, shingle_sets, shingles, utf8, words
from faultline.session import materialize

SHINGLE_WORDS = 3
MIN_PERCENT = 85
MINIMA = 128
BANDS = 56
BAND_ROWS = 7
#: Nodes whose texts are fetched by a broadcast of their keys; for more, texts are shuffled.
BROADCAST_NODES = 500_000


def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.arange(1, 2 * count + 1, dtype=np.uint64)
    return mix(seeds[:count] * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1), mix(seeds[count:] * np.uint64(0xD1B54A32D192ED03))


def _band_minima(bands: int, rows: int) -> np.ndarray:
    """Which minima each band takes; bands overlap, and all minima are used about equally often."""
    rng = np.random.default_rng(1)
    return np.array([rng.permutation(MINIMA)[:rows] for _ in range(bands)])


def _signatures(size: int, bands: int, rows: int):
    taken = _band_minima(bands, rows)

    @F.arrow_udf("struct<n:bigint,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        scale, shift = _multipliers(MINIMA)
        counts, keys = [], []
        for _, _, part, cuts in chunks(*utf8(texts)):
            made, at = shingles(words(part, cuts, BLANK_WORDS), size)
            counts += [len(np.unique(made[a:b])) for a, b in zip(at[:-1], at[1:])]
            full = np.flatnonzero(np.diff(at))
            least = np.zeros((MINIMA, len(full)), np.uint64)
            for k in range(MINIMA if len(full) else 0):
                least[k] = np.minimum.reduceat(made * scale[k] + shift[k], at[full])
            band = np.zeros((len(at) - 1, bands), np.uint64)
            for b in range(bands):
                key = np.full(len(full), b, np.uint64)
                for k in taken[b]:
                    key = mix(key ^ least[k])
                band[full, b] = key
            keys.append(band)
        flat = np.concatenate(keys).view(np.int64).ravel() if keys else np.zeros(0, np.int64)
        offsets = np.arange(len(counts) + 1, dtype=np.int32) * bands
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["n", "bands"])

    return sign


def _set_bytes(size: int):
    """Each text's sorted distinct shingle hashes as bytes."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())

    return packed


def _unpacked(sets: pa.Array) -> pa.Array:
    """The hashes in each set's bytes."""
    data, offsets = utf8(sets)
    return pa.ListArray.from_arrays(pa.array((offsets // 8).astype(np.int32)), pa.array(np.frombuffer(data.tobytes(), np.int64)))


def _linkable(held: DataFrame, percent: int) -> DataFrame:
    """The sets that still have room for a link without the shingles that no other set has."""
    listed = F.arrow_udf(_unpacked, "array<bigint>")
    counts = (held.select("node", F.explode(listed("shingles")).alias("shingle"))
              .groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("node").alias("node")))
    own = counts.where("sets = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    n = F.octet_length("shingles") / 8
    return held.join(own, "node", "left").where(100 * (n - F.coalesce("own", F.lit(0))) >= percent * n).drop("own")


def _links(docs: DataFrame, signed: DataFrame, text: str, doc_id: str, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between nodes that connect every group of near copies."""
    one = signed.groupBy("node").agg(F.min("d").alias("d"), F.first("bands").alias("bands"))
    # Both uses of the buckets are dealt by key, so that Spark shuffles them once.
    buckets = one.select("node", F.explode("bands").alias("key")).repartition("key")
    shared = buckets.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("key")
    near = materialize(buckets.join(shared, "key", "left_semi").groupBy("node").agg(F.collect_list("key").alias("keys")))
    wanted = signed.join(near.select("node"), "node", "left_semi").groupBy("node").agg(F.min("d").alias("d"))
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("node"), F.col(doc_id).alias("d"), F.col(text).alias("t"))
    if near.count() <= BROADCAST_NODES:
        wanted = F.broadcast(wanted)
    some = texts.join(wanted, (texts.node == wanted.node) & texts.d.eqNullSafe(wanted.d), "left_semi")
    held = materialize(some.select("node", _set_bytes(size)("t").alias("shingles")).dropDuplicates(["node"]))
    return link_sets(materialize(_linkable(held, percent).join(near, "node")), percent)


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = SHINGLE_WORDS,
                          percent: int = MIN_PERCENT, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: its id, number of distinct shingles and its group's least id.

    Two documents are linked when their shingle sets overlap by ``percent`` of
    their union or more; groups are the components of the links. Words end at
    blanks and A-Z counts as a-z. A text of fewer than ``size`` words is one
    shingle. NULL texts and texts without words stay alone. Repeated rows and
    repeated ids are kept as rows; a NULL id never names a group unless the
    whole group has none. With the default bands, a pair at 85% is missed with
    a probability below one in 100,000.
    """
    sign = _signatures(size, bands, rows)
    signed = materialize(docs.select(F.col(doc_id).alias("d"), F.xxhash64(text).alias("node"), sign(F.col(text)).alias("s")).select("d", "node", "s.*"))
    full = signed.where("n > 0")
    nodes = full.groupBy("node").agg(F.min("d").alias("d"))
    roots = connected_components(_links(docs, full, text, doc_id, size, percent))
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("d").alias("component"))
    named = named.join(least, "root").select("node", "component")
    alone = signed.where("n = 0").select("d", "n", F.col("d").alias("component"))
    grouped = signed.where("n > 0").select("d", "n", "node").join(named, "node").select("d", "n", "component")
    return grouped.unionAll(alone).select(F.col("d").alias(doc_id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **how) -> DataFrame:
    """Keep one document of each group, the one with the least id; columns stay as they were.

    Rows that repeat an id with a text are kept once. Documents without an id,
    or without words, are always kept.
    """
    groups = near_duplicate_groups(docs, text, doc_id, **how)
    gone = groups.where(F.col("component_id") != F.col(doc_id)).select(doc_id).distinct()
    rest = docs.join(gone, doc_id, "left_anti")
    repeated = groups.where(F.col("n_shingles") > 0).groupBy(doc_id).count().where("count > 1").select(doc_id)
    again = rest.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id])
    return rest.join(repeated, doc_id, "left_anti").unionByName(again)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Groups of near copies, with the document of each that is kept."""
    return near_duplicate_groups(docs).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
