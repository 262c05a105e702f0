"""Score texts with a language model: a backoff automaton over the whole corpus.

A state of the automaton is the word just read. Word pairs seen in training are
arcs with their smoothed log-probability; a failure arc, with the state's
backoff weight, leads to the root, which has an arc for every word. A text is
read once from left to right, adding up the weights of the arcs it takes.

The automaton grows with the corpus, so no task holds all of it. Documents are
dealt into blocks of near-equal bytes. Each block asks for the counts of just
the words and pairs that it holds, builds that part of the automaton, and scores
its documents. A block counts its own training texts first, so even the most
frequent word is summed from one number a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.llm.textarrays import BLANK_WORDS, chunks, mix, utf8, words
from faultline.session import shared_work_dir, unique_name

#: Text in one block of documents, and text for which there is one bucket of counts.
BLOCK_BYTES = 8 << 20
#: How many observations of a state the root's distribution is worth.
ROOT_WEIGHT = 20.0

#: Ends every text; as a state, it is where every text starts.
_END = np.uint64(0x5851F42D4C957F2D)
_COUNTS = "kind int, bucket bigint, block bigint, keys binary, counts binary"
_TOTALS = "kind int, bucket bigint, block bigint, totals binary, distinct bigint, seen bigint"
_SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by an end; of all pairs; and each text's number of tokens."""
    read, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, part, cuts in chunks(*utf8(texts)):
        w = words(part, cuts, BLANK_WORDS)
        read.append(np.insert(w.hash, w.first[1:], _END))
        counts.append(w.per_doc + 1)
    word = np.concatenate(read)
    state = np.concatenate([[_END], word[:-1]]) if len(word) else word
    return word, mix(state * np.uint64(0xA0761D6478BD642F) + word), np.concatenate(counts)


def _counter(buckets: int):
    """Per block: its distinct words and pairs in buckets by key, with their counts in training texts."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)

    def count(rows: pa.Table) -> pa.Table:
        word, pair, sizes = _tokens(rows["text"])
        train = np.repeat(rows["train"].to_numpy(), sizes)
        block, out = rows["block"][0].as_py(), []
        for kind, keys in enumerate((word, pair)):
            known, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place[train], minlength=len(known))
            at = np.append(np.searchsorted(known, edges), len(known))
            out += [(kind, b, block, known[at[b]:at[b + 1]].tobytes(), counts[at[b]:at[b + 1]].tobytes())
                    for b in np.flatnonzero(np.diff(at)).tolist()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["kind", "bucket", "block", "keys", "counts"])

    return count


def _sum_bucket(rows: pa.Table) -> pa.Table:
    """Add the blocks' counts of one bucket; every block gets the totals in the order it asked."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in rows["counts"].to_pylist()])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(known), np.int64)
    np.add.at(totals, place, counts)
    asked = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    once = [1] + [0] * (len(keys) - 1)  # the bucket's own figures stand in its first row
    return rows.select(["kind", "bucket", "block"]).append_column("totals", pa.array([t.tobytes() for t in asked], pa.binary())) \
        .append_column("distinct", pa.array([int((totals > 0).sum()) * k for k in once], pa.int64())) \
        .append_column("seen", pa.array([int(totals.sum()) * k for k in once], pa.int64()))


def _scorer(distinct: int, seen: int, root_weight: float, text: str):
    """Builds a block's part of the automaton and reads the block's texts with it."""

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        word, pair, sizes = _tokens(pc.struct_field(docs["doc"], text))
        totals = totals.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        counts = np.frombuffer(b"".join(totals["totals"].to_pylist()), np.int64)
        states, word_at = np.unique(word, return_inverse=True)
        pairs, pair_at = np.unique(pair, return_inverse=True)
        if len(counts) != len(states) + len(pairs):
            raise RuntimeError("the counts of a block do not belong to its documents")
        of_word, of_pair = counts[:len(states)][word_at], counts[len(states):][pair_at]
        root = np.log10((of_word + 1) / (seen + distinct + 1))
        start = counts[np.searchsorted(states, _END)]
        of_state = np.concatenate([[start], of_word[:-1]])
        arc = np.log10((of_pair + root_weight * 10**root) / (of_state + root_weight))
        failure = np.log10(root_weight / (of_state + root_weight))
        taken = np.where(of_pair > 0, arc, failure + root)
        first = np.cumsum(sizes) - sizes
        known = np.add.reduceat((of_word > 0).astype(np.int64), first)
        scores = [sizes, known, np.full(len(sizes), seen), np.add.reduceat(root, first), np.add.reduceat(taken, first)]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table({"doc": docs["doc"], "lm": pa.StructArray.from_arrays([pa.array(c) for c in scores], names)})

    return score


def score_texts(docs: DataFrame, train: Column, text: str = "text", root_weight: float = ROOT_WEIGHT) -> DataFrame:
    """Add ``lm``: each text's log10 probability under a model of the texts where ``train`` holds.

    ``lm`` has ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens`` (all tokens of training), ``base_score`` (words
    by themselves, add-one smoothed) and ``score`` (words after the word before
    them). Words end at blanks; A-Z counts as a-z. NULL and empty texts hold just
    the end. A NULL in ``train`` counts as false. With nothing to learn from,
    every token is unknown. Other columns stay, save one named ``lm``, which is
    replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("lm")
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = docs.select(F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).alias("block"), F.struct(*docs.columns).alias("doc"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    counted = dealt.select("block", "train", F.col("doc")[text].alias("text")).groupBy("block").applyInArrow(_counter(blocks), _COUNTS)
    folder = shared_work_dir(spark, unique_name("word-counts"))
    counted.groupBy("kind", "bucket").applyInArrow(_sum_bucket, _TOTALS).write.parquet(folder)
    totals = spark.read.schema(_TOTALS).parquet(folder)
    distinct, seen = totals.where("kind = 0").agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    schema = StructType([dealt.schema["doc"]]).add("lm", StructType.fromDDL(_SCORES))
    scored = dealt.select("block", "doc").groupBy("block").cogroup(totals.select("block", "kind", "bucket", "totals").groupBy("block"))
    return scored.applyInArrow(_scorer(distinct, seen, root_weight, text), schema).select("doc.*", "lm")


def score_report(docs: DataFrame) -> DataFrame:
    """One row per document: its probability under a model of six sevenths of the corpus."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text"), ~held_out).select("doc_id", held_out.alias("held_out"), "lm.*")
