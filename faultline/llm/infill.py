"""Rearrange documents for fill-in-the-middle training: prefix, suffix, then middle.

A text is a run of units, each a word of ASCII letters or one other character.
Two hashed ranks cut it. To find the ranks' places, every batch of texts gets an
indexable skip list: a node of the base lane is one unit, a node of each express
lane spans :data:`FAN` nodes of the lane below, and every node knows its width
in units, code points and bytes. Descending from the top lane, a rank's place is
the sum of the widths that were passed; no text is cut twice or searched twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.textarrays import chunks, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many are rearranged; of 100 of those, so many start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Nodes of a lane that one node of the next lane spans.
FAN = 16

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


class SkipList:
    """Units of a run of texts, found by rank; columns of widths are units, code points, bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        character = (data & 0xC0) != 0x80
        letter = _LETTER[data]
        begins = character.copy()
        begins[1:] &= ~(letter[1:] & letter[:-1])
        inner = offsets[offsets < len(data)]
        begins[inner] = True
        start = np.flatnonzero(begins)
        #: Units before each text, and in all texts.
        self.first = np.searchsorted(start, offsets)
        points = np.add.reduceat(character, start, dtype=np.int64) if len(start) else start
        self.lanes = [np.stack([np.ones(len(start), np.int64), points, np.diff(start, append=len(data))], axis=1)]
        while len(self.lanes[-1]) > FAN:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), FAN)))

    def place(self, ranks: np.ndarray) -> np.ndarray:
        """Units, code points and bytes that lie before each rank."""
        passed = np.zeros((len(ranks), 3), np.int64)
        node = np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            node *= FAN
            going = np.arange(len(ranks))
            while len(going := going[node[going] < len(lane)]):
                width = lane[node[going]]
                fits = passed[going, 0] + width[:, 0] <= ranks[going]
                going = going[fits]
                passed[going] += width[fits]
                node[going] += 1
        return passed


def _rearranged(texts: pa.Array, h1: pa.Array, h2: pa.Array, form: pa.Array) -> pa.Array:
    one, two = (h.to_numpy() for h in (h1, h2))
    forms = form.to_pylist()
    units, prefixes, middles, outputs = [], [], [], []
    for row, end, part, cuts in chunks(*utf8(texts)):
        index = SkipList(part, cuts)
        count = np.diff(index.first)
        ranks = np.sort([one[row:end] % (count + 1), two[row:end] % (count + 1)], axis=0)
        begin, low, high = (index.place(index.first[:-1] + r) for r in (0 * count, *ranks))
        units.append(count)
        prefixes.append(low[:, 1] - begin[:, 1])
        middles.append(high[:, 1] - low[:, 1])
        raw = part.tobytes()
        for k in range(end - row):
            a, b, c, d = cuts[k], low[k, 2], high[k, 2], cuts[k + 1]
            prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
            if forms[row + k] == "psm":
                pieces = (b"<P>", prefix, b"<S>", suffix, b"<M>", middle)
            elif forms[row + k] == "spm":
                pieces = (b"<S>", suffix, b"<P>", prefix, b"<M>", middle)
            else:
                pieces = (raw[a:d],)
            outputs.append(b"".join(pieces))
    plain = np.array([f == "plain" for f in forms], bool)

    def numbers(parts: list[np.ndarray], hidden: np.ndarray | None = None) -> pa.Array:
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64(), mask=hidden)

    return pa.StructArray.from_arrays(
        [numbers(units), form, numbers(prefixes, plain), numbers(middles, plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", to: str = "infill") -> DataFrame:
    """Add the struct ``to``: units, form, code points of prefix and middle, and the new text.

    The id alone decides form and cuts, so repeated rows come out alike. Form
    ``psm`` is prefix, suffix, middle; ``spm`` starts with the suffix; ``plain``
    leaves the text as it is, as are empty texts and those that hold a marker.
    NULL texts count as empty. Rows without an id all use the same hash.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (F.when((whole == "") | marked | (h[2] % 100 >= REARRANGED_PERCENT), "plain")
            .when(h[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    return docs.withColumn(to, F.arrow_udf(_rearranged, _RESULT)(whole, h[0], h[1], form))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given."""
    def between(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(output, second, -1)
        return F.substring(F.substring_index(output, second, 1), len(first) + 1, 2**31 - 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = between(PREFIX, SUFFIX)
    suffix_first = between(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(suffix_first[1], suffix_first[2], suffix_first[0])).otherwise(output))


def infill_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Form, cuts and digests of every document's new text and of the text restored from it."""
    made = rearrange(docs.select(F.col(doc_id), F.col(text)), text, doc_id, "made").select(doc_id, "made.*")
    return made.select(doc_id, "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
