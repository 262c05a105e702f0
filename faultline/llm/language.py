"""Name the language of a text with one Kneser-Ney character model per language.

Each learned language has an interpolated Kneser-Ney model over character
n-grams. All models share one sorted array of n-gram hashes per order, with one
column of log-probabilities per language, so a text is looked up once for every
language. The language with the lowest cross-entropy per character wins. A
held-back part of the training sample calibrates the confidence and the
cross-entropy above which a text is rejected as none of the languages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.textarrays import mix

ORDER = 4
#: Documents per language that the models are learned from; more add little to character statistics.
SAMPLE_DOCS = 1000
#: Distinct texts from which on a language has some held back.
MIN_TEXTS = 20
UNKNOWN = "und"
_CHUNK = 1 << 18
_START = "\x01" * (ORDER - 1)
_WEIGHTS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, each run of non-letters as one blank.

    Every text is led by start marks. Also returns each text's offset and its number of letters.
    """
    parts = [_START + t.lower() for t in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for k in range(ORDER - 1):
        keep[starts[:-1] + k] = True
    count = np.concatenate([[0], np.cumsum(keep)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    return np.where(letter, codes, np.where(codes == 1, 1, 32))[keep].astype(np.uint64), count[starts], np.diff(letters[starts])


class HashTable:
    """Sorted hashes with the first place of each leading-bit group."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], np.uint64(2**64 - 1))
        self.bits = np.uint64(64 - max(4, int(len(keys)).bit_length() + 1))
        groups = np.arange(1 << int(64 - self.bits), dtype=np.uint64) << self.bits
        self.first = np.searchsorted(self.keys[:-1], groups).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        place = self.first[(wanted >> self.bits).astype(np.int64)]
        below = np.flatnonzero(self.keys[place] < wanted)
        while len(below):
            place[below] += 1
            below = below[self.keys[place[below]] < wanted[below]]
        return place, self.keys[place] == wanted


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols that end at each place."""
    out = codes * _WEIGHTS[0]
    for k in range(1, size):
        out[k:] += codes[:-k] * _WEIGHTS[k]
    return mix(out)


def _hash_grams(grams: list[str]) -> np.ndarray:
    size = len(grams[0]) if grams else 1
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64).reshape(-1, size)
    return mix((codes[:, ::-1] * _WEIGHTS[:size]).sum(axis=1, dtype=np.uint64))


def kneser_ney(counts: dict[str, int]) -> tuple[list[dict[str, float]], list[dict[str, float]]]:
    """Probabilities of seen n-grams by order, and the back-off weight of each context.

    ``counts`` are of the longest n-grams. Shorter ones count how many different
    symbols they follow. The result's first entry is for single symbols; the
    empty string holds the probability of a symbol never seen.
    """
    by_size = [dict(counts)]
    for _ in range(ORDER - 1):
        by_size.insert(0, dict(Counter(g[1:] for g in by_size[0])))
    symbols_seen = len(by_size[0])
    total = sum(by_size[0].values()) + symbols_seen + 1
    probs = [{g: (c + 1) / total for g, c in by_size[0].items()} | {"": 1 / total}]
    backoff: list[dict[str, float]] = [{}]
    for level in by_size[1:]:
        once, twice = (sum(c == k for c in level.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5
        sums: dict[str, int] = defaultdict(int)
        kinds: dict[str, int] = defaultdict(int)
        for g, c in level.items():
            sums[g[:-1]] += c
            kinds[g[:-1]] += 1
        weight = {h: discount * kinds[h] / sums[h] for h in sums}
        shorter = probs[-1]
        probs.append({g: (c - discount) / sums[g[:-1]] + weight[g[:-1]] * shorter[g[1:]] for g, c in level.items()})
        backoff.append(weight)
    return probs, backoff


@dataclass
class LanguageModels:
    """Models of all languages over shared hash arrays, and their calibration."""

    languages: list[str]
    grams: list[tuple[HashTable, np.ndarray]]
    contexts: list[tuple[HashTable, np.ndarray] | None]
    unseen: np.ndarray
    sharpness: float = 10.0
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> LanguageModels:
        languages = sorted(counts)
        fitted = [kneser_ney(counts[x]) for x in languages]
        unseen = np.log([p[0][""] for p, _ in fitted]) if fitted else np.zeros(0)
        grams, contexts = [], []
        for size in range(1, ORDER + 1):
            names = sorted(set().union(*(p[size - 1].keys() for p, _ in fitted)) - {""}) if fitted else []
            table = np.empty((len(names), len(languages)), np.float32)
            for j, (probs, backoff) in enumerate(fitted):
                table[:, j] = [_log_prob(g, probs, backoff) for g in names]
            grams.append(_sorted(names, table))
            if size == 1:
                contexts.append(None)
                continue
            names = sorted(set().union(*(b[size - 1].keys() for _, b in fitted))) if fitted else []
            table = np.log([[b[size - 1].get(h, 1.0) for _, b in fitted] for h in names]).astype(np.float32).reshape(len(names), len(languages))
            contexts.append(_sorted(names, table))
        return cls(languages, grams, contexts, unseen.astype(np.float32))

    def log_probs(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol in its context, a column per language."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for size in range(ORDER, 0, -1):
            table, values = self.grams[size - 1]
            place, there = table.find(gram_hashes(codes, size)[left])
            out[left[there]] += values[place[there]]
            left = left[~there]
            if not len(left):
                return out
            if size > 1:
                table, values = self.contexts[size - 1]
                place, there = table.find(gram_hashes(codes, size - 1)[np.maximum(left - 1, 0)])
                out[left[there]] += values[place[there]]
        out[left] += self.unseen
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol in each language, and the number of letters, of each text."""
        codes, starts, letters = symbols(texts)
        logs = self.log_probs(codes)
        logs[codes == 1] = 0
        sums = np.add.reduceat(logs, starts[:-1], axis=0, dtype=np.float64)
        return -sums / np.maximum(np.diff(starts) - ORDER + 1, 1)[:, None], letters

    def confidence(self, costs: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """Calibrated probability of each language, from the cross-entropies."""
        weights = np.exp(-(sharpness or self.sharpness) * (costs - costs.min(axis=1, keepdims=True)))
        return weights / weights.sum(axis=1, keepdims=True)


def _log_prob(gram: str, probs: list[dict[str, float]], backoff: list[dict[str, float]]) -> float:
    weight = 1.0
    while gram:
        if gram in probs[len(gram) - 1]:
            return float(np.log(weight * probs[len(gram) - 1][gram]))
        weight *= backoff[len(gram) - 1].get(gram[:-1], 1.0)
        gram = gram[1:]
    return float(np.log(weight * probs[0][""]))


def _sorted(names: list[str], values: np.ndarray) -> tuple[HashTable, np.ndarray]:
    table = HashTable(_hash_grams(names) if names else np.zeros(0, np.uint64))
    return table, np.concatenate([values[table.order], np.zeros((1, values.shape[1]), np.float32)])


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``_CHUNK`` characters."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= _CHUNK:
            yield run
            run, size = [], 0
    if run:
        yield run


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            codes = symbols([text])[0].astype(np.uint32)
            clean = codes.tobytes().decode("utf-32-le", "surrogatepass")
            counts[lang].update(clean[i:i + ORDER] for i in range(len(clean) - ORDER + 1))
        rows = [(lang, g, n) for lang, c in counts.items() for g, n in c.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Fit and calibrate the models on about ``sample_docs`` distinct texts of each language.

    Rows without a text or a language are left out. The sample is drawn by a hash
    of the text, so it doesn't depend on how the rows are stored. A fifth of it
    is held back to calibrate confidence and rejection, except in languages of
    fewer than ``MIN_TEXTS`` texts, which need all of them to learn from.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return LanguageModels.fit({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])
    sample = rows.where(F.pmod("h", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "h"])
    held_back = (F.pmod(F.shiftright("h", 32), F.lit(5)) == 0) & F.col("lang").isin([k for k, n in sizes.items() if n >= MIN_TEXTS])
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    tallied = sample.where(~held_back).select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n bigint")
    for r in tallied.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["lang"]][r["gram"]] = r["n"]
    models = LanguageModels.fit(counts)
    costs = _costs(sample.sparkSession.sparkContext.broadcast(models))
    seen = (sample.where(held_back & F.col("lang").isin(list(counts)))
            .select("lang", costs(F.col("text")).alias("c"), costs(F.reverse("text")).alias("backwards")).where("c.letters >= 20").collect())
    if seen:
        table = np.array([r["c"]["costs"] for r in seen])
        truth = np.array([models.languages.index(r["lang"]) for r in seen])
        loss = lambda s: -np.log(np.maximum(models.confidence(table, s)[np.arange(len(truth)), truth], 1e-9)).mean()
        models.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0), key=loss)
        models.limits = rejection_limits(table, np.array([r["backwards"]["costs"] for r in seen]), truth)
    return models


def rejection_limits(costs: np.ndarray, backwards: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Cost above which a text is in none of the languages, for each best language.

    The limit lies well above nine tenths of the language's own texts, so a few
    wrong labels don't move it. Read backwards, a text keeps its letters but is in
    no language; what costs less than that is never rejected.
    """
    best, lowest, reverse = costs.argmin(axis=1), costs.min(axis=1), backwards.min(axis=1)

    def limit(rows: np.ndarray) -> float:
        middle, high = np.median(lowest[rows]), np.quantile(lowest[rows], 0.9, method="lower")
        return max(float(middle + 4 * max(high - middle, 0)), float(np.median(reverse[rows])))

    own = [np.flatnonzero((best == k) & (truth == k)) for k in range(costs.shape[1])]
    return np.array([limit(rows if len(rows) else np.arange(len(costs))) for rows in own])


def _costs(models: Broadcast):
    @F.arrow_udf("struct<costs:array<double>,letters:bigint>")
    def costs(texts: pa.Array) -> pa.Array:
        out = []
        for run in _runs([t or "" for t in texts.to_pylist()]):
            values, letters = models.value.cross_entropies(run)
            out += [{"costs": v, "letters": n} for v, n in zip(values.tolist(), letters.tolist())]
        return pa.array(out, pa.struct([("costs", pa.list_(pa.float64())), ("letters", pa.int64())]))

    return costs


def _prediction(models: Broadcast):
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        m, out = models.value, []
        for run in _runs([t or "" for t in texts.to_pylist()]):
            if not m.languages:
                out += [{"lang": UNKNOWN, "score": 0.0, "rejected": True}] * len(run)
                continue
            costs, letters = m.cross_entropies(run)
            best, sure = costs.argmin(axis=1), m.confidence(costs).max(axis=1)
            for k, n, s, c in zip(best.tolist(), letters.tolist(), sure.tolist(), costs.min(axis=1).tolist()):
                out.append({"lang": m.languages[k], "score": s, "rejected": m.limits is not None and c > float(m.limits[k])} if n
                           else {"lang": UNKNOWN, "score": 0.0, "rejected": True})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    return predict


def predict_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> Column:
    """A column with ``lang``, ``score`` (0 to 1) and ``rejected`` for each text of ``docs``.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected.
    Texts that cost more than their language's limit keep their best language but are rejected.
    """
    return _prediction(docs.sparkSession.sparkContext.broadcast(models))(F.col(text))


def keep_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Drop documents that the models, learned from the labelled ones, reject; all columns stay."""
    return docs.where(~predict_language(docs, learn_languages(docs, text, lang), text).rejected)


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, by models that never saw the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(docs, models).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.rejected").alias("rejected"))
