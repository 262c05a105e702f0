"""Language-model scores against counting by hand, and on texts kept from training."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from faultline.llm import scoring


def by_hand(texts, train, weight):
    runs = [["</s>", *re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for t in texts]
    word = Counter(w for r, t in zip(runs, train) if t for w in r[1:])
    pair = Counter(p for r, t in zip(runs, train) if t for p in pairwise(r))
    seen = sum(word.values())
    alone = lambda w: (word[w] + 1) / (seen + len(word) + 1)
    for r in runs:
        yield (len(r) - 1, sum(word[w] > 0 for w in r[1:]), seen, sum(math.log10(alone(w)) for w in r[1:]),
               sum(math.log10((pair[h, w] + weight * alone(w)) / (word[h] + weight)) for h, w in pairwise(r)))


@pytest.mark.parametrize("train", [True, False])
def test_equals_counting_by_hand(spark, monkeypatch, train):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 700)
    rng = random.Random(5)
    texts = [None, "", " \n", "A a É é", "w1 " * 3000]
    texts += [" ".join(f"W{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += texts[-9:] * 3
    learn = [train and i % 4 != 1 for i in range(len(texts))]
    rows = [(i, t, x, "other") for i, (t, x) in enumerate(zip(texts, learn))]
    docs = spark.createDataFrame(rows, "doc int, text string, train boolean, block string")
    scored = scoring.score_texts(docs, F.col("train"))
    assert scored.columns == [*docs.columns, "lm"]
    got = {r.doc: r.lm for r in scored.collect()}
    for i, want in enumerate(by_hand(texts, learn, scoring.ROOT_WEIGHT)):
        assert tuple(got[i]) == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_pairs_help_on_unseen_texts(spark, sf001):
    scores = scoring.score_report(spark.read.parquet(f"{sf001}/documents.parquet"))
    base, score = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base


def test_empty_table(spark):
    assert scoring.score_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
