"""Repeated passages against a count of every string of the length."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from faultline.llm import repeated_passages


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(r, gone) if not g)
        yield len(r), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept


@pytest.mark.parametrize("period", repeated_passages.COVERS)
def test_cover_meets_every_distance(period):
    length = -(-10 * period // 7)
    got, cover = repeated_passages.difference_cover(length)
    places = np.flatnonzero(cover)
    assert got == period and {(a - b) % period for a in places for b in places} == set(range(period))


@pytest.mark.parametrize("length", [12, 40, 400])
def test_equals_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4000)
    rng = random.Random(length)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [word(length + k) for k in (-2, -1, 0, 1, 7, length)]
    texts = [None, "", "a", "a" * (length + 1), "a" * length, word(length), word(20 * length)]
    for _ in range(60):
        texts.append("".join(rng.choice([word(rng.randrange(length)), rng.choice(passages)]) for _ in range(6)))
    texts += texts[-5:] + [texts[-1]] * 9
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, node string").repartition(5)
    got = {r.doc_id: tuple(r.cut) for r in repeated_passages.cut_repeated_passages(docs, length=length).collect()}
    assert [(*got[i][:3], bytes(got[i][3])) for i in range(len(texts))] == list(brute_force(texts, length))


def test_report_of_empty_and_missing_texts(spark):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id int, text string")
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r)[1:] for r in repeated_passages.repeated_passage_report(docs).collect()} == {(0, 0, 0, empty)}
    assert repeated_passages.repeated_passage_report(docs.limit(0)).count() == 0


def test_passages_leave_few_rows_however_many_buckets(spark, monkeypatch):
    """A passage found in pieces, one in each of many buckets, is one range of its text."""
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2000)
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    passage = word(2000)
    docs = spark.createDataFrame([(word(50) + passage + word(50),) for _ in range(20)], "text string").repartition(20)
    places = []
    grouped = repeated_passages._repeated
    monkeypatch.setattr(repeated_passages, "_repeated", lambda *a: places.append(grouped(*a)) or places[-1])
    assert {r.cut.n_removed >= 2000 for r in repeated_passages.cut_repeated_passages(docs).collect()} == {True}
    assert len(places) == 2
    for found in places:
        assert max(len(r["_ranges"]) for r in found.collect()) <= 2
