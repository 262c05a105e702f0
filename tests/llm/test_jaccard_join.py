import random
import re

import numpy as np
import pytest

from faultline.llm import jaccard_join
from faultline.llm.jaccard_join import part_keys, similar_text_groups


def brute(docs, size=3, percent=90):
    """Groups by comparing all pairs."""
    sets = []
    for _, t in docs:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((d for (d, _), q in zip(docs, root) if q == r and d is not None), default=None) for r in root}
    return sorted(((d, len(s), least[r]) for (d, _), s, r in zip(docs, sets, root)), key=str)


def made_up(seed):
    """Chains of edited copies, exact copies, shared passages, short, long and empty texts."""
    rnd = random.Random(seed)
    passage = [f"p{k}" for k in range(60)]
    docs = []
    for _ in range(25):
        w = [f"w{rnd.randrange(900)}" for _ in range(rnd.choice([2, 11, 30, 120, 400]))]
        w = w + passage if rnd.random() < 0.4 else w
        for _ in range(rnd.choice([1, 5, 25])):
            docs.append((" " if rnd.random() < 0.5 else "\n").join(w))
            w = list(w)
            for _ in range(1 + len(w) // 100):
                w[rnd.randrange(len(w))] = f"W{rnd.randrange(400)}"
    docs += [docs[0]] * 20 + [None, "", "  ", "one", "ONE", "one two", " ".join(f"x{i}" for i in range(30_000))]
    rnd.shuffle(docs)
    return list(enumerate(docs)) + [(None, docs[5]), (None, docs[5]), (3, docs[3]), (3, "the same id again")]


@pytest.mark.parametrize("block_bytes", [16 << 20, 6000])
def test_groups_equal_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
    docs = made_up(3)
    got = similar_text_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs)


def test_similar_sets_share_a_key():
    rnd = np.random.default_rng(5)
    for n in [*range(1, 60), 333, 2000]:
        a = np.unique(rnd.integers(0, 2**63, n, dtype=np.uint64))
        for lost in range(n // 10 + 1):
            gained = max(0, (10 * (n - lost) - 9 * n) // 9)
            b = np.unique(np.r_[rnd.permutation(a)[lost:], rnd.integers(0, 2**63, gained, dtype=np.uint64)])
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common):
                assert np.intersect1d(part_keys(a, 90), part_keys(b, 90)).size


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", 1), (2, "A b c d", 2), (4, None, 3)], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_text_groups(docs).collect())) == [(1, 2, 1), (2, 2, 1), (4, 0, 4)]
    assert similar_text_groups(docs.limit(0)).count() == 0
