import random
import re
from itertools import permutations

import pytest

from faultline.llm import filter_audit


def fails(text, smaller):
    w = re.findall(r"[^ \t-\r]+", text)
    return {f for f, bad in zip("ABCDE", [
        len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        bool(re.search(r"[#$%&*|]", text)), text in smaller]) if bad}


def brute(docs, labels):
    """Apply the filters one after another, in every order."""
    texts = [(i, t or "") for i, t, _ in docs]
    known = {p: [] for _, _, p in docs}
    for i, t, p in docs:
        smaller = {u for j, u in texts if i is not None and j is not None and j < i}
        known[p].append((fails(t or "", smaller), labels.get(i, (0, 0))))
    rows = []
    for p, own in known.items():
        shapley = dict.fromkeys("ABCDE", 0)
        made = []
        for order in permutations("ABCDE"):
            left = list(own)
            for step, f in enumerate(order, 1):
                out = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                shapley[f] += len(out)
                made.append(((p or "", "".join(order), step, len(left), len(out), sum(f in x[0] for x in own) - len(out),
                              sum(x[0] == {f} for x in own), sum(x[1][0] == 1 for x in out), sum(x[1][1] == 1 for x in out)), f))
        rows += [(*row, shapley[f]) for row, f in made]
    return sorted(rows)


def made_up(seed):
    """Texts that fail any mix of the filters, copies and rows without text, id or part."""
    rnd = random.Random(seed)
    docs = []
    for i in range(150):
        w = [f"w{rnd.randrange(rnd.choice([40, 5000]))}" for _ in range(rnd.choice([5, 99, 100, 130]))]
        text = rnd.choice([" ", "\n ", "\t"]).join(w)
        text = rnd.choice([str, str.upper, lambda t: t + " #", lambda t: " " + t + "\v"])(text)
        docs.append((i, text if rnd.random() < 0.7 or not docs else rnd.choice(docs)[1], rnd.choice(["en", "de", None])))
    return docs + [(200, None, "en"), (201, "", "en"), (None, docs[3][1], "de"), (3, docs[3][1], "de"), (202, "ÇĞ ß 語 A", None)]


def test_report_equals_filters_applied_one_by_one(spark):
    docs, labels = made_up(1), {i: (i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 150, 2)}
    got = filter_audit.filter_audit(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                                    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == brute(docs, labels)


@pytest.mark.parametrize("cells", [1 << 15, 1 << 28])
def test_a_full_sketch_changes_no_result(spark, monkeypatch, cells):
    monkeypatch.setattr(filter_audit, "MAX_CELLS", cells)
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('text ', id % 29000) text", "'en' lang")
    marked = filter_audit.failure_masks(docs).where("mask >= 16")
    assert sorted(r["id"] for r in marked.collect()) == list(range(29_000, 30_000))


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", 7, "x"), (2, "a", "en", 8, "y")], "doc_id long, text string, lang string, mask int, part string")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_audit(docs, labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in rows] == [(1, 1, 1, 1), (0, 1, 0, 0)] + [(0, 0, 0, 0)] * 3
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0
