import random
import re

from pyspark.sql import functions as F

from faultline.llm import near_duplicates
from faultline.llm.near_duplicates import drop_near_duplicates, near_duplicate_report


def brute(docs, size=3, percent=85):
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
    least = {r: min(d for (d, _), q in zip(docs, root) if q == r) for r in root}
    return sorted((d, len(s), least[r], d == least[r]) for (d, _), s, r in zip(docs, sets, root))


def made_up(seed):
    """Chains of edited copies, exact copies, short and empty texts."""
    rnd = random.Random(seed)
    docs = []
    for _ in range(12):
        w = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([2, 30, 120]))]
        for _ in range(rnd.choice([1, 4, 12])):
            docs.append((" " if rnd.random() < 0.5 else "\n").join(w))
            w = list(w)
            w[rnd.randrange(len(w))] = f"W{rnd.randrange(400)}"
    docs += [docs[0]] * 20 + [None, "", "  ", "one", "ONE", "one two"]
    rnd.shuffle(docs)
    return list(enumerate(docs))


def test_groups_equal_all_pairs(spark):
    docs = made_up(1)
    got = near_duplicate_report(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute(docs)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text + " more", "y"), (3, None, "z"), (4, "other", None)], "doc_id long, text string, node string")
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == [1, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_template_pages_are_not_copies(spark):
    """Pages that differ in a fifth of their words share buckets; only true copies among them are linked."""
    rnd = random.Random(3)
    template = [f"t{i}" for i in range(100)]
    pages = []
    for i in range(150):
        page = list(template)
        for k in rnd.sample(range(100), rnd.choice([1, 2, 3, 4, 6])):
            page[k] = f"own{rnd.randrange(3)}" if rnd.random() < 0.3 else f"own{i}"
        pages.append(" ".join(page))
    docs = list(enumerate(pages))
    got = near_duplicate_report(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute(docs)


def test_texts_with_some_phrases_in_common_rarely_meet(spark):
    """A fifth of all shingles in common is no reason to compare texts: of 79,800 pairs few share a bucket."""
    common = " ".join(f"c{i}" for i in range(62))
    texts = [(f"{common} " + " ".join(f"own{i}x{k}" for k in range(120)),) for i in range(400)]
    sign = near_duplicates._signatures(3, near_duplicates.BANDS, near_duplicates.BAND_ROWS)
    buckets = spark.createDataFrame(texts, "text string").select(F.posexplode(sign("text")["bands"])).groupBy("pos", "col").count()
    assert (buckets.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]) < 200
