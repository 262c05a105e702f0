import hashlib
import random
import re

from pyspark.sql import functions as F

from faultline.llm.decontaminate import contamination_report, find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(docs, items, window=10):
    out = []
    for doc, text in docs:
        ws, hit, found = WORD.findall(lower(text)), set(), set()
        for item, it in items:
            iw = WORD.findall(lower(it))
            size = min(window, len(iw))
            wanted = {tuple(iw[i:i + size]) for i in range(len(iw) - size + 1)} if size else set()
            for i in range(len(ws) - size + 1):
                if tuple(ws[i:i + size]) in wanted:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        names = ",".join(sorted(found))
        out.append((doc, len(ws), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def made_up(seed):
    """Texts over five words, so that windows overlap, repeat and nest."""
    rnd = random.Random(seed)
    text = lambda n: "".join(rnd.choice(["a", "B", "cé", "d1", "É"]) + rnd.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rnd.choice([0, 2, 3, 9, 10, 11, 15]))) for i in range(12)] + [(90, None), (91, ""), (3, "a b")]
    docs = [(i, text(rnd.choice([0, 1, 5, 12, 80]))) for i in range(60)]
    docs += [(100 + i, f"x {t} y {t}") for i, t in items if t] + [(7, None), (7, ""), (8, "..."), (9, "a" * 300_000 + " b")]
    return docs, items


def test_report_equals_brute_force(spark):
    for seed in (1, 2):
        docs, items = made_up(seed)
        got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
        assert sorted(map(tuple, got.collect()), key=str) == brute(docs, items)


def test_benchmark_in_blocks_gives_the_same(spark):
    docs, items = made_up(3)
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("match", F.lit(1))
    items = spark.createDataFrame(items, "item_id long, text string")
    one, many = (find_contamination(docs, items, block_words=n) for n in (2_000_000, 20))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_removal_cuts_passages_and_drops_mostly_copied_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    own = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{own} é {item}! {own}"), (2, item), (3, own), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = dict(map(tuple, remove_contamination(docs, bench).collect()))
    assert got == {1: f"{own} é ! {own}", 3: own, 4: None}
    assert remove_contamination(docs.limit(0), bench).count() == 0
    assert remove_contamination(docs, bench.limit(0)).count() == 4
