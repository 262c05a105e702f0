import math
from collections import Counter

from faultline.llm.mixing import choose_exponent, mix_sources, mixture_report


def test_repeats_follow_the_weights(spark):
    docs = [(i, "a b c d", "large") for i in range(4000)] + [(5000 + i, "a b c d", "small") for i in range(100)] + [(6000 + i, None, None) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixture_report(frame).collect()
    times = Counter(r["doc_id"] for r in rows)
    assert set(times) == {d for d, *_ in docs} and max(times.values()) <= 4
    tokens = Counter()
    for r in rows:
        tokens[r["source"]] += r["n_tokens"]
    exponent = choose_exponent(spark.createDataFrame([(20000,), (500,), (300,)], "tokens long"))
    assert abs(math.exp(math.log(20000 / 300) * (1 - exponent)) - 4) < 0.01
    assert tokens["large"] == 20000
    assert abs(tokens["small"] - 20000 * (500 / 20000) ** exponent) <= 5
    assert len({(r["epoch"], r["block"], r["place"]) for r in rows}) == len(rows)


def test_entropy_budget_and_odd_tables(spark):
    totals = spark.createDataFrame([(1000,), (100,)], "tokens long")
    t = choose_exponent(totals, 1e9, 0.6)
    p = 1000**t / (1000**t + 100**t)
    assert abs(-p * math.log(p) - (1 - p) * math.log(1 - p) - 0.6) < 1e-3
    docs = spark.createDataFrame([(i, "w " * 9, "x", 1) for i in range(100)], "doc_id long, text string, source string, h int")
    assert mix_sources(docs, budget=500).count() == 50
    assert mix_sources(docs.limit(0)).count() == 0
