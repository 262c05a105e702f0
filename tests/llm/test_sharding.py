import zlib
from collections import Counter

from faultline.llm.sharding import assign_shards, shard_report

SCHEMA = "doc_id long, text string, source string, lang string"


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = [(i, "é" * (i * 37 % 900), "hot" if i % 3 else f"s{i % 11}", None if i % 5 else "en") for i in range(6000)] + [(None, None, None, None)] * 2
    got = shard_report(spark.createDataFrame(docs, SCHEMA), 7).collect()
    assert len(got) == len(docs)
    weight, slots = Counter(), {}
    texts = {d: t or "" for d, t, *_ in docs}
    for r in got:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        weight[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(weight) == list(range(7))
    assert max(weight.values()) - min(weight.values()) < 0.01 * sum(weight.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "x", "en"), (1, "a", "x", "en")], SCHEMA).withColumnRenamed("lang", "keys")
    how = {"metadata": ("source", "keys")}
    assert len({r["shard"] for r in assign_shards(docs, 40, **how).collect()}) == 1
    assert assign_shards(docs, target_bytes=10**6, **how).columns == [*docs.columns, "shard"]
    assert assign_shards(docs.limit(0), 40, **how).count() == 0
    assert shard_report(spark.createDataFrame([], SCHEMA)).count() == 0
