import hashlib
import random
import re

from pyspark.sql import functions as F

from faultline.llm.infill import infill_report, rearrange, restore


def brute(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(tokens)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def made_up(seed):
    rnd = random.Random(seed)
    alphabet = ["a", "Bc", "xyz", " ", "\n", "é", "語", "🙂", "<", "<S", ">", "P", "1", "\x00", "é"]
    docs = [(i, "".join(rnd.choices(alphabet, k=rnd.choice([1, 2, 17, 300])))) for i in range(400)]
    long = "".join(rnd.choices(alphabet, k=700_000))
    return docs + [(500, None), (501, ""), (502, "a<M>b"), (None, "no id at all"), (7, docs[7][1]), (503, long), (504, "x" * 600_000)]


def test_cuts_and_output_equal_a_plain_search(spark):
    docs = made_up(1)
    got = rearrange(spark.createDataFrame(docs, "doc_id long, text string").withColumn("form", F.lit("clashes"))).select("doc_id", "infill.*").collect()
    key = str
    assert sorted((tuple(r) for r in got), key=key) == sorted((brute(*d) for d in docs), key=key)


def test_texts_are_restored(spark):
    docs = spark.createDataFrame(made_up(2), "doc_id long, text string")
    made = rearrange(docs)
    assert made.where(restore(made.infill.output, made.infill.form) != made.text).count() == 0
    assert {r["form"] for r in made.select("infill.form").distinct().collect()} == {"plain", "psm", "spm"}
    report = infill_report(docs).where("doc_id = 503").first()
    text = docs.where("doc_id = 503").first()["text"]
    assert report["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert infill_report(docs.limit(0)).count() == 0
