import hashlib
import random
import re

import numpy as np

from pyspark.sql import functions as F

from faultline.llm.personal_data import fit_scorer, personal_data_report, redaction_threshold


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def brute(text):
    """The four certain kinds, by their plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, name, m.end()) for k, (name, rule, ok) in enumerate(rules) for m in re.finditer(rule, text or "") if ok(m.group())]
    listed = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))
    return (*[sum(f[2] == r[0] for f in found) for r in rules], hashlib.sha256(listed.encode()).hexdigest())


def test_certain_kinds_equal_plain_patterns(spark):
    # All addresses, numbers and secrets here are made up for the test.
    rnd = random.Random(8)
    parts = ["a.b@c.de", "@", "x@y", "@z.org.", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1", "12", "é", "password: hunter2hunter2abc1", ".", "-", "7"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " ", "\n"]) for _ in range(n)) for n in [*range(1, 40)] * 4] + [None, "", "9" * 50_000]
    got = personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in got} == {i: brute(t) for i, t in enumerate(texts)}


def test_secrets_with_evidence_need_no_counterexamples(spark):
    # The token is made up for the test.
    text = 'token = "0123456789abcdef0123456789abcdef01234567"'
    got = personal_data_report(spark.createDataFrame([(1, text), (2, "Plain words.")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["spans"] for r in got} == {1: "secret:9:49", 2: ""}


def test_identifiers_in_prose_are_no_secrets(spark):
    # All passwords and commit hashes are made up for the test.
    rnd = random.Random(5)
    code = lambda: "a1" + "".join(rnd.choice("0123456789abcdef") for _ in range(38))
    docs = [f'password = "{code()}"' for _ in range(200)] + [f"Fixed in commit {code()} of the main branch." for _ in range(15)]
    got = personal_data_report(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["spans"]} == set(range(200))


def test_trees_learn_from_every_text(spark):
    # All passwords and commit hashes are made up for the test.
    code = F.concat(F.lit("a1"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 38))
    text = (F.when(F.col("id") < 6, F.concat(F.lit("password = "), code)).when(F.col("id") < 12, F.concat(F.lit("Fixed in commit "), code))
            .otherwise(F.concat(F.lit("Plain words "), "id")))
    assert fit_scorer(spark.range(400_000).select(text.alias("text"))) is not None


def test_threshold_keeps_or_drops_equal_margins_together():
    margins, labels = np.array([2.0] * 60 + [-1.0] * 4), np.array([1.0] * 60 + [0.0] * 4)
    assert redaction_threshold(margins, labels) == 2.0
    assert redaction_threshold(np.zeros(64), labels) == 0.0
    assert redaction_threshold(np.array([-1.0, 2.0]), np.array([0.0, 60.0]), np.array([4.0, 60.0])) == 2.0
    assert redaction_threshold(np.zeros(80), np.arange(80) % 2.0) == float("inf")
