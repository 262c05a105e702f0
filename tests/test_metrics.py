"""Ranking metrics, survival curves and splits against brute-force versions on small rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from faultline.operators import evaluation as EV


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def brute_ap(rows):
    p_total = sum(y for _, y in rows)
    if p_total == 0:
        return None
    ap, prev = 0.0, 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        sel = [y for t, y in rows if t >= s]
        recall = sum(sel) / p_total
        ap += (recall - prev) * (sum(sel) / len(sel))
        prev = recall
    return ap


def brute_c(rows):
    pairs = conc = 0.0
    for (si, di, ei), (sj, dj, ej) in itertools.permutations(rows, 2):
        if ei == 1 and (di < dj or (di == dj and ej == 0)):
            pairs += 1
            conc += 1.0 if si > sj else 0.5 if si == sj else 0.0
    return pairs, (conc / pairs if pairs else None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_ap_concordance_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.choice([0.1, 0.2, 0.2, 0.5, -0.0, 0.0, 0.9])), rnd.randint(1, 40), rnd.randint(0, 1))
            for _ in range(120)]
    df = spark.createDataFrame(rows, "score double, duration bigint, event int").repartition(5)
    auc = EV.roc_auc(df, "score", "event").first()["auc"]
    assert auc == pytest.approx(brute_auc([(s, e) for s, _, e in rows]))
    ap = EV.average_precision(df, "score", "event").first()["ap"]
    assert ap == pytest.approx(brute_ap([(s, e) for s, _, e in rows]))
    c = EV.concordance(df, "score", "duration", "event").first()
    pairs, c_index = brute_c(rows)
    assert c["pairs"] == pairs
    assert c["c_index"] == pytest.approx(c_index)


def test_grouped_auc_single_label_is_null(spark):
    df = spark.createDataFrame([("a", 0.1, 1), ("a", 0.2, 1), ("b", 0.3, 0), ("b", 0.1, 1)],
                               "g string, score double, event int")
    got = {r["g"]: r["auc"] for r in EV.roc_auc(df, "score", "event", ["g"]).collect()}
    assert got["a"] is None and got["b"] == 0.0


def test_kaplan_meier_matches_product_limit(spark):
    rows = [("T", d, e) for d, e in [(1, 1), (2, 0), (2, 1), (3, 1), (5, 0), (5, 1), (8, 1)]] + \
           [("U", 1, 1)] * 4  # fewer than 5 rows: no curve
    df = spark.createDataFrame(rows, "asset_type string, duration_days bigint, event int")
    got = {r["duration_days"]: r for r in EV.kaplan_meier(df).collect()}
    assert set(got) == {1, 2, 3, 5, 8}
    s, expected = 1.0, {}
    for t in sorted(got):
        at_risk = sum(1 for _, d, _ in rows[:7] if d >= t)
        deaths = sum(1 for _, d, e in rows[:7] if d == t and e == 1)
        s *= 1 - deaths / at_risk
        expected[t] = s
        assert got[t]["at_risk"] == at_risk and got[t]["deaths"] == deaths
    for t, v in expected.items():
        assert got[t]["survival"] == pytest.approx(v)


def test_horizon_labels_boundaries(spark):
    df = spark.createDataFrame([("a", 360, 1), ("b", 360, 0), ("c", 361, 0), ("d", 361, 1)],
                               "asset_id string, duration_days bigint, event int")
    got = {(r["asset_id"], r["horizon_months"]): r["label"] for r in EV.horizon_labels(df, [12]).collect()}
    assert got == {("a", 12): 1, ("c", 12): 0, ("d", 12): 0}


def test_stratified_split_sizes_and_stability(spark):
    rows = [(f"id{i}", 12, i % 3 == 0) for i in range(301)]
    df = spark.createDataFrame([(a, h, int(y)) for a, h, y in rows], "asset_id string, horizon_months int, label int")
    one = EV.stratified_split(df)
    two = EV.stratified_split(df.repartition(7))
    a = {r["asset_id"]: r["part"] for r in one.collect()}
    b = {r["asset_id"]: r["part"] for r in two.collect()}
    assert a == b
    for label in (0, 1):
        n = sum(1 for _, _, y in rows if int(y) == label)
        t = sum(1 for k, _, y in rows if int(y) == label and a[k] == "test")
        assert abs(t - 0.3 * n) < 1
    assert one.where(F.col("part").isNull()).count() == 0
