"""Exact tree SHAP values of a fitted ``GBTClassifier`` (Lundberg et al., 2018).

The booster is saved to the shared work folder and its node table (split
feature, threshold, children, leaf value, training cover) is read back with
Spark; the arrays of all trees (bounded by trees × 2^depth nodes) are shipped
to the tasks, which compute each row's contributions on the margin scale
in ``mapInPandas``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import shared_work_dir


def booster_trees(spark: SparkSession, model) -> tuple[list, list]:
    """Per tree: arrays (left, right, feature, threshold, value, cover), and tree weights."""
    path = shared_work_dir(spark, f"models/gbt-{uuid.uuid4().hex[:10]}")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
        # The first statistic is the weight of the training rows in a node.
        F.col("nodeData.impurityStats")[0].alias("cover"))
    trees = {}
    for r in nodes.collect():
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda r: r["id"])
        n = len(rows)
        left = np.full(n, -1)
        right = np.full(n, -1)
        feat = np.full(n, -1)
        thr = np.zeros(n)
        val = np.zeros(n)
        cover = np.zeros(n)
        for r in rows:
            i = r["id"]
            left[i], right[i] = r["leftChild"], r["rightChild"]
            val[i] = r["prediction"]
            cover[i] = float(r["cover"])
            if r["leftChild"] >= 0:
                feat[i] = r["featureIndex"]
                thr[i] = r["leftCategoriesOrThreshold"][0]
        out.append((left, right, feat, thr, val, cover))
    return out, list(model.treeWeights)


def _tree_shap(x: np.ndarray, tree, phi: np.ndarray, weight: float) -> None:
    left, right, feat, thr, val, cover = tree

    def extend(m, pz, po, pi):
        m = [list(e) for e in m]
        n = len(m)
        m.append([pi, pz, po, 1.0 if n == 0 else 0.0])
        for i in range(n - 1, -1, -1):
            m[i + 1][3] += po * m[i][3] * (i + 1) / (n + 1)
            m[i][3] = pz * m[i][3] * (n - i) / (n + 1)
        return m

    def unwind(m, i):
        m = [list(e) for e in m]
        n = len(m) - 1
        nxt = m[n][3]
        z, o = m[i][1], m[i][2]
        for j in range(n - 1, -1, -1):
            if o != 0:
                t = m[j][3]
                m[j][3] = nxt * (n + 1) / ((j + 1) * o)
                nxt = t - m[j][3] * z * (n - j) / (n + 1)
            else:
                m[j][3] = m[j][3] * (n + 1) / (z * (n - j))
        for j in range(i, n):
            m[j][0], m[j][1], m[j][2] = m[j + 1][0], m[j + 1][1], m[j + 1][2]
        return m[:n]

    def unwound_sum(m, i):
        n = len(m) - 1
        z, o = m[i][1], m[i][2]
        total, nxt = 0.0, m[n][3]
        for j in range(n - 1, -1, -1):
            if o != 0:
                t = nxt * (n + 1) / ((j + 1) * o)
                total += t
                nxt = m[j][3] - t * z * (n - j) / (n + 1)
            else:
                total += m[j][3] / (z * (n - j) / (n + 1))
        return total

    def recurse(j, m, pz, po, pi):
        m = extend(m, pz, po, pi)
        if left[j] < 0:
            for i in range(1, len(m)):
                w = unwound_sum(m, i)
                phi[m[i][0]] += weight * w * (m[i][2] - m[i][1]) * val[j]
            return
        f = feat[j]
        hot, cold = (left[j], right[j]) if x[f] <= thr[j] else (right[j], left[j])
        iz, io = 1.0, 1.0
        k = next((i for i in range(1, len(m)) if m[i][0] == f), None)
        if k is not None:
            iz, io = m[k][1], m[k][2]
            m = unwind(m, k)
        recurse(hot, m, iz * cover[hot] / cover[j], io, f)
        recurse(cold, m, iz * cover[cold] / cover[j], 0.0, f)

    recurse(0, [], 1.0, 1.0, -1)


def expected_margin(trees, weights) -> float:
    total = 0.0
    for (left, right, feat, thr, val, cover), w in zip(trees, weights):
        leaves = left < 0
        total += w * float((val[leaves] * cover[leaves]).sum() / cover[0])
    return total


def margin(x: np.ndarray, trees, weights) -> float:
    total = 0.0
    for (left, right, feat, thr, val, cover), w in zip(trees, weights):
        j = 0
        while left[j] >= 0:
            j = left[j] if x[feat[j]] <= thr[j] else right[j]
        total += w * val[j]
    return total


def shap_values(df: DataFrame, features: Sequence[str], trees, weights, key: str = "asset_id") -> DataFrame:
    """Long table (key, feature, shap) plus per-row margin and expected margin, computed in tasks."""
    features = list(features)
    sc = df.sparkSession.sparkContext
    shipped = sc.broadcast((trees, weights))
    base = expected_margin(trees, weights)

    def run(batches):
        tr, ws = shipped.value
        for pdf in batches:
            keys, names, vals, margins = [], [], [], []
            for _, r in pdf.iterrows():
                x = r[features].to_numpy(dtype=float)
                phi = np.zeros(len(features))
                for t, w in zip(tr, ws):
                    _tree_shap(x, t, phi, w)
                m = margin(x, tr, ws)
                for i, f in enumerate(features):
                    keys.append(r[key])
                    names.append(f)
                    vals.append(float(phi[i]))
                    margins.append(m)
            yield pd.DataFrame({key: keys, "feature": names, "shap": vals, "margin": margins})

    out = df.select(key, *features).mapInPandas(run, f"{key} string, feature string, shap double, margin double")
    return out.withColumn("expected_margin", F.lit(base))
