"""Running totals and percentiles against NumPy, on more values than any sample of cut points holds."""

import numpy as np
import pandas as pd
import pytest

from faultline.functions.stats import exact_percentile_values, exact_percentiles, running_totals
from faultline.operators.evaluation import concordance


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    table = pd.DataFrame({"g": np.where(rng.random(300_000) < 0.7, "hot", rng.integers(0, 9, 300_000).astype(str)),
                          "v": rng.permutation(300_000) / 7.0, "n": rng.integers(0, 5, 300_000), "extra": "carried along"})
    return table, spark.createDataFrame(table).repartition(6)


@pytest.mark.parametrize("parts", [16, 200])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(rows, parts, descending):
    table, frame = rows
    got = running_totals(frame, ["v"], ["n"], ["g"], num_partitions=parts, descending=descending).toPandas().sort_values("v")
    want = table.sort_values("v", ascending=not descending)
    want = want.assign(c=want.groupby("g")["n"].cumsum()).sort_values("v")
    assert (got["cum_n"].to_numpy() == want["c"].to_numpy()).all()


def test_percentiles(rows):
    table, frame = rows
    got = exact_percentiles(frame, "v", [0.5, 0.95], by=["g"]).toPandas().set_index("g")
    for q in (0.5, 0.95):
        assert np.allclose(got[f"p{q}"], table.groupby("g")["v"].quantile(q)[got.index])
    assert np.allclose(exact_percentile_values(frame, "v", [0.1, 0.5]), table["v"].quantile([0.1, 0.5]))
    assert exact_percentile_values(frame.limit(0), "v", [0.5]) == [None]


def test_concordance_of_long_durations(spark):
    frame = spark.createDataFrame([(0.9, 40_000, 1), (0.5, 80_000, 1), (0.7, 120_000, 0)], "s double, d int, e int")
    row = concordance(frame, "s", "d", "e").first().asDict()
    assert row["pairs"] == 3 and any(abs(v - 2 / 3) < 1e-9 for v in row.values() if isinstance(v, float))
