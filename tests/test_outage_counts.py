"""Outage minutes by asset type come from the scan that finds the cleaning limits."""

import pytest
from pyspark.sql import functions as F

from faultline.operators import cleaning as C
from faultline.operators import risk as R


@pytest.mark.parametrize("factor", [1, 60000])
def test_counts_are_those_of_the_clean_faults(spark, factor):
    # Made-up faults: minutes or milliseconds, one far too long, one without an id, one that ends before it starts.
    rows = [(i, f"a{i % 5}", "Trafo Ariza" if i % 2 else None, "01.01.2020", "01.02.2020 10:00", f"01.02.2020 10:{10 + i % 7}", str((10 + i % 7) * factor))
            for i in range(40)]
    rows += [(90, "a1", "Trafo", "01.01.2020", "01.02.2020 10:00", "01.03.2024 10:00", str(2147040 * factor)),
             (91, "", "Trafo", "01.01.2020", "01.02.2020 10:00", "01.02.2020 10:10", str(10 * factor)),
             (92, "a1", "Trafo", "01.01.2020", "01.02.2020 10:00", "01.02.2020 09:00", str(10 * factor))]
    raw = spark.createDataFrame([(*r, "c") for r in rows], "record_no bigint, cbs_id string, asset_type string, installed_on string, "
                                                            "started_at string, ended_at string, duration_raw string, cause_code string")
    cleaning = C.clean_fault_log(raw)
    want = cleaning.clean.groupBy("asset_type", "outage_minutes").agg(F.count(F.lit(1)).alias("n"))
    assert cleaning.clean.count() == 40
    assert sorted(map(str, cleaning.outage_counts.collect())) == sorted(map(str, want.collect()))
    assert {r["asset_type"]: r["faults"] for r in R.repair_time(cleaning.outage_counts).where("asset_type is not null").collect()} == {"Trafo": 20}
