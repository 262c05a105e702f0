"""Tables of a run are published together or not at all."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from faultline.sources.releases import publish, published_rows, read_published


def test_readers_see_whole_runs(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="release-"), "tables")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "a")
    assert publish(spark, root, {"a": spark.range(3), "b": spark.range(0)}) == {"a": 3, "b": 0}
    broken = spark.range(5).select(F.raise_error(F.lit("stopped half-way")).alias("id"))
    with pytest.raises(Exception, match="stopped half-way"):
        publish(spark, root, {"a": spark.range(9), "b": broken})
    assert read_published(spark, root, "a").count() == 3 and published_rows(spark, root) == {"a": 3, "b": 0}
    publish(spark, root, {"a": spark.range(4)})
    assert read_published(spark, root, "a").count() == 4
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "b")
