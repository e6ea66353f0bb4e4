"""Predecessors and running sums against a plain window."""

import pytest
from pyspark.sql import Window, functions as F

from skyledger.operators.sequence import running_sum, with_previous


@pytest.fixture(scope="module", params=[True, False])
def rows(spark, request):
    """200,000 rows of which one key has half, a null key and null values, with shuffle reuse on and off."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    i = F.col("id")
    yield spark.range(200_000).select(
        F.when(i % 2 == 0, "HOT").when(i % 101 == 1, None).otherwise(F.concat(F.lit("K"), i % 50)).alias("tag"),
        F.pmod(F.xxhash64(i), F.lit(100_000)).alias("t"), i.alias("n"), F.when(i % 7 > 0, i % 13).alias("v"), F.lit("wide").alias("other"))
    spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("chunk", [None, "t div 9000"])
def test_equal_to_a_plain_window(rows, chunk):
    chunk = None if chunk is None else F.expr(chunk)
    window = Window.partitionBy("tag").orderBy("t", "n")
    found = with_previous(running_sum(rows, "tag", ["t", "n"], "v", "total", chunk), "tag", ["t", "n"], ["v", "n"], chunk)
    wanted = rows.select("*", F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
                         F.lag("v").over(window).alias("prev_v"), F.lag("n").over(window).alias("prev_n"))
    assert found.columns == wanted.columns and found.count() == 200_000
    assert found.exceptAll(wanted).isEmpty()
