"""Number the rows of each group when one group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def number_within(rows: DataFrame, group: str, key: str, to: str) -> DataFrame:
    """Add column ``to``: 0, 1, 2, ... within each ``group``, without gaps.

    Each group is cut into parts by a hash of ``key``.  Parts are numbered on
    their own and shifted by the sizes of the parts before them, so no task
    holds a whole group.  ``rows`` must give the same rows when read twice.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = cut.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_group", "_in", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    numbered = cut.withColumn("_number", F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)))
    return (numbered.join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(to, F.col("_shift") + F.col("_number") - 1)
            .drop("_part", "_group", "_in", "_shift", "_number"))
