"""Each row next to the one before it, and running sums, when one key is huge.

A plain ``Window.partitionBy(tag)`` sends every report of a call sign to one
task, and placeholder call signs hold a large share of all rows.  Here a key is
cut into chunks by a column expression that never falls along the order, such
as the hour of a timestamp.  A window works inside each chunk, and one summary
row per chunk carries the state of the chunks before it.  Both read the same
shuffled rows, so whatever made the rows runs once.  Chunks depend on the values
alone, so the result is the same however Spark partitions or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _in_chunks(df: DataFrame, key: str, chunk: Column | None) -> DataFrame:
    """Rows with their ``_chunk``, shuffled by key and chunk if there is more than one."""
    if chunk is None:
        return df.withColumn("_chunk", F.lit(0))
    return df.withColumn("_chunk", chunk).repartition(key, "_chunk")


def _with_summary(rows: DataFrame, key: str, summary: DataFrame) -> DataFrame:
    """Join the summary (_key, _chunk2, ...) of each row's chunk."""
    return rows.join(summary, rows[key].eqNullSafe(summary["_key"]) & rows["_chunk"].eqNullSafe(summary["_chunk2"]), "left")


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str], chunk: Column | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the same ``key``.

    ``order`` must make rows of one key totally ordered (end it with a unique
    id).  A key's first row gets nulls; null keys form one key.  ``chunk`` must
    never fall along ``order``; without it a key is one chunk.
    """
    rows = _in_chunks(df, key, chunk)
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    found = rows.withColumn("_prev", F.lag(F.struct(*carry)).over(inside))
    previous = F.col("_prev")
    if chunk is not None:
        last = rows.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_chunk2")).agg(
            F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
        before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy("_key").orderBy("_chunk2"))).drop("_last")
        found, previous = _with_summary(found, key, before), F.coalesce("_prev", "_before")
    return found.select(*(F.col(f"`{c}`") for c in df.columns), *(previous[c].alias(prefix + c) for c in carry))


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str, chunk: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up to and with this one in ``order``."""
    rows = _in_chunks(df, key, chunk)
    so_far = lambda of, last: of.rowsBetween(Window.unboundedPreceding, last)
    found = rows.withColumn("_inside", F.sum(value).over(so_far(Window.partitionBy(key, "_chunk").orderBy(*order), 0)))
    total = F.col("_inside")
    if chunk is not None:
        sums = rows.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_chunk2")).agg(F.sum(value).alias("_sum"))
        earlier = F.sum("_sum").over(so_far(Window.partitionBy("_key").orderBy("_chunk2"), -1))
        found = _with_summary(found, key, sums.withColumn("_earlier", earlier).drop("_sum"))
        total = F.when(F.col("_inside").isNull(), F.col("_earlier")).otherwise(F.col("_inside") + F.coalesce("_earlier", F.lit(0)))
    return found.select(*(F.col(f"`{c}`") for c in df.columns), total.alias(out))
