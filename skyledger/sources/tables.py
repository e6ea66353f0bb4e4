"""Typed scans of the stored tables.

Each table is one Parquet dataset (a file or a folder) named after the table
inside a data folder.  Reads declare no extra work, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the stored position history, as the report store writes them.
POSITION_COLUMNS = ["position_id", "tag", "to", "from", "timestamp", "lat", "lon", "alt"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored position history: one row per report (position_id .. alt)."""
    return read_table(spark, data_dir, "positions").select(*POSITION_COLUMNS)


def read_history(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                 options: dict | None = None, schema=None) -> DataFrame:
    """Generic typed scan of a position history held in any Spark source.

    ``fmt`` and ``options`` go straight to ``spark.read`` (for example a
    document-store connector with its connection options, or ``parquet`` on
    files).  The result is cut to the stored position columns.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*POSITION_COLUMNS)


def read_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter code to display name; unique by ``country``."""
    return read_table(spark, data_dir, "country_names").select("country", "name")


def read_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed log of the keyed country-count sink (batch_id, _id, Country, Count)."""
    return read_table(spark, data_dir, "count_updates").select("batch_id", "_id", "Country", "Count")
