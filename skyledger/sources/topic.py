"""The live report topic, as a stream or as records landed from the broker.

Records carry the broker columns (partition, offset, timestamp, timestampType,
topic, key, value); ``value`` holds one UTF-8 JSON report.  A broker source is
used when ``fmt="kafka"`` (options such as ``kafka.bootstrap.servers`` and
``subscribe`` come from the caller, together with ``startingOffsets``); landed
records are read from Parquet files with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from skyledger.sources.tables import table_path

# Columns of a broker record, as the broker source produces them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed topic records (one row per broker record) as a batch table."""
    return spark.read.parquet(table_path(data_dir, "messages")).select(*MESSAGE_COLUMNS)


def read_messages_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                         options: dict | None = None, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """The topic as a streaming DataFrame with the broker columns.

    For ``fmt="kafka"`` the caller passes broker options; for file formats
    ``path`` is a folder (or file) of landed records with the broker schema,
    and new files are picked up as they arrive.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*MESSAGE_COLUMNS)
