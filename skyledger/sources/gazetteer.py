"""The gazetteer of named places that the country lookup searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from skyledger.sources.tables import table_path

# Column layout of the public tab-separated gazetteer dump (19 columns, no
# header, no quoting), in file order.
DUMP_SCHEMA = T.StructType([
    T.StructField("geonameid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("asciiname", T.StringType()),
    T.StructField("alternatenames", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("feature_class", T.StringType()),
    T.StructField("feature_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("cc2", T.StringType()),
    T.StructField("admin1_code", T.StringType()),
    T.StructField("admin2_code", T.StringType()),
    T.StructField("admin3_code", T.StringType()),
    T.StructField("admin4_code", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("elevation", T.IntegerType()),
    T.StructField("dem", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("modification_date", T.DateType()),
])


def read_places_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the 19-column tab-separated dump without header or quoting.

    Empty fields stay empty strings for text columns (an empty country code is
    a code of its own), and ``NA`` stays the Namibia code rather than a null.
    """
    raw = (spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in DUMP_SCHEMA]))
           .option("sep", "\t").option("header", "false").option("quote", "")
           .option("escape", "").option("nullValue", "\u0000").option("emptyValue", "")
           .option("mode", "PERMISSIVE").csv(path))
    cols = []
    for f in DUMP_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name) if f.name == "country_code" else c.alias(f.name))
        else:
            cols.append(F.expr(f"try_cast(nullif(`{f.name}`, '') as {f.dataType.simpleString()})").alias(f.name))
    return raw.select(*cols)


def read_places(spark: SparkSession, data_dir_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the gazetteer as the full 19-column table.

    ``fmt="parquet"`` reads ``places.parquet`` inside a data folder (or a
    Parquet path); ``fmt="tsv"`` reads the tab-separated dump.
    """
    if fmt == "tsv":
        return read_places_dump(spark, data_dir_or_path)
    path = data_dir_or_path
    if not path.rstrip("/").endswith(".parquet"):
        path = table_path(path, "places")
    return spark.read.parquet(path)


def populated_places(places: DataFrame) -> DataFrame:
    """Populated places (feature class exactly ``P``) in the lookup's schema.

    Columns: place_id bigint, lat double, lon double, country string.  Places
    sharing coordinates are all kept; the lookup breaks ties by place_id.
    """
    return (places.where(F.col("feature_class") == "P")
            .select(F.col("geonameid").cast("bigint").alias("place_id"),
                    F.col("latitude").cast("double").alias("lat"),
                    F.col("longitude").cast("double").alias("lon"),
                    F.col("country_code").alias("country")))
