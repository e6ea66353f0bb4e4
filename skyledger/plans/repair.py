"""Reports that can be recovered from quarantined topic records.

Some producers wrap the report in a list, write its keys in another letter case,
quote numbers, or count longitude beyond a full turn.  What was meant is clear in
these cases, so the records need not be lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.functions.geo import valid_coordinates
from skyledger.functions.wire import TEXT_FIELDS, WIRE_FIELDS, parse_objects, typed_value
from skyledger.plans.common import stored
from skyledger.plans.messages import message_quarantine

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _only_element(text: Column) -> Column:
    """What stands between the brackets of a list; any other text stays as it is."""
    return F.regexp_replace(text, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", "$1")


def _in_any_case(entries: Column, name: str) -> Column:
    """The value under ``name``, else under the same name in another letter case."""
    exact = F.filter(entries, lambda e: e["key"] == name)
    alike = F.filter(entries, lambda e: F.lower(e["key"]) == name.lower())
    return F.coalesce(F.try_element_at(exact, F.lit(-1)), F.try_element_at(alike, F.lit(-1)))["value"]


def _number(value: Column, name: str) -> Column:
    """A number, also one that is written as text."""
    said = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(said.rlike(_JSON_NUMBER), said.try_cast("double")).otherwise(typed_value(value, name))


def _within_a_turn(lon: Column) -> Column:
    """A longitude that is out of range by one turn, brought back."""
    return F.when((lon > 180) & (lon <= 540), lon - 360).when((lon < -180) & (lon >= -540), lon + 360).otherwise(lon)


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Add ``report`` to quarantined records (with value_text): the repaired report, or null if it can't be repaired."""
    # Spark doesn't copy what explode gives into later expressions, so each step runs once.
    once = lambda rows, column, to: rows.select("*", F.explode(F.array(column)).alias(to))
    entries = F.map_entries(F.get("_objects", F.lit(0)))
    parsed = once(quarantined, parse_objects(_only_element(F.col("value_text")), "map<string, variant>"), "_objects")
    parsed = once(parsed, F.when(F.size("_objects") == 1, entries), "_entries")
    values = {name: _in_any_case(F.col("_entries"), name) for name in WIRE_FIELDS}
    typed = {name: typed_value(v, name) if name in TEXT_FIELDS else _number(v, name) for name, v in values.items()}
    names = dict(zip(WIRE_FIELDS, ("tag", "destination", "origin", "ts_text", "lat", "lon", "alt")))
    read = once(parsed, F.struct(*(typed[name].alias(to) for name, to in names.items())), "_read")
    fixed = once(read, F.col("_read").withField("lon", _within_a_turn(F.col("_read.lon"))), "_fixed")
    return fixed.withColumn("report", F.when(valid_coordinates("_fixed.lat", "_fixed.lon"), F.col("_fixed"))).select(*quarantined.columns, "report")


def repair_quarantine(spark: SparkSession, data_dir: str, target: str | None = None, remaining: str | None = None) -> DataFrame:
    """Write the reports recovered from unusable topic records to ``target``, and the records that stay unusable to ``remaining``."""
    tried = stored(repair_records(message_quarantine(spark, data_dir)), None, "repair")
    stored(tried.where("report IS NULL").drop("report"), remaining, "unrepairable")
    return stored(tried.where("report IS NOT NULL").select("partition", "offset", "report.*"), target, "repaired")
