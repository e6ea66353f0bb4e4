"""The JSON wire format of a position report on the topic.

A message value is one UTF-8 JSON object with the keys below.  Keys are
case-sensitive; other keys are ignored.  The schema is fixed and declared
here, never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Wire keys of a report, in the order the publisher writes them.
WIRE_FIELDS = ["Tag", "To", "From", "Timestamp", "Lat", "Lon", "Alt"]

TEXT_FIELDS = ("Tag", "To", "From", "Timestamp")

# ISO-8601 UTC with milliseconds, the form reports are published in.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def value_text(value: str | Column = "value") -> Column:
    """The message bytes as text; null for null and for bytes that aren't UTF-8."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(c.cast("string"))


# Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_objects(text: Column, kind: str) -> Column:
    """The JSON objects that a text lists, as type ``kind``: one for a text that is an object, null if anything is broken.

    Of a repeated key the last value counts.  The parser stops after the first
    value, so the text is put in brackets: whatever follows an object is then an
    error or another element.  Only a closing bracket after a brace could end the
    list early, and such texts are tried in other brackets first.
    """
    keyed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {kind}", _STRICT)["v"]
    whole = F.when(~text.rlike(r"\}\s*\]") | keyed.isNotNull(), text)
    return F.from_json(F.concat(F.lit("["), whole, F.lit("]")), f"array<{kind}>", _STRICT)


def with_parsed(messages: DataFrame, text: Column, to: str) -> DataFrame:
    """Add the wire fields of each message as a struct ``to``; null where the text isn't one whole object.

    Spark copies plain column expressions into every filter and column that
    uses them.  It doesn't look through ``explode``, so the parser runs once.
    """
    objects = parse_objects(text, f"struct<{', '.join(f'{f} variant' for f in WIRE_FIELDS)}>")
    return (messages.select("*", F.explode(F.array(objects)).alias(to))
            .withColumn(to, F.when(F.size(to) == 1, F.get(to, F.lit(0)))))


def wire_field(parsed: Column, name: str) -> Column:
    """A field of its fixed type: null for another JSON type, NaN for a quoted ``"NaN"`` number."""
    return typed_value(parsed[name], name)


def typed_value(value: Column, name: str) -> Column:
    """A JSON value as the type of the wire field ``name``."""
    kind, said = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    if name in TEXT_FIELDS:
        return F.when(kind == "STRING", said).alias(name)
    number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return (F.when(number, F.try_variant_get(value, "$", "double"))
            .when((kind == "STRING") & (said == "NaN"), F.lit(float("nan"))).alias(name))


def parse_time(text: Column) -> Column:
    """ISO-8601 date and time to a timestamp (no zone means UTC); anything else gives null."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))


def _output_name(column: str) -> str:
    return "broker_ts" if column == "timestamp" else column


def decode_reports(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode the ``value`` of topic records into the wire fields.

    Output columns: ``keep`` (broker columns to retain, e.g. partition and
    offset), then Tag, To, From, Timestamp (text), Lat, Lon, Alt.  The broker
    ``timestamp`` column, if kept, is renamed ``broker_ts`` because Spark does
    not tell it apart from the wire key ``Timestamp``.
    """
    keep = keep or []
    kept = [F.col(c).alias(_output_name(c)) for c in keep]
    parsed = with_parsed(messages, value_text("value"), "_report")
    typed = F.struct(*(wire_field(F.col("_report"), f) for f in WIRE_FIELDS))
    return parsed.select(*kept, F.explode(F.array(typed)).alias("_typed")).select(*map(_output_name, keep), "_typed.*")


def to_reports(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wire fields to the library's report columns.

    tag, destination, origin, ts_text, ts (parsed), lat, lon, alt.
    """
    keep = keep or []
    return wire.select(*keep,
                       F.col("Tag").alias("tag"), F.col("To").alias("destination"),
                       F.col("From").alias("origin"), F.col("Timestamp").alias("ts_text"),
                       parse_time(F.col("Timestamp")).alias("ts"),
                       F.col("Lat").alias("lat"), F.col("Lon").alias("lon"), F.col("Alt").alias("alt"))


def encode_report(tag="tag", to="to", frm="from", ts="timestamp", lat="lat", lon="lon", alt="alt") -> Column:
    """One report as wire JSON text.

    Nulls are written as null, NaN as the string "NaN", and the time as
    ISO-8601 UTC with milliseconds.  The session time zone must be UTC.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    body = F.struct(c(tag).alias("Tag"), c(to).alias("To"), c(frm).alias("From"),
                    F.date_format(c(ts), WIRE_TIME_FORMAT).alias("Timestamp"),
                    c(lat).alias("Lat"), c(lon).alias("Lon"), c(alt).alias("Alt"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def to_wire_fields(positions: DataFrame) -> DataFrame:
    """Stored history columns renamed to the capitalised wire names (no id)."""
    return positions.select(F.col("tag").alias("Tag"), F.col("to").alias("To"),
                            F.col("from").alias("From"), F.col("timestamp").alias("Timestamp"),
                            F.col("lat").alias("Lat"), F.col("lon").alias("Lon"),
                            F.col("alt").alias("Alt"))


def json_kind(text: Column) -> Column:
    """Classify message text: 'object', 'array', 'scalar' or 'invalid' (null in, null out)."""
    any_value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant", _STRICT)["v"]
    kind = F.schema_of_variant(any_value)
    return (F.when(text.isNull(), F.lit(None).cast("string")).when(F.size(parse_objects(text, "struct<Tag variant>")) == 1, "object")
            .when(kind.isNull(), "invalid").when(kind.startswith("ARRAY"), "array").otherwise("scalar"))
