"""Repair of quarantined records and lateness of the live topic, against plain Python."""

import datetime as dt
import json
import math
import re
from collections import Counter

from skyledger.plans.repair import repair_quarantine, repair_records
from skyledger.sources import read_messages
from skyledger.streaming.jobs import stream_late_reports

NAMES = {"Tag": "tag", "To": "destination", "From": "origin", "Timestamp": "ts_text", "Lat": "lat", "Lon": "lon", "Alt": "alt"}


def repaired(text):
    """The repaired report as a tuple, or None."""
    try:
        value = json.loads(text, parse_constant=lambda c: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return None
    value = value[0] if isinstance(value, list) and len(value) == 1 else value
    if not isinstance(value, dict):
        return None
    found = []
    for name in NAMES:
        v = value[name] if name in value else next((v for k, v in value.items() if k.lower() == name.lower()), None)
        if name in ("Lat", "Lon", "Alt"):
            if isinstance(v, str):
                v = float(v) if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", v, re.ASCII) or v == "NaN" else None
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        found.append(v if name in ("Lat", "Lon", "Alt") or isinstance(v, str) else None)
    lat, lon = found[4:6]
    if lon is not None and 180 < abs(lon) <= 540:
        found[5] = lon = lon - math.copysign(360, lon)
    return tuple(found) if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 else None


def test_faults_alone_and_together(spark):
    # Deliberately broken records, made up for the test.
    texts = ['[{"Tag":"A","Lat":1,"Lon":2}]', ' [ {"tag":"A","LAT":"1.5","lon":"-2e1","Alt":"x"} ]\n', '{"lat":5,"Lat":null,"Lon":1}',
             '{"Lat":"1","Lon":361.5,"ALT":"NaN"}', '{"Lat":1,"Lon":-540,"Tag":7}', '{"Lat":1,"Lon":541}', '{"Lat":"01","Lon":1}', '{"Lat":"NaN","Lon":1}',
             '[{"Lat":1,"Lon":2},{"Lat":1,"Lon":2}]', '[{"Lat":1,"Lon":2}],[{"Lat":1,"Lon":2}]', '[[{"Lat":1,"Lon":2}]]', '[{"Lat":1,"Lon":2}] x', '[]', "[null]",
             "[1]", "{}", "", None, '{"lat":"1","lon":"2"', '{"lat":true,"lon":2}', '{"lat":{"a":[1]},"lon":2,"x":[{"lat":1}]}', '{"lat":"1","lon":"2","x":[{"lat":1}]}',
             '{"lat":" 1","lon":2}', '{"lat":91,"lon":2}', '{"Tag":"]","lat":"1","lon":2}', '{"Tag":"a}]","lat":"1","lon":2}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value_text string")
    found = {r["n"]: r["report"] and tuple(r["report"]) for r in repair_records(rows).collect()}
    for n, text in enumerate(texts):
        assert str(found[n]).lower() == str(repaired(text)).lower(), text


def _text(value):
    try:
        return bytes(value).decode() if value is not None else None
    except UnicodeDecodeError:
        return None


def test_repaired_records_of_the_topic(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    expected, kept = [], 0
    for r in read_messages(spark, folder).collect():
        text = _text(r["value"])
        try:
            value = json.loads(text, parse_constant=lambda c: 1 / 0)
            ok = all(isinstance(value[k], (int, float)) and abs(value[k]) <= most for k, most in (("Lat", 90), ("Lon", 180)))
        except (TypeError, ValueError, KeyError, ZeroDivisionError):
            ok = False
        if not ok:
            report = repaired(text)
            kept += report is None
            expected += [(r["partition"], r["offset"], *report)] if report else []
    found = repair_quarantine(spark, folder, f"{tmp_path}/repaired", f"{tmp_path}/rest")
    assert found.columns == ["partition", "offset", *NAMES.values()]
    assert len(expected) > 20 and sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert spark.read.parquet(f"{tmp_path}/rest").count() == kept


def test_late_records_per_hour(spark, small_dir, tmp_path):
    late = Counter()
    for r in read_messages(spark, small_dir).selectExpr("value", "unix_micros(timestamp) AS us").collect():
        try:
            said = dt.datetime.fromisoformat(json.loads(_text(r["value"]))["Timestamp"])
        except (TypeError, ValueError, KeyError):
            continue
        said = said if said.tzinfo else said.replace(tzinfo=dt.timezone.utc)
        if r["us"] - round(said.timestamp() * 1e6) > 600_000_000:
            late[r["us"] // 3_600_000_000] += 1
    for _ in range(2):  # the second run finds nothing new
        found = stream_late_reports(spark, small_dir, f"{tmp_path}/ckpt", f"{tmp_path}/out")
        assert {r[0]: r[1] for r in found.selectExpr("unix_micros(window_start) DIV 3600000000", "late_records").collect()} == late
    assert late
