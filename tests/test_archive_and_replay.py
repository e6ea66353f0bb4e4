"""Merging, sending and replaying: what lands in archives, topics and stores."""

import glob
import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from skyledger.plans import archive, geocode, history, reference_sql
from skyledger.streaming.replay import replay_to_chart_feed


class Rows(DataSourceWriter, DataSourceReader):
    """Writes the rows of each task to a file of its own; reads documents back, the last of each ``_id``."""

    def __init__(self, folder, names):
        self.folder, self.names = folder, names

    def write(self, rows):
        import time
        import uuid

        with open(f"{self.folder}/{time.time_ns()}-{uuid.uuid4().hex}.json", "w") as out:
            for r in rows:
                out.write(json.dumps([v.decode() if isinstance(v, (bytes, bytearray)) else v for v in r]) + "\n")
        return WriterCommitMessage()

    def partitions(self):
        return [InputPartition(0)]

    def read(self, partition):
        found = {}
        for name in sorted(glob.glob(f"{self.folder}/*.json")):
            found |= {json.loads(line)[0]: tuple(json.loads(line)) for line in open(name)}
        yield from found.values()


class Connector(DataSource):
    """Stands for a broker's or a document store's connector."""

    @classmethod
    def name(cls):
        return "test-connector"

    def writer(self, schema, overwrite):
        return Rows(self.options["folder"], schema.names)

    def reader(self, schema):
        return Rows(self.options["folder"], schema.names)


@pytest.fixture()
def connector(spark, tmp_path):
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Connector)
    folder = tmp_path / "outside"
    folder.mkdir()
    return {"folder": str(folder)}


def test_merging_again_adds_nothing(spark, small_dir, tmp_path):
    target = f"{tmp_path}/archive"
    first = archive.merge_topic_into_history(spark, small_dir, target)
    rows = first.groupBy("in_history", "in_topic").count().collect()
    again = archive.merge_topic_into_history(spark, small_dir, target)
    assert again.groupBy("in_history", "in_topic").count().orderBy("count").collect() == sorted(rows, key=lambda r: r["count"])
    assert glob.glob(f"{target}/merge=1/*/*.parquet") and not glob.glob(f"{target}/merge=[23]/*/*.parquet")
    history_rows = spark.read.parquet(f"{small_dir}/positions.parquet").select(*history.CONTENT).distinct().count()
    assert again.where("in_history").count() == history_rows and again.count() == again.select(*history.CONTENT).distinct().count()


def test_merge_tells_sources_apart(spark, tmp_path):
    # Made-up reports: nulls, NaN and both zeros must meet their equals.
    schema = "tag string, `to` string, `from` string, s long, lat double, lon double, alt double"
    reports = lambda *r: spark.createDataFrame([(t, None, "X", s, lat, 1.0, alt) for t, s, lat, alt in r], schema).withColumn("timestamp", F.timestamp_seconds("s"))
    target, nan = str(tmp_path), float("nan")
    assert archive.merge_reports(reports(("A", 1, 0.0, nan), ("A", 1, 0.0, nan), ("B", None, 2.0, None)), "in_history", target) == 2
    assert archive.merge_reports(reports(("A", 1, -0.0, nan), ("C", 90000, 2.0, None)), "in_topic", target) == 2
    assert archive.merge_reports(reports(("B", None, 2.0, None)), "in_topic", target) == 1
    assert archive.merge_reports(reports(("B", None, 2.0, None)), "in_topic", target) == 0
    found = {r["tag"]: (r["in_history"], r["in_topic"]) for r in archive.read_archive(spark, target).collect()}
    assert found == {"A": (True, True), "B": (True, True), "C": (False, True)}


def test_messages_keep_their_order_in_each_partition(spark, small_dir, connector):
    broker = history.Broker(connector, partitions=3, steps=4, fmt="test-connector")
    sent = history.history_to_messages(spark, small_dir, broker=broker)
    seen, files = defaultdict(list), sorted(glob.glob(f"{connector['folder']}/*.json"))
    for name in files:
        for partition, key, value in map(json.loads, open(name)):
            assert key is None
            seen[partition].append(json.loads(value)["Timestamp"])
    assert sum(map(len, seen.values())) == sent.count() and len(seen) == 3
    assert all(times == sorted(times) for times in seen.values())
    assert max(sum(1 for _ in open(name)) for name in files) < sent.count() / 4  # no task sends everything


def test_cells_of_all_levels_hold_all_places(spark, small_dir, capsys):
    found = geocode.gazetteer_density_by_cell(spark, small_dir)
    expected = duckdb.sql(f"SELECT * FROM read_parquet('{small_dir}/places.parquet')").query("places", reference_sql.GAZETTEER_DENSITY_BY_CELL_SQL)
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())
    assert len({r[1] for r in found.groupBy("level").agg(F.sum("places")).collect()}) == 1
    said = capsys.readouterr().out
    assert "level 10:" in said and "under the broadcast limit" in said
    assert not geocode.index_size_by_level(spark, 10 ** 8, 12)[-1][2]
