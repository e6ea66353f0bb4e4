"""Streaming jobs: final sink content equals the batch answer across restarts and resends."""

import uuid

from skyledger.plans.countries import history_country_counts
from skyledger.sources import read_positions
from skyledger.streaming.jobs import history_counts_incremental


def _scratch(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_history_files_split_restart_and_resend_equal_batch(spark, small_dir, tmp_path):
    pos = read_positions(spark, small_dir)
    landing = _scratch(tmp_path, "landing")
    parts = pos.randomSplit([0.4, 0.35, 0.25], seed=7)
    ckpt, target = _scratch(tmp_path, "ckpt"), _scratch(tmp_path, "target")
    expected = {r["country"]: r["flights"] for r in history_country_counts(spark, small_dir).collect()}
    for i, part in enumerate(parts + [parts[0]]):  # the last file re-delivers earlier reports
        part.write.mode("overwrite").parquet(f"{landing}/file{i}")
        got = history_counts_incremental(spark, small_dir, checkpoint=ckpt, target=target,
                                         source=f"{landing}/*")
    final = {r["_id"]: r["Count"] for r in got.collect()}
    assert final == expected
    assert all(r["_id"] == r["Country"] for r in got.collect())
