"""The landed count log: its compact form and its comparison with the history."""

from skyledger.plans.counts_log import current_counts, reconcile_counts
from skyledger.plans.countries import history_country_counts
from skyledger.sources import read_count_updates


def test_current_counts_replace_earlier_rows(spark, small_dir, tmp_path):
    current_counts(spark, small_dir, str(tmp_path / "c"))
    found = {r["_id"]: r["Count"] for r in current_counts(spark, small_dir, str(tmp_path / "c")).collect()}
    wanted = {}
    for r in sorted(read_count_updates(spark, small_dir).collect(), key=lambda r: r["batch_id"]):
        wanted[r["_id"]] = r["Count"]
    assert found == wanted and spark.read.parquet(str(tmp_path / "c")).count() == len(wanted)


def test_reconciled_counts_have_both_sides(spark, small_dir):
    landed = {r["_id"]: r["Count"] for r in current_counts(spark, small_dir).collect()}
    history = {r["country"]: r["flights"] for r in history_country_counts(spark, small_dir).collect()}
    found = {r["country"]: tuple(r)[1:] for r in reconcile_counts(spark, small_dir).collect()}
    assert found == {c: (landed.get(c, 0), history.get(c, 0), landed.get(c, 0) - history.get(c, 0)) for c in landed.keys() | history.keys()}
