"""Destination prediction by held-out accuracy on stored reports."""

from pyspark.sql import functions as F

from skyledger.plans.prediction import fit_destinations, predict_destinations
from skyledger.sources import read_positions


def test_held_out_accuracy_beats_most_common_destination(spark, small_dir):
    pos = read_positions(spark, small_dir)
    labeled = pos.where(F.col("to").isNotNull() & (F.trim("to") != ""))
    held = F.abs(F.xxhash64("position_id")) % 5 == 0
    train, test = labeled.where(~held), labeled.where(held)
    pred = predict_destinations(test, fit_destinations(train)).join(
        test.select("position_id", F.upper(F.trim("to")).alias("truth")), "position_id")
    n = pred.count()
    hits = pred.where(F.col("predicted_destination") == F.col("truth")).count()
    top = train.groupBy(F.upper(F.trim("to")).alias("d")).count().orderBy(F.desc("count")).first()["d"]
    base = pred.where(F.col("truth") == top).count()
    assert n > 0 and hits / n > 0.8 and hits > base
