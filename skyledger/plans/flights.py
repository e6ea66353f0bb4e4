"""Individual flights: which reports of a call sign belong to one aircraft on one journey.

Aircraft share placeholder call signs, and flights use theirs again on other days.
Two reports of a call sign belong together if an aircraft could have flown from
one to the other in a short time.  A flight is all that such links connect.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import EARTH_RADIUS_KM
from skyledger.functions.geo import great_circle_km, unit_vector
from skyledger.operators.graph import chained_components
from skyledger.operators.sequence import running_sum, with_previous
from skyledger.plans.airspace import call_sign, cells_within
from skyledger.plans.common import distinct_tags, located_positions
from skyledger.plans.tracks import ORDER, hour
from skyledger.session import bound_batches, new_work_dir, share_package


def first_linked(us: np.ndarray, at: np.ndarray, micros: int, km: float, km_per_hour: float) -> np.ndarray:
    """For each report, by its time and unit vector, the smallest index that links reach.

    Goes through the reports by time.  Each is compared with the groups of the
    reports before it, and with a group only until one link is found.  The oldest come
    first, since a link to them may be the longest.  So dense traffic, which is soon
    one group, costs little more for each report than sparse traffic.
    """
    order = np.argsort(us, kind="stable")
    us, at = us[order], at[order]
    begin, least = np.searchsorted(us, us - micros).tolist(), order.tolist()
    into, groups = list(range(len(us))), []  # groups: reports that a link can still reach, by time
    for i in range(len(us)):
        met, apart = [], []
        for group in groups:
            del group[:bisect_left(group, begin[i])]
            done, size = 0, 16
            while done < len(group):
                past = group[done:done + size]
                chord = np.sqrt(((at[past] - at[i]) ** 2).sum(1))
                far = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, chord / 2))
                if (far <= km + km_per_hour * (us[i] - us[past]) / 3.6e9).any():
                    met.append(group)
                    break
                done, size = done + size, 4 * size
            else:
                if group:
                    apart.append(group)
        whole = max(met, key=len, default=[])
        for group in met:
            root = _root(into, group[0])
            into[root] = i
            least[i] = min(least[i], least[root])
            if group is not whole:
                whole += group
        if len(met) > 1:
            whole.sort()
        whole.append(i)
        groups = [*apart, whole]
    found = np.empty(len(us), np.int64)
    found[order] = [least[_root(into, i)] for i in range(len(us))]
    return found


def _root(into: list[int], i: int) -> int:
    """Where ``into`` leads from ``i``; the way there gets shorter each time."""
    while into[i] != i:
        into[i] = i = into[into[i]]
    return i


def _untangled(reports: DataFrame, minutes: float, km: float, km_per_hour: float) -> DataFrame:
    """The flight (position_id, flight) of reports whose call sign several aircraft used at once.

    Space and time are cut into cells, and a report is copied into all cells within
    reach of a link, on average five.  Each cell finds its own groups.  Groups that hold
    the same report are one; only these pairs of groups are followed further.
    """
    x, y, z = unit_vector("lat", "lon")
    micros, reach = round(minutes * 6e7), (km + km_per_hour * minutes / 60) / EARTH_RADIUS_KM * (1 + 1e-9)
    points = reports.select("call_sign", "position_id", F.unix_micros("timestamp").alias("us"), x.alias("x"), y.alias("y"), z.alias("z"))
    near, home = points, F.lit(True)
    for cell, (at, r) in {"cx": ("x", reach), "cy": ("y", reach), "cz": ("z", reach), "ct": ("us", float(micros))}.items():
        near = near.withColumn(cell, F.explode(cells_within(F.col(at), r, 4 * r)))
        home = home & (F.col(cell) == F.floor(F.col(at) / (4 * r)))

    @F.pandas_udf("array<int>")
    def first(us: pd.Series, x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        return pd.Series([first_linked(t, np.column_stack(at), micros, km, km_per_hour) if len(t) > 1 else np.zeros(1, int)
                          for t, *at in zip(us, x, y, z)])

    spark = reports.sparkSession
    bound_batches(spark)
    path = new_work_dir(spark, "flights-by-cell")
    cells = near.withColumn("home", home).groupBy("call_sign", "cx", "cy", "cz", "ct").agg(
        F.sort_array(F.collect_list(F.struct("position_id", "us", "x", "y", "z", "home"))).alias("own"))
    # Many cells go to Python at once: most hold only a few reports.
    (cells.select("own", first("own.us", "own.x", "own.y", "own.z").alias("first"))
     .select(F.explode(F.arrays_zip("own", "first")).alias("r"), "own.position_id")
     .select("r.own.position_id", "r.own.home", F.col("position_id")[F.col("r.first")].alias("label")).write.parquet(path))
    labelled = spark.read.parquet(path)
    own = F.max(F.when(F.col("home"), F.col("label")))
    same = labelled.groupBy("position_id").agg(own.alias("src"), F.collect_set("label").alias("all")).select("src", F.explode("all").alias("dst"))
    flights = chained_components(labelled.select(F.col("label").alias("id")), same)
    return labelled.where("home").join(flights, F.col("label") == F.col("id")).select("position_id", F.col("component").alias("flight"))


def with_flight(reports: DataFrame, minutes: float = 5.0, km: float = 1.0, km_per_hour: float = 1500.0) -> DataFrame:
    """Add ``flight``, the smallest position_id of the flight that a report belongs to.

    ``reports`` has call_sign, position_id (unique), timestamp, lat, lon and any other columns.
    Two reports of a call sign are linked if at most ``minutes`` lie between them
    and their distance is at most ``km`` plus what ``km_per_hour`` covers in that time.
    A null call sign is one like any other.

    A stretch of a call sign's reports without a longer pause is one flight if each
    report is linked with the next.  Only other stretches are searched for links.
    """
    spark = reports.sparkSession
    share_package(spark)
    seq = with_previous(reports, "call_sign", ORDER, ["timestamp", "lat", "lon"], hour())
    us = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = F.col("prev_timestamp").isNull() | (us > round(minutes * 6e7))
    apart = ~starts & (great_circle_km("lat", "lon", "prev_lat", "prev_lon") > km + km_per_hour * us / 3.6e9)
    marked = seq.select(*reports.columns, starts.cast("bigint").alias("_starts"), apart.alias("_apart"))
    path = new_work_dir(spark, "flights")
    running_sum(marked, "call_sign", ORDER, "_starts", "_stretch", hour()).drop("_starts").write.parquet(f"{path}/reports")
    rows = spark.read.parquet(f"{path}/reports")
    (rows.groupBy(F.col("call_sign").alias("_sign"), F.col("_stretch").alias("_of"))
     .agg(F.min("position_id").alias("flight"), F.bool_or("_apart").alias("_tangled")).write.parquet(f"{path}/stretches"))
    found = rows.join(spark.read.parquet(f"{path}/stretches"), F.col("call_sign").eqNullSafe(F.col("_sign")) & (F.col("_stretch") == F.col("_of")))
    columns = [F.col(f"`{c}`") for c in reports.columns]
    tangled = found.where("_tangled").select(*columns)
    return (found.where("NOT _tangled").select(*columns, "flight")
            .unionByName(tangled.join(_untangled(tangled, minutes, km, km_per_hour), "position_id").select(*columns, "flight")))


def individual_flights_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual flights over each country, and how many call signs they used.

    A flight needs reports at two different times; a lone report may be an error.
    """
    reports = located_positions(spark, data_dir, timed=True).select(
        call_sign().alias("call_sign"), "position_id", "timestamp", "lat", "lon", "country")
    visits = (with_flight(reports).groupBy("flight", "call_sign", "country")
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    flights = (visits.groupBy("flight", "call_sign").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                         F.collect_set(F.struct("country")).alias("over"))
               .where("first < last"))
    return (flights.select("call_sign", F.explode("over").alias("c")).groupBy(F.col("c.country").alias("country"))
            .agg(F.count("*").alias("flights"), distinct_tags("call_sign").alias("call_signs")))
