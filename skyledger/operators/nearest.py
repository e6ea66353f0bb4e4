"""Exact nearest-place join, expressed as an equi-join on a cube grid.

Reverse geocoding asks, for every report, for the single nearest populated
place with no distance limit.  A cross join of reports with places is out of
the question at scale, and searching only neighbouring grid cells is not
exact.  This module does all the searching on the static (gazetteer) side:

1.  Points become unit vectors.  Euclidean (chord) distance between unit
    vectors ranks places exactly as great-circle distance does, and 3-D cubes
    have no poles and no antimeridian.
2.  Space is cut into cubes of edge ``h = 2**-level``.  Every cube that meets
    the sphere is a *cell*.  With ``o`` its centre and ``r = h*sqrt(3)/2``,
    every point of the cell lies within ``r`` of ``o``.  If ``d0`` is the
    distance from ``o`` to its nearest place, the nearest place of any point
    of the cell lies within ``d0 + 2r`` of ``o`` (triangle inequality).  Those
    places are the cell's *candidates*.
3.  Cells are refined from coarse to fine.  What holds for every point of a
    cell holds for the points of the eight cubes inside it, so a child tests
    only the candidates of its parent.  The number of tests grows in line with
    the gazetteer.
4.  Reports join the cell table on their cube key (broadcast when the table's
    measured size allows, a shuffle join with adaptive skew splitting
    otherwise), then pick ``array_min`` of (distance, place_id, country) over
    the candidates: nearest first, ties to the lower place id.

The stream side stays stateless, so the same lookup serves batch jobs,
streaming jobs and the SQL function.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger import WATER_LABEL
from skyledger.functions.geo import chord_to_km, unit_vector, valid_coordinates
from skyledger.session import new_work_dir, share_package

# Bucket indices are packed into one bigint: 21 bits per axis, offset by 2**20.
_PACK_OFFSET = 1 << 20
_PACK_SHIFT_Y = 1 << 21
_PACK_SHIFT_X = 1 << 42
MAX_LEVEL = 20
# Cells up to this level (edges of about 1600 km) are refined as one row per cell
# and candidate; finer ones carry their candidates as a list.
_SPREAD_LEVEL = 2
# Slack added to every geometric bound, far above double rounding error.
_EPS = 1e-9
# Largest index table, in estimated bytes, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _pack(ix: Column, iy: Column, iz: Column) -> Column:
    return ((ix.cast("bigint") + _PACK_OFFSET) * _PACK_SHIFT_X
            + (iy.cast("bigint") + _PACK_OFFSET) * _PACK_SHIFT_Y
            + (iz.cast("bigint") + _PACK_OFFSET))


def _index(v: Column, scale: float) -> Column:
    """Bucket index of a unit-vector coordinate at ``scale`` buckets per unit.

    The face ``v = 1`` belongs to the last bucket, so every point of the
    sphere falls in one of the enumerated cubes.
    """
    idx = F.floor(v * scale)
    if scale >= 1.0:
        idx = F.least(idx, F.lit(int(scale) - 1))
    return idx


def choose_level(n_places: int) -> int:
    """Cube level giving roughly two cells per populated place.

    Finer cells mean fewer candidates per report, which is what the report
    side pays for; the cell table grows with the gazetteer, not the reports.
    """
    if n_places <= 0:
        return 3
    # About 19 / h**2 cubes meet the unit sphere.
    level = round(math.log2(math.sqrt(max(n_places, 1) / 9.5))) + 1
    return int(min(MAX_LEVEL, max(3, level)))


@dataclass
class PlaceIndex:
    """Cell table of an exact nearest-place search.

    ``cells`` has one row per cube meeting the sphere: ``cell_key`` and
    ``cands``, an array of (px, py, pz, place_id, country) structs.
    """

    cells: DataFrame
    level: int
    n_cells: int
    n_candidates: int
    estimated_bytes: int
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES

    @property
    def edge(self) -> float:
        return 2.0 ** -self.level

    def join_side(self) -> DataFrame:
        """The cell table, hinted for broadcast only when its size allows."""
        if self.estimated_bytes <= self.broadcast_limit:
            return F.broadcast(self.cells)
        return self.cells


def _place_vectors(places: DataFrame) -> DataFrame:
    x, y, z = unit_vector("lat", "lon")
    return (places.where(valid_coordinates("lat", "lon"))
            .select("place_id", "country", x.alias("px"), y.alias("py"), z.alias("pz")))


def _children() -> Column:
    """The eight cubes of half the edge inside the cube cx, cy, cz."""
    return F.explode(F.array(*[F.struct(*[(F.col(c) * 2 + d).alias(c) for c, d in zip(("cx", "cy", "cz"), half)])
                               for half in itertools.product((0, 1), repeat=3)]))


def _meets_sphere(cube: str, h: float) -> Column:
    """Whether the cube with edge ``h`` meets the unit sphere (with slack)."""
    near = far = F.lit(0.0)
    for c in ("cx", "cy", "cz"):
        low, high = F.abs(F.col(f"{cube}.{c}") * h), F.abs((F.col(f"{cube}.{c}") + 1) * h)
        near, far = near + F.least(low, high) ** 2, far + F.greatest(low, high) ** 2  # no cube crosses an axis
    return (near <= 1 + 1e-7) & (far >= 1 - 1e-7)


def _distance2(h: float, place: Callable[[str], Column]) -> Column:
    """Squared distance from the centre of the cube cx, cy, cz to a place."""
    return sum(((F.col(f"c{a}") + 0.5) * h - place(f"p{a}")) ** 2 for a in ("x", "y", "z"))


def _reach2(h: float, nearest2: Column) -> Column:
    """Squared distance within which the candidates of a cube lie, given that of its nearest place."""
    return F.pow(F.sqrt(nearest2) + h * math.sqrt(3.0) + _EPS, F.lit(2.0))


def _refine_rows(pairs: DataFrame, h: float) -> DataFrame:
    """Candidates of the cubes with edge ``h`` from those of their parents, one row per cube and candidate."""
    place = ["place_id", "country", "px", "py", "pz"]
    tests = (pairs.select(_children().alias("c"), *place).where(_meets_sphere("c", h)).select("c.*", *place)
             .withColumn("d2", _distance2(h, F.col)))
    # At most about 19 / h**2 rows, so it goes to every task.
    reach = tests.groupBy("cx", "cy", "cz").agg(_reach2(h, F.min("d2")).alias("reach2"))
    return tests.join(F.broadcast(reach), ["cx", "cy", "cz"]).where("d2 <= reach2").drop("d2", "reach2")


def _refine_lists(level: int, to: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same from ``level`` down to ``to``, for rows of a cube and its candidates as a list; nothing is shuffled."""
    half = np.array(list(itertools.product((0, 1), repeat=3)))

    def cells(cube: np.ndarray, kept: np.ndarray, places: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if k == to:
            yield cube, kept
            return
        h = 2.0 ** -(k + 1)
        inside = cube * 2 + half
        ends = np.sort(np.abs(np.stack((inside, inside + 1)) * h), axis=0) ** 2
        inside = inside[(ends[0].sum(1) <= 1 + 1e-7) & (ends[1].sum(1) >= 1 - 1e-7)]
        d2 = sum(((inside[:, a, None] + 0.5) * h - places[a, kept]) ** 2 for a in range(3))
        near = d2 <= (np.sqrt(d2.min(1, keepdims=True)) + h * math.sqrt(3.0) + _EPS) ** 2
        for child, own in zip(inside, near):
            yield from cells(child, kept[own], places, k + 1)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                listed = batch["cands"].slice(i, 1).flatten()
                places = np.stack([listed.field(c).to_numpy() for c in ("px", "py", "pz")])
                cube = np.array([batch[c][i].as_py() for c in ("cx", "cy", "cz")])
                found = list(cells(cube, np.arange(len(listed)), places, level))
                cubes = np.stack([c for c, _ in found]).astype(np.int32)
                ends = np.cumsum([0] + [len(kept) for _, kept in found]).astype(np.int32)
                cands = pa.ListArray.from_arrays(ends, listed.take(pa.array(np.concatenate([kept for _, kept in found]))))
                yield pa.RecordBatch.from_arrays([*map(pa.array, cubes.T), cands], names=["cx", "cy", "cz", "cands"])

    return refine


def broadcast_limit(spark: SparkSession) -> int:
    """Largest index, in bytes, that is sent to every task."""
    return int(spark.conf.get("skyledger.index.broadcastMaxBytes", str(DEFAULT_BROADCAST_BYTES)))


def build_place_index(spark: SparkSession, populated: DataFrame, level: int | None = None,
                      most_bytes: int | None = None) -> PlaceIndex:
    """Build the exact candidate table for ``populated`` places.

    ``populated`` has place_id, lat, lon, country (see
    ``sources.populated_places``).  The result is written under the session's
    checkpoint folder, which cuts its lineage and lets later jobs read it
    instead of recomputing it.  Without places the table is empty.
    """
    share_package(spark)
    path = new_work_dir(spark, "place-index")
    pv = _place_vectors(populated)
    if level is None:
        level = choose_level(pv.count())
    limit = most_bytes if most_bytes is not None else broadcast_limit(spark)
    corner = F.explode(F.array(F.lit(-1), F.lit(0)))
    cells = pv.repartition(spark.sparkContext.defaultParallelism).select("*", corner.alias("cx")).select("*", corner.alias("cy")).select("*", corner.alias("cz"))
    for k in range(1, min(level, _SPREAD_LEVEL) + 1):
        _refine_rows(cells, 2.0 ** -k).write.parquet(f"{path}/level-{k}")
        cells = spark.read.parquet(f"{path}/level-{k}")
    cells = (cells.groupBy("cx", "cy", "cz").agg(F.collect_list(F.struct("px", "py", "pz", "place_id", "country")).alias("cands"))
             .repartition(4 * spark.sparkContext.defaultParallelism, "cx", "cy", "cz"))
    if level > _SPREAD_LEVEL:
        cells = cells.mapInArrow(_refine_lists(_SPREAD_LEVEL, level), cells.schema)
    cells.select(_pack(F.col("cx"), F.col("cy"), F.col("cz")).alias("cell_key"), "cands").write.parquet(f"{path}/cells")
    stored = spark.read.parquet(f"{path}/cells")
    stats = stored.agg(F.count("*").alias("n"), F.sum(F.size("cands")).alias("c")).first()
    n_cells, n_cands = int(stats["n"]), int(stats["c"] or 0)
    est = n_cells * 24 + n_cands * 56
    return PlaceIndex(stored, level, n_cells, n_cands, est, limit)


def cell_key_sql(x: str, y: str, z: str, level: int) -> str:
    """The cube key of a point of the unit sphere as SQL text."""
    axes = (f"(CAST(least(floor(({v}) * {1 << level}), {(1 << level) - 1}) AS BIGINT) + {_PACK_OFFSET})" for v in (x, y, z))
    return " + ".join(f"{axis} * {shift}" for axis, shift in zip(axes, (_PACK_SHIFT_X, _PACK_SHIFT_Y, 1)))


def attach_nearest_place(points: DataFrame, index: PlaceIndex, lat: str = "lat", lon: str = "lon",
                         place_id: str = "place_id", country: str = "country",
                         distance_km: str | None = None) -> DataFrame:
    """Add the nearest populated place of each row: its id and country.

    One output row per input row; every input column is kept.  Invalid
    coordinates give null place and null country; a valid point with no
    populated place at all gives country ``International Water``.  With
    ``distance_km`` set, the great-circle distance to the place is added too.
    """
    x, y, z = unit_vector(lat, lon)
    scale = float(2 ** index.level)
    tmp = "_nn"
    staged = (points
              .withColumn(f"{tmp}_ok", valid_coordinates(lat, lon))
              .withColumn(f"{tmp}_x", x).withColumn(f"{tmp}_y", y).withColumn(f"{tmp}_z", z))
    staged = staged.withColumn(
        f"{tmp}_key",
        F.when(F.col(f"{tmp}_ok"), _pack(_index(F.col(f"{tmp}_x"), scale),
                                         _index(F.col(f"{tmp}_y"), scale),
                                         _index(F.col(f"{tmp}_z"), scale))))
    side = index.join_side().select(F.col("cell_key").alias(f"{tmp}_key"), F.col("cands").alias(f"{tmp}_c"))
    joined = staged.join(side, f"{tmp}_key", "left")
    px, py, pz = F.col(f"{tmp}_x"), F.col(f"{tmp}_y"), F.col(f"{tmp}_z")
    best = F.array_min(F.transform(
        F.col(f"{tmp}_c"),
        lambda c: F.struct(((c["px"] - px) ** 2 + (c["py"] - py) ** 2 + (c["pz"] - pz) ** 2).alias("d2"),
                           c["place_id"].alias("place_id"), c["country"].alias("country"))))
    out = joined.withColumn(f"{tmp}_b", F.when(F.col(f"{tmp}_ok"), best))
    ok, b = F.col(f"{tmp}_ok"), F.col(f"{tmp}_b")
    out = out.withColumn(place_id, b["place_id"]).withColumn(
        country, F.when(~ok, F.lit(None).cast("string"))
        .when(b.isNull(), F.lit(WATER_LABEL)).otherwise(b["country"]))
    if distance_km:
        out = out.withColumn(distance_km, chord_to_km(F.sqrt(b["d2"])))
    return out.drop(f"{tmp}_ok", f"{tmp}_x", f"{tmp}_y", f"{tmp}_z", f"{tmp}_key", f"{tmp}_c", f"{tmp}_b")
