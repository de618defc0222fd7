"""The nearest places on the globe, found cell by cell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources.files import parquet_round_trip

EARTH_KM = 6371.0
#: Each round searches so many times as far as the one before.
WIDER = 4


def _cells(reach: float, less: float = 0.0) -> list[Column]:
    """The cell, twice as wide as ``reach``, of a point moved down by ``less``."""
    return [F.floor((F.col(c) - F.lit(less)) / F.lit(2 * reach)).cast("bigint") for c in "xyz"]


def reached_cells(points: DataFrame, reach: float) -> DataFrame:
    """``(of, x0, y0, z0, cx, cy, cz)``: the eight cells that hold all within ``reach`` of each point (``spot``, x, y, z)."""
    rows = points.select("*", *[cell.alias(f"c{c}") for c, cell in zip("xyz", _cells(reach, less=reach), strict=True)])
    for c in "xyz":
        rows = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(f"d{c}"))
    return rows.select(F.col("spot").alias("of"), *[F.col(c).alias(f"{c}0") for c in "xyz"], *[(F.col(f"c{c}") + F.col(f"d{c}")).alias(f"c{c}") for c in "xyz"])


def nearest_places(places: DataFrame, k: int = 3) -> DataFrame:
    """``(place, rank, near, distance_km)``: the ``k`` nearest other places to every place.

    ``places`` has a unique ``place`` of any type and ``points``, an array of structs
    ``lon`` and ``lat`` in degrees; the distance of two places is the smallest great-circle distance
    of their points. The order of equally distant places is open.

    Points are put on a unit sphere in space and into cubic cells, so neither the date
    line nor the poles are borders. A cell is twice as wide as a search reaches, so a place is compared
    with what lies in eight cells at most. It is done once it has ``k`` others within reach, since nothing nearer can
    lie outside; the rest go on with a wider reach. Places with the same points are
    searched for once, so copies are never compared with each other.
    """
    spark = places.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return parquet_round_trip(df, work_path(spark, "nearest"), df.schema)

    places = kept(places.select("place", "points"))
    alike = Window.partitionBy("points").orderBy("place")
    few = places.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
    spots = kept(few.groupBy("points").agg(F.collect_list("place").alias("some")).withColumn("spot", F.monotonically_increasing_id()))

    point = F.explode("points").alias("p")
    lon, lat = F.radians("p.lon"), F.radians("p.lat")
    sphere = kept(spots.select("spot", point).select("spot", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))
    width = math.sqrt(4 * math.pi / max(1, sphere.count())) / WIDER
    left, found = sphere, None
    while True:
        # A hair wider than needed, so that rounding never leaves a cell out.
        reach = width * (1 + 1e-9) + 1e-12
        asked = reached_cells(left, reach)
        held = sphere.select("*", *[c.alias(f"c{a}") for a, c in zip("xyz", _cells(reach), strict=True)])
        apart = F.sqrt(sum(((F.col(c) - F.col(f"{c}0")) * (F.col(c) - F.col(f"{c}0")) for c in "xyz"), F.lit(0.0)))
        near = asked.join(held, ["cx", "cy", "cz"]).select("of", "spot", apart.alias("chord")).where(F.col("chord") <= width)
        near = near.groupBy("of", "spot").agg(F.min("chord").alias("chord"))
        best = near.withColumn("n", F.row_number().over(Window.partitionBy("of").orderBy("chord", "spot"))).where(F.col("n") <= k + 1)
        best = best.join(spots.select("spot", "some"), "spot").select("of", "chord", F.explode("some").alias("near"))
        best = kept(best.groupBy("of").agg(F.slice(F.array_sort(F.collect_list(F.struct("chord", "near"))), 1, k + 1).alias("best")))
        last = width >= 2
        done = best if last else best.where(F.size("best") > k)
        found = done if found is None else found.union(done)
        left = kept(left.join(done, left["spot"] == done["of"], "left_anti"))
        if last or left.isEmpty():
            break
        width *= WIDER
    ranked = places.join(spots.select("points", "spot"), "points").join(found, F.col("spot") == F.col("of"))
    others = F.slice(F.filter("best", lambda b: b["near"] != F.col("place")), 1, k)
    ranked = ranked.select("place", F.posexplode(others).alias("rank", "b"))
    kilometres = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.col("b.chord") / 2))
    return ranked.select("place", (F.col("rank") + 1).alias("rank"), F.col("b.near").alias("near"), kilometres.alias("distance_km"))
