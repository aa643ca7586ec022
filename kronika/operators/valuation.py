"""Value houses by comparable sales: the nearest ones sold before."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.sources.tables import run_folder

EARTH_RADIUS = 6_371_000
_SALE = ["latitude", "longitude", "transaction_date"]
# Cubes are too wide if they hold more than this many times the sales looked for.
CROWDED = 4


def great_circle(a: str, b: str) -> Column:
    """Whole metres between two structs with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(F.col(f"{a}.latitude")), F.radians(F.col(f"{b}.latitude"))
    across = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def _cube(point: str, side: float) -> list[Column]:
    """The cube of space, ``side`` metres wide, that a point of the globe lies in.
    Unlike squares of a map, cubes are alike at the poles and the date line."""
    lat, lon = F.radians(F.col(f"{point}.latitude")), F.radians(F.col(f"{point}.longitude"))
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * EARTH_RADIUS / side) for axis in axes]


def _at_surface(cube: list[str], side: float) -> Column:
    """Whether the surface of the globe runs through a cube. No house is in others."""
    low = [F.col(axis).cast("double") for axis in cube]
    nearest = [F.greatest(c, -c - 1, F.lit(0.0)) for c in low]
    farthest = [F.greatest(c + 1, -c) for c in low]
    square = lambda corner: sum((c * c for c in corner), F.lit(0.0))
    radius = EARTH_RADIUS / side
    # The margin is wider than the rounding of a house's place.
    return (square(nearest) <= radius**2 * (1 + 1e-9)) & (square(farthest) >= radius**2 * (1 - 1e-9))


def _value(asked: DataFrame, pairs: DataFrame, k: int, within: float | None = None) -> DataFrame:
    """``point, comparables, estimate, farthest`` of every asked point from its
    first ``k`` earlier sales in ``pairs``, or those surely ``within`` so many metres.
    Each task passes on no more than ``k``."""
    apart = pairs.select("point", great_circle("point", "sale").alias("metres"), F.col("sale.transaction_date").alias("sold"), "no", "price")
    if within is not None:
        # Before rounding they may be half a metre farther away.
        apart = apart.where(F.col("metres") + 0.5 <= within)
    order = Window.partitionBy("point").orderBy("metres", F.desc("sold"), "no")
    nearest = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    values = nearest.groupBy("point").agg(
        F.count("*").cast("int").alias("comparables"), F.avg("price").alias("estimate"), F.max("metres").alias("farthest")
    )
    return asked.join(values.hint("merge"), "point", "left").withColumn("comparables", F.coalesce("comparables", F.lit(0)))


def crowding(sales: DataFrame, side: float) -> float:
    """How many sales lie in the cube of a sale, on average; 0 without sales."""
    cubes = sales.groupBy(*_cube("sale", side)).agg(F.count("*").cast("double").alias("n"))
    return cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0


def comparable_sales(houses: DataFrame, k: int = 5, side: float = 50, growth: int = 4) -> DataFrame:
    """``no, comparables, estimate, farthest, price_per_unit_area``: each house with
    the mean price of the ``k`` nearest houses sold on an earlier date. Equal
    distances go by later sale, then smaller ``no``.

    Space is cut into cubes ``side`` metres wide, and a house looks into its own and
    those around it. If ``k`` earlier sales lie within ``side`` metres, no other can
    be nearer; the rest look again in cubes ``growth`` times as wide. Where houses
    stand so close that a cube holds many, the search begins with narrower cubes, and
    where they are few, with wider ones. So a house is compared with about as many
    others however many there are, and most houses need to look only once.

    Houses at one place with one date have the same comparables and are valued once,
    and of them only the first ``k`` can be comparables, so a large estate costs
    little. Each pass is a table of its own in the shared folder. The joins are merge
    joins, as all tables grow with the houses and none may be sent whole to each task."""
    spark = houses.sparkSession
    folder = run_folder(spark, "comparable_sales")
    table = lambda name: os.path.join(folder, name)
    point = F.struct(*_SALE)
    order = Window.partitionBy("sale").orderBy("no")
    sales = houses.select(point.alias("sale"), "no", F.col("price_per_unit_area").alias("price"))
    sales.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").write.parquet(table("sales"))
    sales = spark.read.parquet(table("sales"))
    points = sales.select(F.col("sale").alias("point")).distinct()

    # Houses up to the date of the k-th sale ever have fewer than k before them, all
    # among these k rows; they would search the whole globe in vain.
    oldest = sales.orderBy("sale.transaction_date", "no").limit(k)
    dates = [row[0] for row in oldest.select("sale.transaction_date").collect()]
    early = F.col("point.transaction_date") <= (max(dates) if len(dates) == k else float("inf"))
    before = F.col("sale.transaction_date") < F.col("point.transaction_date")
    _value(points.where(early), points.where(early).join(F.broadcast(oldest), before), k).write.parquet(table("values/pass=0"))

    # Distances are whole metres, so cubes under two metres settle next to nothing.
    while side >= 2 * growth and crowding(sales, side) > CROWDED * k:
        side /= growth
    while side < 2 * EARTH_RADIUS and 0 < crowding(sales, side * growth) <= CROWDED * k:
        side *= growth
    left, number = points.where(~early), 1
    while not left.isEmpty():
        steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
        around = left.select("point", F.array(*_cube("point", side)).alias("own"))
        for axis in range(3):
            around = around.withColumn(f"c{axis}", F.explode(F.transform(steps, lambda s: F.col("own")[axis] + s)))
        placed = sales.withColumns({f"c{axis}": cube for axis, cube in enumerate(_cube("sale", side))})
        around = around.drop("own").where(_at_surface(["c0", "c1", "c2"], side))
        pairs = around.join(placed.hint("merge"), ["c0", "c1", "c2"]).where(before)
        everywhere = side >= 2 * EARTH_RADIUS
        _value(left, pairs, k, None if everywhere else side).write.parquet(table(f"looked/{number}"))
        looked = spark.read.parquet(table(f"looked/{number}"))
        settled = (F.col("comparables") == k) | F.lit(everywhere)
        looked.where(settled).write.parquet(table(f"values/pass={number}"))
        left, side, number = looked.where(~settled).select("point"), side * growth, number + 1

    values = spark.read.parquet(table("values")).drop("pass")
    own = houses.select("no", "price_per_unit_area", point.alias("point"))
    return own.join(values.hint("merge"), "point").select("no", "comparables", "estimate", "farthest", "price_per_unit_area")
