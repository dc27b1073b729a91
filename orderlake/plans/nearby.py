"""Places within a distance of each other, found through a spatial grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.insights import EARTH_RADIUS_KM, distance_km, zip_places
from orderlake.plans.star import dim_customers, dim_sellers


def grid_cell(lat: str, lng: str, side_km: float) -> list[Column]:
    """The cube of the given side that a point of the globe lies in.

    Cubes in space, unlike squares of degrees, have no border at the 180th
    meridian and do not shrink towards the poles.
    """
    a, b = F.radians(lat), F.radians(lng)
    axes = F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
    return [F.floor(axis * (EARTH_RADIUS_KM / side_km)) for axis in axes]


def within_distance(points: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs of a point and another at most ``km`` apart on the globe, with their distance ``km``.

    Both tables have ``lat`` and ``lng`` in degrees; their other columns differ
    in name and are kept. Points meet only in neighbouring cells of a grid, which
    an equality join finds: a straight line is no longer than the way along the
    surface, so no closer pair lies further apart than one cell.
    """
    side = km * 1.0001  # more than rounding can move a point
    here = points.withColumnsRenamed({"lat": "lat1", "lng": "lng1"}).withColumn("cell", F.array(*grid_cell("lat1", "lng1", side)))
    steps = F.array(*[F.array(*[F.lit(s).cast("long") for s in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    cell = F.array(*grid_cell("lat2", "lng2", side))
    there = others.withColumnsRenamed({"lat": "lat2", "lng": "lng2"})
    there = there.withColumn("cell", F.explode(F.transform(steps, lambda s: F.zip_with(s, cell, lambda a, b: a + b))))
    near = here.join(there, "cell").withColumn("km", distance_km("lat1", "lng1", "lat2", "lng2")).where(F.col("km") <= km)
    return near.drop("cell", "lat1", "lng1", "lat2", "lng2")


def nearby_sellers(customers: DataFrame, sellers: DataFrame, geoloc: DataFrame, km: float = 50.0) -> DataFrame:
    """Sellers within ``km`` of each customer zip prefix, and the distance to the nearest of them.

    A zip prefix lies at its median coordinates; customers and sellers of one
    without both take no part. Both sides are counted by zip before they meet.
    """
    places = zip_places(geoloc).where("median_lat is not null and median_lng is not null")
    places = places.select(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("median_lat").alias("lat"), F.col("median_lng").alias("lng"))

    def counted(people: DataFrame, who: str) -> DataFrame:
        zips = people.select(F.col(f"{who}_zip_code_prefix").try_cast("bigint").alias("zip")).where("zip is not null")
        return zips.groupBy("zip").agg(F.count(F.lit(1)).alias(f"n_{who}s")).join(places, "zip")

    buying = counted(dim_customers(customers), "customer")
    selling = counted(dim_sellers(sellers), "seller").drop("zip")
    near = within_distance(buying.select("zip", "lat", "lng"), selling, km).groupBy("zip").agg(F.sum("n_sellers").alias("n_sellers"), F.min("km").alias("nearest_km"))
    return buying.join(near, "zip", "left").select(
        F.col("zip").alias("customer_zip_code_prefix"), "n_customers", F.coalesce("n_sellers", F.lit(0)).alias("n_sellers"), "nearest_km"
    )
