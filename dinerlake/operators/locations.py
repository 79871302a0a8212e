"""Locations of restaurants: usable coordinates for every listing, and the nearest others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.functions import text
from dinerlake.operators.clean import normalize_address
from dinerlake.sources.tables import materialize

EARTH_RADIUS_M = 6_371_008.8
# Points that a first search cell holds at most on average over the whole area, of which
# much is empty, and its least width in degrees.
FIRST_POINTS = 0.25
LEAST_CELL = 2.0**-20
_LAT, _LON = "restaurant_latitude", "restaurant_longitude"


def repair_locations(records: DataFrame) -> DataFrame:
    """(record_id, latitude, longitude, location_source) for every record.

    Coordinates in the city box are kept; swapped ones are exchanged; others take the
    median latitude and longitude of the records with good coordinates in their postal
    code. ``location_source`` is 'own', 'swapped', 'postal_code' or NULL.
    """
    records = normalize_address(records).withColumn("postal_code", text.postal_code("address_clean"))
    own, swapped = text.geo_valid(_LAT, _LON), text.geo_valid(_LON, _LAT)
    source = F.when(own, "own").when(swapped, "swapped")
    records = records.select(
        "record_id",
        "postal_code",
        source.alias("location_source"),
        F.when(own, text.stored_latitude(_LAT)).when(swapped, text.stored_latitude(_LON)).alias("latitude"),
        F.when(own, text.stored_longitude(_LON)).when(swapped, text.stored_longitude(_LAT)).alias("longitude"),
    )
    good = records.where("location_source = 'own' AND postal_code IS NOT NULL")
    # The least value that at least half of the values do not exceed.
    medians = {c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})") for c in ("latitude", "longitude")}
    medians = good.groupBy("postal_code").agg(*[m.alias(f"median_{c}") for c, m in medians.items()])
    lost = F.col("location_source").isNull()
    placed = records.where(lost).join(medians, "postal_code", "left").select(
        "record_id",
        F.col("median_latitude").cast("decimal(10,8)").alias("latitude"),
        F.col("median_longitude").cast("decimal(11,8)").alias("longitude"),
        F.when(F.col("median_latitude").isNotNull(), "postal_code").alias("location_source"),
    )
    return records.where(~lost).select(*placed.columns).unionByName(placed)


def restaurant_points(records: DataFrame) -> DataFrame:
    """(business_id, latitude, longitude): each known business where its latest record puts it."""
    business = F.nullif(F.split_part(text.business_id("restaurant_yelp_url"), F.lit("#"), F.lit(1)), F.lit(""))
    point = F.struct(text.stored_latitude(_LAT).alias("latitude"), text.stored_longitude(_LON).alias("longitude"))
    placed = records.where(text.geo_valid(_LAT, _LON)).withColumn("business_id", business).where("business_id IS NOT NULL")
    latest = placed.groupBy("business_id").agg(F.max_by(point, F.struct("observed_at", "record_id")).alias("point"))
    return latest.select("business_id", "point.latitude", "point.longitude")


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points in degrees, by the haversine formula."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def first_cell(points: DataFrame) -> tuple[float, float]:
    """(width of the first search cells, extent of all ``points``) in degrees.

    The width follows the density, so a restaurant meets as many others in a large table as in a small one.
    """
    height, breadth = F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")
    n, height, breadth = points.agg(F.count(F.lit(1)), height, breadth).first()
    if not n:
        return LEAST_CELL, 0.0
    width = math.sqrt(FIRST_POINTS * max(height, LEAST_CELL) * max(breadth, LEAST_CELL) / n)
    return max(LEAST_CELL, 2.0 ** math.floor(math.log2(width))), max(height, breadth)


def nearest_restaurants(points: DataFrame, workdir: str, k: int = 5) -> DataFrame:
    """(business_id, neighbour_rank, neighbour_id, distance_m): the ``k`` nearest others of each restaurant.

    Each restaurant is compared with those in its grid cell and the eight around it. It
    is done when ``k`` of them lie nearer than the edge of those cells; the rest look
    again in cells twice as wide, until these cover all points. So dense areas use small
    cells and remote restaurants large ones. Of restaurants at one point only the first
    ``k + 1`` by id can be anyone's neighbours; the others only ask.

    Meant for areas that do not reach a pole or the date line.
    """
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    points = materialize(points.select("business_id", lat.alias("lat"), lon.alias("lon")), f"{workdir}/points")
    by_id = Window.partitionBy("lat", "lon").orderBy("business_id")
    others = points.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    others = materialize(others.select(F.col("business_id").alias("neighbour_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon")), f"{workdir}/others")
    width, extent = first_cell(points)
    asking, found = points, []
    nearest = Window.partitionBy("business_id").orderBy("distance_m", "neighbour_id")
    while True:
        last = width > extent
        cell = {"x": F.floor(F.col("to_lon") / width), "y": F.floor(F.col("to_lat") / width)}
        around = F.sequence(F.lit(-1), F.lit(1))
        here = asking.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
        here = here.withColumns({"x": F.floor(F.col("lon") / width) + F.col("dx"), "y": F.floor(F.col("lat") / width) + F.col("dy")})
        met = here.join(others.withColumns(cell), ["x", "y"]).where("business_id != neighbour_id")
        metres = great_circle(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        met = met.withColumn("distance_m", F.round(metres, 2).cast("decimal(10,2)"))
        ranked = met.withColumn("neighbour_rank", F.row_number().over(nearest)).where(F.col("neighbour_rank") <= k)
        # Every point outside the cells is at least a cell's width away, measured where degrees are narrowest.
        reach = F.radians(F.lit(width)) * EARTH_RADIUS_M * F.cos(F.radians(F.least(F.abs("lat") + 2 * width, F.lit(90.0)))) * 0.999
        done = F.count_if(F.col("distance_m") < reach - 0.01).over(Window.partitionBy("business_id")) == k
        ranked = ranked.withColumn("done", F.lit(True) if last else done)
        ranked = materialize(ranked.select("business_id", "neighbour_rank", "neighbour_id", "distance_m", "done"), f"{workdir}/width-{len(found)}")
        found.append(ranked.where("done").drop("done"))
        if last:
            break
        asking = asking.join(found[-1].where("neighbour_rank = 1"), "business_id", "left_anti")
        asking, width = materialize(asking, f"{workdir}/asking-{len(found)}"), 2 * width
        if asking.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
