"""Settlements of the communities compared: which ones they share and how far they lie from the seat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import norm_space
from harvestry.operators import detail as D
from harvestry.plans.details import RECORD, latest_pages, latest_settlements, settlements_on

EARTH_KM = 6371
SALTS = 8  # tasks that share the communities of one settlement


def shared_pairs(listed: DataFrame) -> DataFrame:
    """Pairs of records of one catalogue that list a settlement in common.

    listed: the record, `clave` (never '') and `nombre`; a clave can repeat. Every pair is found, however many records list
    a clave: their rows are dealt over `SALTS` tasks, each of which meets all of the others.
    """
    claves = listed.groupBy(*RECORD, "clave").agg(F.collect_set(F.when(F.col("nombre") != "", F.col("nombre"))).alias("names"))
    claves = claves.checkpoint(eager=True)
    total = claves.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("total"))

    def side(x: str, salt: Column) -> DataFrame:
        return claves.select("catalog_id", "clave", salt.alias("salt"), F.col("id_registro").alias(f"id_{x}"), F.col("names").alias(f"names_{x}"))

    a = side("a", F.pmod(F.xxhash64("id_registro"), F.lit(SALTS)).cast("int"))
    b = side("b", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    pairs = (a.join(b, ["catalog_id", "clave", "salt"]).where(F.col("id_a") < F.col("id_b")).groupBy("catalog_id", "id_a", "id_b")
             .agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.arrays_overlap("names_a", "names_b")).alias("same_name")))
    for x in ("a", "b"):
        own = total.select("catalog_id", F.col("id_registro").alias(f"id_{x}"), F.col("total").alias(f"total_{x}"))
        pairs = pairs.join(own, ["catalog_id", f"id_{x}"])
    return pairs.select("catalog_id", "id_a", "id_b", "shared", (F.col("total_a") - F.col("shared")).alias("only_a"),
                        (F.col("total_b") - F.col("shared")).alias("only_b"), "same_name")


def shared_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of communities whose latest pages list the same settlements, to find overlapping claims and double entries."""
    return shared_pairs(latest_settlements(spark, base_dir).where("clave <> ''").select(*RECORD, "clave", "nombre"))


def degrees(text: str, most: int) -> Column:
    """A coordinate written as a plain decimal number within `most` degrees of zero, else null."""
    plain = norm_space(text)
    number = F.when(plain.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), plain.try_cast("double"))
    return F.when(F.abs(number) <= most, number)


def distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees (haversine formula)."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))  # rounding may exceed 1; null stays null


def reach(seats: DataFrame, places: DataFrame) -> DataFrame:
    """How far each community's settlements lie from its seat, and the row of the farthest one.

    seats: the record, `latitud`, `longitud`; seats without a valid place are left out. places: the record, `row_no`,
    `latitud`, `longitud`; those without a valid place are only counted.
    """
    located = [degrees("latitud", 90), degrees("longitud", 180)]
    seats = seats.select(*RECORD, located[0].alias("lat"), located[1].alias("lon")).where("lat is not null and lon is not null")
    km = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    rows = seats.join(places.select(*RECORD, "row_no", located[0].alias("lat2"), located[1].alias("lon2")), RECORD, "left")
    far = F.max(F.when(km.isNotNull(), F.struct(km.alias("km"), (-F.col("row_no")).alias("back"))))
    agg = rows.groupBy(*RECORD, "lat", "lon").agg(
        F.count(km).alias("located"), F.count_if(F.col("row_no").isNotNull() & km.isNull()).alias("unlocated"), far.alias("far"))
    return agg.select(*RECORD, "lat", "lon", "located", "unlocated", F.col("far.km").alias("reach_km"),
                      (-F.col("far.back")).cast("int").alias("farthest_row"))


def community_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seat and reach of every community by its latest page, to map communities and find misplaced coordinates."""
    best, di = latest_pages(spark, base_dir)
    seats = D.coordinates(di.table_rows, di.kinds).join(best, "capture_id")
    return reach(seats, settlements_on(best, di))
