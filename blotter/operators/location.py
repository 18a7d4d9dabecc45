"""Location repair: one ZIP and one point per archive line.

Sources, in order of trust: a line with both a ZIP and a point keeps them; a
point alone takes the ZIP of the single listed postal shape containing it; a
ZIP alone takes that ZIP's in-state centroid. Stored geocoder replies can fill
points for lines without coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import inverse_parts, lnglat_from_parts, normalize_zip
from blotter.functions.text import normalize_text
from blotter.operators.spatial import match_points_to_shapes
from blotter.operators.util import broadcast_if_bounded

LOOKUP_STATE = "CA"
# Postal directories hold tens of thousands of codes at most.
MAX_DIRECTORY_ROWS = 200_000


def zip_lookup(directory: DataFrame, state: str = LOOKUP_STATE) -> DataFrame:
    """In-state lookup: zip, centroid lng/lat and primary city, values as stored."""
    return directory.where(F.col("state") == state).select(
        "zip",
        F.col("longitude").alias("lng"),
        F.col("latitude").alias("lat"),
        F.col("primary_city").alias("city"),
    )


def listed_shapes(polygons: DataFrame, directory: DataFrame) -> DataFrame:
    """Postal shapes whose geoid is a directory ZIP of any state."""
    zips = directory.select(F.col("zip").alias("geoid")).distinct()
    return polygons.join(broadcast_if_bounded(zips, MAX_DIRECTORY_ROWS), "geoid", "left_semi")


def with_points(df: DataFrame, x: str = "x_coordinate", y: str = "y_coordinate") -> DataFrame:
    """Add ``lng``/``lat`` converted from planar feet (NULL unless both are present).

    Two projections: the cone angle and conformal latitude are columns of
    their own, so the latitude series reuses them instead of inlining the
    radius computation five times.
    """
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    theta, chi = inverse_parts(F.col(x), F.col(y))
    staged = df.withColumns({"_theta": F.when(ok, theta), "_chi": F.when(ok, chi)})
    lng, lat = lnglat_from_parts(F.col("_theta"), F.col("_chi"))
    return staged.withColumns({"lng": lng, "lat": lat}).drop("_theta", "_chi")


def polygon_match(points: DataFrame, polygons: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows of ``points`` (with lng/lat) inside exactly one listed shape, plus ``zip``."""
    has_point = F.col("lng").isNotNull() & F.col("lat").isNotNull()
    matched = match_points_to_shapes(points, listed_shapes(polygons, directory), only=has_point)
    return matched.where(F.size("matched_geoids") == 1).withColumn(
        "zip", F.element_at("matched_geoids", 1)
    ).drop("matched_geoids")


def centroid_lookup(directory: DataFrame) -> DataFrame:
    """In-state ZIP centroids keyed by ``_lzip``, marked for broadcast after a size check."""
    return broadcast_if_bounded(
        zip_lookup(directory).select(
            F.col("zip").alias("_lzip"), F.col("lng").alias("_clng"), F.col("lat").alias("_clat")
        ).dropDuplicates(["_lzip"]),
        MAX_DIRECTORY_ROWS,
    )


def with_repaired_location(rows: DataFrame, polygons: DataFrame, directory: DataFrame, raw_zip: str = "zip",
                           enabled: Column | None = None) -> DataFrame:
    """Add ``_rzip``, ``_rlng``, ``_rlat`` and ``location_source`` (NULL when unresolved).

    One pass: both joins are broadcast joins whose keys are set only on the
    rows that need them (points without a ZIP look up shapes, ZIPs without a
    point look up centroids); every other row passes through untouched.
    ``enabled`` limits the repair to some rows (the others get NULL).
    """
    z = normalize_zip(F.col(raw_zip))
    base = rows.withColumn("_zip", z)
    on = F.lit(True) if enabled is None else F.coalesce(enabled, F.lit(False))
    has_point = F.col("lng").isNotNull() & F.col("lat").isNotNull()
    has_zip = F.col("_zip").isNotNull()
    shapes = listed_shapes(polygons, directory)
    matched = match_points_to_shapes(base, shapes, only=on & has_point & ~has_zip)
    matched = matched.withColumn("_pzip", F.when(F.size("matched_geoids") == 1, F.element_at("matched_geoids", 1)))
    keyed = matched.drop("matched_geoids").withColumn("_ckey", F.when(on & ~has_point & has_zip, F.col("_zip")))
    joined = keyed.join(centroid_lookup(directory), F.col("_ckey") == F.col("_lzip"), "left")
    source = (
        F.when(~on, F.lit(None))
        .when(has_point & has_zip, F.lit("given"))
        .when(has_point & F.col("_pzip").isNotNull(), F.lit("polygon"))
        .when(~has_point & F.col("_clng").isNotNull(), F.lit("centroid"))
    )
    return joined.withColumn("location_source", source).withColumns({
        "_rzip": F.when(F.col("location_source") == "polygon", F.col("_pzip"))
        .when(F.col("location_source").isNotNull(), F.col("_zip")),
        "_rlng": F.when(F.col("location_source") == "centroid", F.col("_clng"))
        .when(F.col("location_source").isNotNull(), F.col("lng")),
        "_rlat": F.when(F.col("location_source") == "centroid", F.col("_clat"))
        .when(F.col("location_source").isNotNull(), F.col("lat")),
    }).drop("_zip", "_pzip", "_ckey", "_lzip", "_clng", "_clat")


def repair_locations(rows: DataFrame, polygons: DataFrame, directory: DataFrame,
                     raw_zip: str = "zip") -> DataFrame:
    """Resolve zip, lng, lat and location_source; unresolvable rows are dropped.

    ``rows`` must carry ``lng``/``lat`` (see ``with_points``) and the raw ZIP
    text, which is replaced by the resolved ZIP.
    """
    out = with_repaired_location(rows, polygons, directory, raw_zip).where(F.col("location_source").isNotNull())
    return out.drop(raw_zip, "lng", "lat").withColumnsRenamed({"_rzip": "zip", "_rlng": "lng", "_rlat": "lat"})


# Geocoder reply layout: the fields used here.
GEOCODE_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("geometry", T.StructType([
            T.StructField("location", T.StructType([
                T.StructField("lat", T.DoubleType()),
                T.StructField("lng", T.DoubleType()),
            ])),
        ])),
        T.StructField("address_components", T.ArrayType(T.StructType([
            T.StructField("short_name", T.StringType()),
            T.StructField("long_name", T.StringType()),
            T.StructField("types", T.ArrayType(T.StringType())),
        ]))),
    ]))),
])


def parse_geocode_replies(replies: DataFrame) -> DataFrame:
    """status, result_count, first lat/lng and the first result's postal codes.

    Status is 'failed' for a NULL or invalid body and for missing or empty results.
    """
    valid = F.try_parse_json(F.col("body")).isNotNull()
    parsed = F.when(valid, F.from_json(F.col("body"), GEOCODE_BODY))
    results = parsed["results"]
    count = F.coalesce(F.size(results), F.lit(0))
    count = F.when(count < 0, 0).otherwise(count)
    first = F.get(results, 0)
    comps = first["address_components"]
    postal = F.transform(
        F.filter(F.coalesce(comps, F.array()), lambda c: F.array_contains(c["types"], "postal_code")),
        lambda c: c["short_name"],
    )
    ok = valid & (count > 0)
    return replies.select(
        "address",
        "requested_at",
        F.when(ok, F.lower(parsed["status"])).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, count).otherwise(F.lit(0)).cast("int").alias("result_count"),
        F.when(ok, first["geometry"]["location"]["lat"]).alias("lat"),
        F.when(ok, first["geometry"]["location"]["lng"]).alias("lng"),
        F.when(ok, postal).otherwise(F.array().cast("array<string>")).alias("postal_codes"),
        "body",
    )


def latest_usable_reply(replies: DataFrame) -> DataFrame:
    """Per address, the latest usable reply (status ok in any case, results present).

    Ties on request time go to the smallest body text. One partial aggregate.
    """
    parsed = parse_geocode_replies(replies).where(F.col("status") == "ok")
    order = F.struct(-F.unix_micros(F.col("requested_at").cast("timestamp")), F.col("body"))
    value = F.struct("lat", "lng", F.get(F.col("postal_codes"), 0).alias("postal"))
    return parsed.groupBy("address").agg(F.min_by(value, order).alias("reply")).select(
        F.col("address").alias("_address"),
        F.col("reply.lat").alias("_glat"),
        F.col("reply.lng").alias("_glng"),
        F.col("reply.postal").alias("_gzip"),
        F.lit(True).alias("_usable"),
    )


def geocode_fill(archive: DataFrame, replies: DataFrame) -> DataFrame:
    """Lines without coordinates get a point and ZIP from the stored replies.

    The per-address reply table grows with the data, so it is joined by a
    shuffle on the address (or broadcast by adaptive execution when small).
    """
    lines = archive.where(
        F.col("x_coordinate").isNull() & F.col("y_coordinate").isNull() & F.col("address").isNotNull()
    ).select("record_id", normalize_text("address").alias("_address"), F.col("zip").alias("_raw_zip"))
    joined = lines.join(latest_usable_reply(replies), "_address", "left")
    return joined.select(
        "record_id",
        F.col("_glat").alias("lat"),
        F.col("_glng").alias("lng"),
        F.coalesce(F.col("_gzip"), F.col("_raw_zip")).alias("zip"),
        F.coalesce(F.col("_usable"), F.lit(False)).alias("geocoded"),
    )
