"""Point-in-polygon matching of points to postal-area shapes.

Spark has no spatial join, and a bare containment predicate plans as a nested
loop. Here a grid is laid over the shapes, and each point equi-joins to the one
row of its cell. That row holds, for every shape that reaches into the cell, no
more than what decides there: a ray from the point towards larger longitudes
crosses the outline an odd number of times if the point is inside, and

* edges left of the cell are never crossed,
* edges in the cell's reach are kept and tested,
* edges right of the cell are crossed if the point's latitude is between those
  of their ends. Where such edges follow each other, the ends between them
  cancel out, and ends above or below the cell count the same for all its
  points. Only a parity and the few latitudes inside the cell's band remain.

So a cell deep inside a shape holds one flag, however long the outline is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 0.05
#: The index is sent to every task only up to this estimated size.
MAX_BROADCAST_BYTES = 256 << 20
_EDGE = "struct<ax: double, ay: double, bx: double, by: double>"


def _outlines(shapes: DataFrame, cell: float) -> DataFrame:
    """One row per edge (ax, ay)-(bx, by) of the closed rings, with the columns it reaches over and where the next begins."""
    def edge(a: Column, b: Column) -> Column:
        return F.struct(a["lng"].alias("ax"), a["lat"].alias("ay"), b["lng"].alias("bx"), b["lat"].alias("by"),
                        F.floor(F.least(a["lng"], b["lng"]) / cell).alias("first"), F.floor(F.greatest(a["lng"], b["lng"]) / cell).alias("last"))

    south = F.floor(F.array_min(F.transform(F.flatten("rings"), lambda p: p["lat"])) / cell)
    rings = shapes.select("geoid", south.alias("south"), F.explode("rings").alias("ring")).where(F.size("ring") > 1)
    n = F.size("ring") - 1
    edges = rings.select("geoid", "south", F.zip_with(F.slice("ring", 1, n), F.slice("ring", 2, n), edge).alias("edges"))
    after = F.concat(F.slice("edges", 2, F.size("edges") - 1), F.slice("edges", 1, 1))
    return edges.select("geoid", "south", F.inline(F.arrays_zip("edges", after.alias("after")))).select(
        "geoid", "south", "edges.*", F.col("after.first").alias("next_first"))


def cell_index(shapes: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Per grid cell (``cx``, ``cy``) the shapes that may hold a point of it.

    ``candidates`` is an array of ``geoid``, ``odd`` (whether all points of the
    cell have an odd number of crossings from the start), ``turns`` (latitudes
    below which there is one more) and ``edges`` (to be tested).
    """
    def steps(a: Column, b: Column) -> Column:
        return F.explode(F.sequence(a, b))

    outlines = _outlines(shapes, cell)
    a_row, b_row = F.floor(F.col("ay") / cell), F.floor(F.col("by") / cell)
    near = (outlines.withColumn("cx", steps(F.col("first"), F.col("last")))
            .select("cx", steps(F.least(a_row, b_row), F.greatest(a_row, b_row)).alias("cy"), "geoid",
                    F.struct("ax", "ay", "bx", "by").alias("edge"), F.lit(None).cast("double").alias("turn"), F.lit(0).alias("above")))
    # A corner counts where one of its two edges lies right of the cell and the other doesn't, for all points below it.
    corners = outlines.where(F.col("first") != F.col("next_first")).withColumns({
        "cx": steps(F.least("first", "next_first"), F.greatest("first", "next_first") - 1)}).withColumn("cy", steps(F.col("south"), b_row))
    ends = corners.select("cx", "cy", "geoid", F.lit(None).cast(_EDGE).alias("edge"), F.when(b_row == F.col("cy"), F.col("by")).alias("turn"),
                          (b_row > F.col("cy")).cast("int").alias("above"))
    # Dealt by cell once; both groupings keep to that.
    per_shape = near.unionByName(ends).repartition("cx", "cy").groupBy("cx", "cy", "geoid").agg(
        (F.sum("above") % 2 == 1).alias("odd"), F.collect_list("turn").alias("turns"), F.collect_list("edge").alias("edges"))
    reached = per_shape.where(F.col("odd") | (F.size("turns") > 0) | (F.size("edges") > 0))
    return reached.groupBy("cx", "cy").agg(F.collect_list(F.struct("geoid", "odd", "turns", "edges")).alias("candidates"))


def index_bytes(cells: DataFrame) -> int:
    """The index's size in memory, estimated from its numbers of cells, shapes, latitudes and edges."""
    shapes = F.aggregate("candidates", F.lit(0).cast("long"), lambda total, c: total + 100 + 8 * F.size(c["turns"]) + 56 * F.size(c["edges"]))
    return cells.agg(F.sum(shapes + 64)).first()[0] or 0


def strictly_inside(candidate: Column, px: Column, py: Column) -> Column:
    """Whether a point of the cell is inside the shape; points on an edge or corner are outside."""
    def side(e: Column) -> Column:
        return (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])

    def crossed(e: Column) -> Column:
        return ((e["ay"] > py) != (e["by"] > py)) & ((side(e) > 0) == (e["by"] > e["ay"]))

    def touched(e: Column) -> Column:
        return ((side(e) == 0) & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))

    crossings = (candidate["odd"].cast("int") + F.size(F.filter(candidate["turns"], lambda lat: lat > py))
                 + F.size(F.filter(candidate["edges"], crossed)))
    return (crossings % 2 == 1) & ~F.exists(candidate["edges"], touched)


def match_points_to_shapes(
    points: DataFrame,
    shapes: DataFrame,
    lng: str = "lng",
    lat: str = "lat",
    cell: float = DEFAULT_CELL_DEGREES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    only: Column | None = None,
) -> DataFrame:
    """Add ``matched_geoids``: the shapes strictly containing each point.

    Rows whose point is NULL, or lies in no covered cell, get an empty array;
    with ``only``, rows where it is not true are not tested (their cell key is
    NULL, so they pass the join untouched). The index is broadcast if its
    estimated size allows; otherwise both sides are shuffled by cell.
    """
    cells = cell_index(shapes, cell)
    if index_bytes(cells) <= max_broadcast_bytes:
        cells = F.broadcast(cells)
    px, py = F.col(lng), F.col(lat)
    cx, cy = F.floor(px / cell), F.floor(py / cell)
    if only is not None:
        cx, cy = F.when(only, cx), F.when(only, cy)
    keyed = points.withColumns({"_cx": cx, "_cy": cy})
    joined = keyed.join(
        cells.withColumnsRenamed({"cx": "_cx", "cy": "_cy"}),
        on=["_cx", "_cy"],
        how="left",
    )
    hits = F.filter(F.coalesce(F.col("candidates"), F.array()), lambda c: strictly_inside(c, px, py))
    return joined.withColumn("matched_geoids", F.transform(hits, lambda c: c["geoid"])).drop("_cx", "_cy", "candidates")
