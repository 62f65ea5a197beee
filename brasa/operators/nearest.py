"""The nearest of many points for each of many places, however far away it is.

Points and places are each put into a pyramid of cells, sixteen to one of the next level. Both are
descended together from the top: a cell of places keeps those cells of points that can hold the
nearest point of any of its places, judging by the boxes around both, until a few of the smallest
cells are left to be looked at point by point. Crowded places thus share the way down, and a dense
cluster far away is one box most of the way and never meets a place as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.session import materialize

#: Side of the smallest cells in degrees; nine levels up, four cells cover the globe.
LEAF_DEGREES = 0.002
LEVELS = 9
#: Distances that differ by less count as equal.
TIE = 1e-9


def _distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _in_cells(points: DataFrame, side: str) -> DataFrame:
    """Distinct rows without nulls, with the smallest cell they lie in."""
    return points.dropna().distinct().withColumns({f"{side}_{i}": F.floor(F.col(c) / LEAF_DEGREES) for i, c in (("i", "x"), ("j", "y"))})


def _pyramid(located: DataFrame, side: str) -> list[DataFrame]:
    """For each level, the smallest cells first: cells, the cells above them, and the boxes around their points."""
    boxes = located.select(f"{side}_i", f"{side}_j", *[F.col(c).alias(f"{side}_{end}_{c}") for c in "xy" for end in ("low", "high")])
    levels = []
    for level in range(LEVELS):
        cell = [F.shiftright(f"{side}_{i}", 2 if level else 0).alias(f"{side}_{i}") for i in "ij"]
        boxes = materialize(boxes.groupBy(*cell).agg(*[
            f(f"{side}_{end}_{c}").alias(f"{side}_{end}_{c}") for c in "xy" for end, f in (("low", F.min), ("high", F.max))]), "nearest")
        levels.append(boxes.withColumns({f"{side}_above_{i}": F.shiftright(f"{side}_{i}", 2) for i in "ij"}))
    return levels


def nearest_label(places: DataFrame, points: DataFrame) -> DataFrame:
    """The distance from each place to its nearest point, and that point's label: (x, y, distance, label).

    `places` has columns x and y, `points` also label; rows with a null among them are left out, and
    repeated rows count once. Of several labels at the least distance the smallest is taken. Without
    points the result is empty.
    """
    here = materialize(_in_cells(places.select("x", "y"), "place"), "nearest")
    there = materialize(_in_cells(points.select("x", "y", "label"), "point"), "nearest")
    corners = F.array(F.lit(-1).cast("bigint"), F.lit(0).cast("bigint"))
    found = here.sparkSession.range(1)
    for name in ("place_above_i", "place_above_j", "point_above_i", "point_above_j"):
        found = found.select("*", F.explode(corners).alias(name))
    # Both bounds hold for every place in the one box and some point in the other.
    nearest = _distance(*[F.greatest(F.col(f"point_low_{c}") - F.col(f"place_high_{c}"), F.col(f"place_low_{c}") - F.col(f"point_high_{c}"), F.lit(0.0))
                          for c in "xy"])
    farthest = _distance(*[F.greatest(F.col(f"point_high_{c}") - F.col(f"place_low_{c}"), F.col(f"place_high_{c}") - F.col(f"point_low_{c}"))
                           for c in "xy"])
    # The cell above is named too, as the join has dealt the rows by it.
    cell = Window.partitionBy("place_above_i", "place_above_j", "place_i", "place_j")
    for place_boxes, point_boxes in reversed(list(zip(_pyramid(here, "place"), _pyramid(there, "point")))):
        pairs = found.join(point_boxes, ["point_above_i", "point_above_j"]).join(place_boxes, ["place_above_i", "place_above_j"])
        bounded = pairs.select("place_above_i", "place_above_j", "place_i", "place_j", "point_i", "point_j",
                               nearest.alias("nearest"), farthest.alias("farthest")).withColumn("best", F.min("farthest").over(cell))
        kept = materialize(bounded.where(F.col("nearest") <= F.col("best") + 2 * TIE).select(
            "place_i", "place_j", "point_i", "point_j"), "nearest")
        found = kept.toDF("place_above_i", "place_above_j", "point_above_i", "point_above_j")
    near = kept.join(there.withColumnsRenamed({"x": "px", "y": "py"}), ["point_i", "point_j"])
    place = ["place_i", "place_j", "x", "y"]
    measured = near.join(here, ["place_i", "place_j"]).groupBy(*place, "label").agg(
        F.min(_distance(F.col("px") - F.col("x"), F.col("py") - F.col("y"))).alias("distance"))
    closest = measured.withColumn("least", F.min("distance").over(Window.partitionBy(*place))).where(F.col("distance") <= F.col("least") + TIE)
    return closest.groupBy(*place).agg(F.min("distance").alias("distance"), F.min("label").alias("label")).select("x", "y", "distance", "label")
