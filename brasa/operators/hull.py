"""Convex hulls of large groups of points.

Only the lowest and the highest point of each column of a group can be corners, and the corners of
a whole are among those of its parts. So a group is first thinned to two points a column, then cut
into slabs, each a short list, and only the slabs' corners meet in one row.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of points in a slab.
SLAB = 4096
_POINTS = T.ArrayType(T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())]))


def corners(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the convex hull, counter-clockwise from the least point.

    Points on a side are no corners: points on one line have two, a single point is one itself.
    """
    points = sorted(set(points))

    def chain(ordered: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        kept: list[tuple[int, int]] = []
        for x, y in ordered:
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                kept.pop()
            kept.append((x, y))
        return kept

    return chain(points)[:-1] + chain(reversed(points))[:-1] or points


@F.arrow_udf(_POINTS)
def _corners(groups: pa.Array) -> pa.Array:
    found = [[{"x": x, "y": y} for x, y in corners((p["x"], p["y"]) for p in group.as_py())] for group in groups]
    return pa.array(found, pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))


def convex_hulls(points: DataFrame, group: str) -> DataFrame:
    """(group, corners): the hull of each group's points, as in `corners`. `x` and `y` are bigints, never null."""
    columns = points.groupBy(group, "x").agg(F.min("y").alias("low"), F.max("y").alias("high"))
    ends = F.array(F.struct("x", F.col("low").alias("y")), F.struct("x", F.col("high").alias("y")))
    slabs = columns.groupBy(group, F.floor(F.col("x") / SLAB).alias("slab")).agg(F.flatten(F.collect_list(ends)).alias("points"))
    parts = slabs.select(group, _corners("points").alias("part"))
    return parts.groupBy(group).agg(F.flatten(F.collect_list("part")).alias("points")).select(group, _corners("points").alias("corners"))
