"""Groups of points linked by closeness in every coordinate, however many crowd into one place.

Points are dealt into cells whose sides are the link distances, so all points of a cell are linked
and only neighbouring cells remain to be compared. Whether two cells hold a linked pair depends on
few of their points: those that no other point of the cell beats in every coordinate in which the
cells differ (the Pareto front towards the neighbour). Tasks reduce their points to such fronts
before anything is shuffled, and no pairs of points become rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.operators.graph import connected_components
from brasa.session import materialize

_CELL = ["cell_0", "cell_1", "cell_2"]
_FRONT = ["a", "b", "upper", "v_0", "v_1", "v_2"]
_ROWS_AT_ONCE = 200_000
_PARTS = 8
_BLOCK = 8


def _front(points: np.ndarray) -> np.ndarray:
    """The points that no other one equals or exceeds in all coordinates; of equal ones, one."""
    points = points[np.argsort(-points.sum(axis=1), kind="stable")]
    at = 0
    while at < len(points):
        kept = ~(points <= points[at]).all(axis=1)
        kept[at] = True
        points, at = points[kept], int(kept[:at].sum()) + 1
    return points


def _fronts_of(table: pa.Table) -> pa.Table:
    """The front of each (a, b, upper) in the table."""
    keys = np.column_stack([table.column(k).to_numpy() for k in _FRONT[:3]])
    values = np.column_stack([table.column(k).to_numpy() for k in _FRONT[3:]])
    order = np.lexsort(keys.T)
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    fronts = [part if len(part) == 1 else _front(part) for part in np.split(values, starts[1:])]
    counts = list(map(len, fronts))
    return pa.table([*(pa.array(np.repeat(column[starts], counts)) for column in keys.T),
                     *(pa.array(column) for column in np.concatenate(fronts).T)], names=_FRONT)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fronts over as many rows as fit in memory; what is left of them counts with the next ones."""
    held, rows = [], 0
    for batch in batches:
        # Named anew, as Spark's batches may declare columns without nulls, which reduced tables do not.
        held.append(pa.table(batch.columns, names=_FRONT))
        rows += batch.num_rows
        if rows >= _ROWS_AT_ONCE:
            held = [_fronts_of(pa.concat_tables(held))]
            rows = held[0].num_rows
            if rows > _ROWS_AT_ONCE // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if rows:
        yield from _fronts_of(pa.concat_tables(held)).to_batches()


def _within(a: Column, b: Column, reach: float) -> Column:
    # Coordinates are turned so that larger means closer to the other cell: a + b is minus the gap.
    return a + b >= -reach


def neighbouring_cells(cells: DataFrame, place: Sequence[str]) -> DataFrame:
    """Each pair of different cells `a` and `b` that are at most one step apart in all three columns of `place`, once.

    `step_0` to `step_2` lead from a to b. Cells meet in blocks of `_BLOCK` cells a side, which also hold
    the first cells of the next block, so that few cells are sent twice. `cells` has one row per cell.
    """
    spread = cells
    for i, c in enumerate(place):
        own = F.floor(F.col(c) / _BLOCK)
        spread = spread.withColumn(f"block_{i}", F.explode(
            F.when(F.pmod(F.col(c), F.lit(_BLOCK)) == 0, F.array(own, own - 1)).otherwise(F.array(own))))
    steps = [F.col(f"b.{c}") - F.col(f"a.{c}") for c in place]
    later = (steps[0] > 0) | ((steps[0] == 0) & ((steps[1] > 0) | ((steps[1] == 0) & (steps[2] > 0))))
    met = [F.col(f"a.block_{i}") == F.col(f"b.block_{i}") for i in range(3)]
    # Two cells may share several blocks. The one that starts last before both of them counts.
    counts = [F.col(f"a.block_{i}") == F.floor(F.least(f"a.{c}", f"b.{c}") / _BLOCK) for i, c in enumerate(place)]
    pairs = spread.alias("a").join(spread.alias("b"), [*met, later, *[F.abs(s) <= 1 for s in steps], *counts])
    return pairs.withColumns({f"step_{i}": s for i, s in enumerate(steps)})


def linked_groups(points: DataFrame, node: str, coordinates: Sequence[Column], reach: Sequence[float]) -> DataFrame:
    """`points` with `component`, the smallest `node` reachable by links.

    Two points are linked if they differ by at most `reach` in each of three coordinates, compared
    as doubles; none may be null. `node` is a bigint; rows may share one only if they are equal.
    Needs a stored table: it is read several times. In a cell all points count as linked, which holds
    for coordinates with fewer decimals than a double can tell apart (positions of 5 decimals).
    """
    placed = points.withColumns({f"x_{i}": c.cast("double") for i, c in enumerate(coordinates)}).withColumns(
        {cell: F.floor(coordinates[i].cast("double") / F.lit(float(reach[i]))) for i, cell in enumerate(_CELL)})
    bounds = [f(f"x_{i}").alias(f"{name}_{i}") for i in range(3) for name, f in (("low", F.min), ("high", F.max))]
    cells = materialize(placed.groupBy(*_CELL).agg(F.min(node).alias("hub"), *bounds), "linked_cells")

    pairs = neighbouring_cells(cells, _CELL)

    def best(side: str, i: int, sign: Column) -> Column:
        """The coordinate of a cell's point that is closest to the other cell."""
        return F.when(sign > 0, F.col(f"{side}.high_{i}")).when(sign < 0, -F.col(f"{side}.low_{i}")).otherwise(F.lit(0.0))

    for i in range(3):
        pairs = pairs.where(_within(best("a", i, F.col(f"step_{i}")), best("b", i, -F.col(f"step_{i}")), reach[i]))
    differing = sum((F.abs(f"step_{i}") for i in range(3)), F.lit(0))
    pairs = materialize(pairs.select(
        F.col("a.hub").alias("a"), F.col("b.hub").alias("b"), differing.alias("differing"), *[f"step_{i}" for i in range(3)],
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in _CELL],
        *[best("a", i, F.col(f"step_{i}")).alias(f"a_best_{i}") for i in range(3)],
        *[best("b", i, -F.col(f"step_{i}")).alias(f"b_best_{i}") for i in range(3)]), "linked_cells")
    # Cells that differ in one coordinate are linked if their closest points are.
    open_pairs = pairs.where("differing > 1")

    def side(own: str, other: str, sign: int) -> DataFrame:
        return open_pairs.select("a", "b", F.lit(int(own == "b")).alias("upper"), *[F.col(f"{own}_{c}").alias(c) for c in _CELL],
                                 *[(F.col(f"step_{i}") * sign).alias(f"sign_{i}") for i in range(3)],
                                 *[F.col(f"{other}_best_{i}").alias(f"best_{i}") for i in range(3)])

    facing = placed.select(*_CELL, "x_0", "x_1", "x_2").join(side("a", "b", 1).unionByName(side("b", "a", -1)), _CELL)
    facing = facing.select("a", "b", F.col("upper").cast("bigint").alias("upper"), *[f"best_{i}" for i in range(3)],
                           *[(F.col(f"x_{i}") * F.col(f"sign_{i}")).alias(f"v_{i}") for i in range(3)])
    for i in range(3):
        facing = facing.where(_within(F.col(f"v_{i}"), F.col(f"best_{i}"), reach[i]))
    schema = "a bigint, b bigint, upper bigint, v_0 double, v_1 double, v_2 double"
    fronts = facing.select(*_FRONT).mapInArrow(_reduce, schema)
    # Once more over the tasks' fronts, a hot pair of cells in several parts.
    dealt = fronts.repartition("a", "b", "upper", F.pmod(F.hash("v_0", "v_1", "v_2"), F.lit(_PARTS)))
    fronts = materialize(dealt.mapInArrow(_reduce, schema), "linked_cells")
    lower, upper = fronts.where("upper = 0").alias("l"), fronts.where("upper = 1").alias("u")
    close = [_within(F.col(f"l.v_{i}"), F.col(f"u.v_{i}"), reach[i]) for i in range(3)]
    found = lower.join(upper, [F.col("l.a") == F.col("u.a"), F.col("l.b") == F.col("u.b"), *close], "left_semi")

    links = pairs.where("differing = 1").select("a", "b").unionByName(found.select("a", "b"))
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = cells.select(*_CELL, "hub").join(groups.withColumnRenamed("node", "hub"), "hub", "left").select(
        *_CELL, F.coalesce("component", "hub").alias("component"))
    return placed.join(named, _CELL).select(*points.columns, "component")
