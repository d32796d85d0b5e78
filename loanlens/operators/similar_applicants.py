"""Default rate among the most similar other applicants.

Applicants are points in four dimensions. A tree of median cuts, fitted to a
sample, deals them into boxes with about equally many points; a box that is
still too full is dealt into several cells. A point looks for its neighbours in
its own cell first. Only cells whose box is nearer than the farthest of these
can hold nearer ones, and it visits just those. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import run_dir

FEATURES = ("ext_source_avg", "credit_to_income_ratio", "annuity_to_credit_ratio", "age_years")
NEIGHBOURS = 100
CELL_POINTS = 2048
SAMPLE_POINTS = 50_000  # for the cuts only; every point is indexed and searched for
MOST_CUTS = 13  # levels of the tree, at most 8,192 boxes
AT_ONCE = 512
POINT = "row long, user_id long, target long, place array<double>, cell long"
FOUND = "row long, squares array<double>, targets array<long>"
VISIT = "row long, user_id long, place array<double>, farthest double, cell long"


@dataclass
class Boxes:
    """A tree of cuts: node n has the children 2n and 2n + 1, and the last level are the boxes."""

    dimension: np.ndarray
    limit: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    cuts: int

    @classmethod
    def fit(cls, sample: np.ndarray, cuts: int) -> Boxes:
        """Cut the widest side of every box at the median of its sampled points."""
        nodes, width = 2 ** (cuts + 1), sample.shape[1]
        boxes = cls(np.zeros(nodes, np.int64), np.zeros(nodes), np.full((nodes, width), -np.inf),
                    np.full((nodes, width), np.inf), cuts)
        members = {1: sample}
        for node in range(1, 2 ** cuts):
            own = members.pop(node)
            side = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            limit = float(np.median(own[:, side])) if len(own) else 0.0
            boxes.dimension[node], boxes.limit[node] = side, limit
            upper = own[:, side] >= limit
            for child, part in ((2 * node, own[~upper]), (2 * node + 1, own[upper])):
                members[child] = part
                boxes.lowest[child], boxes.highest[child] = boxes.lowest[node], boxes.highest[node]
            boxes.highest[2 * node, side] = min(limit, boxes.highest[node, side])
            boxes.lowest[2 * node + 1, side] = max(limit, boxes.lowest[node, side])
        return boxes

    def of(self, places: np.ndarray) -> np.ndarray:
        """The box of every point."""
        node, rows = np.ones(len(places), np.int64), np.arange(len(places))
        for _ in range(self.cuts):
            node = 2 * node + (places[rows, self.dimension[node]] >= self.limit[node])
        return node

    def nearer_than(self, places: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a box whose squared distance is below the point's limit."""
        row, node = np.arange(len(places)), np.ones(len(places), np.int64)
        for level in range(self.cuts + 1):
            if level:
                row, node = np.concatenate([row, row]), np.concatenate([2 * node, 2 * node + 1])
            outside = np.maximum(np.maximum(self.lowest[node] - places[row], places[row] - self.highest[node]), 0)
            near = np.einsum("ij,ij->i", outside, outside) < squares[row]
            row, node = row[near], node[near]
        return row, node


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(frame.sparkSession, 'similar')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _places(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["place"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(askers: pa.Table, points: pa.Table, limit: np.ndarray) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Of every asker the nearest labelled points of others within its limit.

    Gives the squared distances and targets as lists, and the distance of the
    last one, infinite if there are too few.
    """
    known = points.filter(pa.array(np.isin(points["target"].fill_null(-1).to_numpy(), (0, 1))))
    places, users, targets = _places(known), known["user_id"].to_numpy(), known["target"].to_numpy()
    asking, own = _places(askers), askers["user_id"].to_numpy()
    many, farthest, squares, outcomes = [], [], [np.empty(0)], [np.empty(0, np.int64)]
    keep = min(NEIGHBOURS, len(places))
    for start in range(0, len(asking), AT_ONCE):
        part = slice(start, start + AT_ONCE)
        distance = np.zeros((len(asking[part]), len(places)))
        for side in range(asking.shape[1]):
            distance += (asking[part, side, None] - places[None, :, side]) ** 2
        distance[own[part, None] == users] = np.inf
        best = np.argpartition(distance, keep - 1, axis=1)[:, :keep] if keep else np.empty((len(distance), 0), np.int64)
        found = np.take_along_axis(distance, best, axis=1)
        within = found < limit[part, None]
        many.append(within.sum(axis=1))
        full = within.all(axis=1) if keep == NEIGHBOURS else np.zeros(len(found), bool)
        farthest.append(np.where(full, found.max(axis=1, initial=0), np.inf))
        squares.append(found[within])
        outcomes.append(targets[best][within])
    ends = pa.array(np.append(0, np.cumsum(np.concatenate(many))), pa.int32())
    return (pa.ListArray.from_arrays(ends, pa.array(np.concatenate(squares))),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(outcomes))), np.concatenate(farthest))


def _in_own_cell(cell: pa.Table) -> pa.Table:
    squares, targets, farthest = nearest(cell, cell, np.full(len(cell), np.inf))
    return pa.table({**{name: cell[name] for name in ("row", "user_id", "place", "cell")},
                     "farthest": pa.array(farthest), "squares": squares, "targets": targets})


def _in_visited_cell(visitors: pa.Table, cell: pa.Table) -> pa.Table:
    if not len(visitors):
        return pa.table({"row": pa.array([], pa.int64()), "squares": pa.array([], pa.list_(pa.float64())),
                         "targets": pa.array([], pa.list_(pa.int64()))})
    squares, targets, _ = nearest(visitors, cell, visitors["farthest"].to_numpy())
    return pa.table({"row": visitors["row"], "squares": squares, "targets": targets})


class Cells:
    """The boxes' cells: as many per box as keep each below ``CELL_POINTS``."""

    def __init__(self, boxes: Boxes, points: dict[int, int]):
        self.boxes = boxes
        self.parts = np.zeros(2 ** (boxes.cuts + 1), np.int64)
        for box, many in points.items():
            self.parts[box] = -(-many // CELL_POINTS)

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every point with its cell."""
        for batch in batches:
            if len(batch):
                box = self.boxes.of(_places(batch))
                cell = (box << 32) + batch["row"].to_numpy() % self.parts[box]
                yield batch.append_column("cell", pa.array(cell))

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every point once for each other cell that can hold nearer neighbours than it has."""
        for batch in batches:
            if len(batch):
                row, box = self.boxes.nearer_than(_places(batch), batch["farthest"].to_numpy())
                times = self.parts[box]
                first = np.repeat(np.cumsum(times) - times, times)
                row, cell = np.repeat(row, times), (np.repeat(box, times) << 32) + np.arange(times.sum()) - first
                other = cell != batch["cell"].to_numpy()[row]
                visitors = batch.drop_columns(["cell"]).take(pa.array(row[other]))
                yield visitors.append_column("cell", pa.array(cell[other]))


def scaled_points(applications: DataFrame) -> DataFrame:
    """Applications that have all four features, each in units of its standard deviation."""
    usable = F.col("user_id").isNotNull()
    for name in FEATURES:
        usable &= F.coalesce(F.abs(F.col(name)) < float("inf"), F.lit(False))  # NaN is larger than all numbers
    points = applications.where(usable).select("user_id", "target", *(F.col(name).cast("double") for name in FEATURES))
    spread = points.agg(*(F.stddev_pop(name).alias(name) for name in FEATURES)).first()
    place = F.array(*(F.col(name) / spread[name] for name in FEATURES if spread[name])).cast("array<double>")
    return points.select(F.monotonically_increasing_id().alias("row"), "user_id", "target", place.alias("place"))


def similar_applicant_default_rate(applications: DataFrame) -> DataFrame:
    """Every applicant's number of neighbours, the distance of the farthest, and their default rate.

    Neighbours are the 100 nearest applications of other applicants with a
    known outcome, or all of them if there are fewer. ``applications`` needs
    ``user_id``, ``target`` and the four features; rows that lack one are left
    out, and repeated rows count each time.
    """
    points = _stored(scaled_points(applications), "points")
    many = points.count()
    cuts = min(MOST_CUTS, int(np.ceil(np.log2(max(many / CELL_POINTS, 1)))))
    sampled = F.pmod(F.xxhash64("row"), F.lit(max(1, -(-many // SAMPLE_POINTS)))) == 0
    sample = np.array([row["place"] for row in points.where(sampled).select("place").collect()] or [[]])
    boxes = Boxes.fit(sample, cuts)

    def box_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(boxes.of(_places(batch)))], ["box"])

    sizes = points.select("place").mapInArrow(box_of, "box long").groupBy("box").count().collect()  # 8,192 rows at most
    cells = Cells(boxes, {row["box"]: row["count"] for row in sizes})
    placed = _stored(points.mapInArrow(cells.assign, POINT), "placed")
    own = _stored(placed.groupBy("cell").applyInArrow(_in_own_cell, f"{VISIT}, squares array<double>, targets array<long>"),
                  "own")
    visits = own.select("row", "user_id", "place", "farthest", "cell").mapInArrow(cells.visits, VISIT)
    others = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(_in_visited_cell, FOUND)
    found = own.select("row", "user_id", "squares", "targets").unionByName(others, allowMissingColumns=True)
    together = F.flatten(F.collect_list(F.arrays_zip("squares", "targets")))
    best = found.groupBy("row").agg(F.max("user_id").alias("user_id"),
                                    F.slice(F.sort_array(together), 1, NEIGHBOURS).alias("best"))
    neighbours = F.size("best")
    defaults = F.size(F.filter("best", lambda neighbour: neighbour["targets"] == 1))
    return best.select("user_id", neighbours.cast("long").alias("neighbours"),
                       F.when(neighbours > 0, F.sqrt(F.array_max("best.squares"))).alias("farthest_distance"),
                       F.when(neighbours > 0, defaults / neighbours).alias("neighbour_default_rate"))
