"""Approximate nearest neighbour search for low-dimensional data.

Points are sorted along several Z-order curves, each on a randomly rotated and shifted grid, and
every point is compared with those in a sliding window around it on each curve. The cost per point
is constant, regardless of data density or the number of duplicate points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import with_global_window

_KEY_BITS = 60
_STRETCH = 2_000


def _explode_grid_cells(
    coordinate_cols: Sequence[str], radius: float, num_cells: int, num_curves: int
) -> Column:
    """Explode a point into one row per curve with its grid cell indices, each in [0, `num_cells`)."""
    rng = np.random.default_rng(0)
    num_dims = len(coordinate_cols)
    scale = num_cells / (4 * radius)
    grid_exprs = []
    for curve in range(num_curves):
        rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
        fields = [f"'curve', {curve}"]
        for axis, shift in enumerate(rng.uniform(radius, 3 * radius, num_dims)):
            weights = zip(rotation[axis] * scale, coordinate_cols, strict=True)
            terms = [f"{weight:.17e} * {name}" for weight, name in weights]
            fields.append(
                f"'cell{axis}', floor({' + '.join(terms)} + {shift * scale:.17e})"
            )
        grid_exprs.append(f"named_struct({', '.join(fields)})")
    return F.inline(F.expr(f"array({', '.join(grid_exprs)})"))


def _interleave_bits(num_dims: int, bits: range) -> Column:
    """Interleave the given bits of all cell indices into a Z-order key."""

    def spread_bits(axis: int) -> Column:
        shift_exprs = [
            f"shiftleft(shiftright(cell{axis}, {bit}) & 1, {index * num_dims + axis})"
            for index, bit in enumerate(bits)
        ]
        return F.expr(" | ".join(shift_exprs))

    return sum(map(spread_bits, range(num_dims)))


def find_nearest_neighbours(
    points_df: DataFrame,
    coordinate_cols: Sequence[str],
    radius: float,
    count: int,
    num_curves: int = 8,
    half_window: int = 8,
) -> DataFrame:
    """Return the `count` approximate nearest neighbours of each `id`.

    Each row has the `neighbour` id, its exact `distance` and its rank as `position`. All points must
    lie within `radius` of the origin. Increasing `num_curves` or `half_window` (the number of rows
    compared on each side of a point) improves recall.
    """
    half_window = max(half_window, count)
    num_dims = len(coordinate_cols)
    bits_per_dim = _KEY_BITS // num_dims
    z_order_df = points_df.select(
        "*", _explode_grid_cells(coordinate_cols, radius, 4**bits_per_dim, num_curves)
    ).select(
        "curve",
        _interleave_bits(num_dims, range(bits_per_dim, 2 * bits_per_dim)).alias(
            "coarse"
        ),
        _interleave_bits(num_dims, range(bits_per_dim)).alias("fine"),
        "id",
        *coordinate_cols,
    )

    # Split each curve into segments overlapping by half_window, so no window frame spans two tasks.
    def segment_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / _STRETCH)

    candidate_window = (
        Window.partitionBy("curve", "stretch")
        .orderBy("position")
        .rowsBetween(-half_window, half_window)
    )
    candidates_df = (
        with_global_window(z_order_df, ["coarse", "fine", "id"], ["curve"])
        .withColumn(
            "stretch",
            F.explode(F.sequence(segment_id(-half_window), segment_id(half_window))),
        )
        .withColumn(
            "others",
            F.collect_list(F.struct("id", *coordinate_cols)).over(candidate_window),
        )
        .filter(F.col("stretch") == segment_id(0))
    )

    def score_candidate(candidate: Column) -> Column:
        deltas = [candidate[name] - F.col(name) for name in coordinate_cols]
        distance = F.sqrt(sum(delta * delta for delta in deltas))
        return F.struct(distance.alias("distance"), candidate["id"].alias("neighbour"))

    def take_nearest(matches: Column) -> Column:
        return F.slice(F.sort_array(matches), 1, count)

    other_points = F.filter("others", lambda candidate: candidate["id"] != F.col("id"))
    return (
        candidates_df.select(
            "id",
            take_nearest(F.transform(other_points, score_candidate)).alias("matches"),
        )
        .groupBy("id")
        .agg(
            take_nearest(F.array_distinct(F.flatten(F.collect_list("matches")))).alias(
                "matches"
            )
        )
        .select("id", F.posexplode("matches"))
        .select(
            "id", (F.col("pos") + 1).alias("position"), "col.neighbour", "col.distance"
        )
    )
