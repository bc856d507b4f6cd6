"""Fit k-means for several numbers of segments at once and score each.

Every start of every fit moves its centres in the same pass over the customers,
so a round costs one pass however many fits are still moving. Only sums per
centre reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Customers from whom the first centres are chosen.
SEED_ROWS = 10_000
#: Centres that move less than this don't change any label.
STILL = 1e-11
ROWS = 4096


class Fit(NamedTuple):
    """Where a fit came to rest: its centres, with sums over the customers of each."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float
    separation: float


def spread_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the points, each chosen with a chance that grows with its squared distance from those before."""
    rng = np.random.default_rng(seed)
    chosen = [points[rng.integers(len(points))]]
    far = ((points - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k and far.sum() > 0:
        chosen.append(points[rng.choice(len(points), p=far / far.sum())])
        far = np.minimum(far, ((points - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def gather(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre: its number of points and the sum of each coordinate."""
    # The squared distance less the point's own square, which is the same for every centre.
    label = (points @ (-2 * centres.T) + (centres**2).sum(axis=1)).argmin(axis=1)
    columns = np.column_stack((np.ones(len(points)), points))
    return (label == np.arange(len(centres))[:, None]).astype(float) @ columns


def measure(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre: its number of points, their cost and separation, and the sum of each coordinate."""
    apart = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    label = apart.argmin(axis=1)
    near = apart[np.arange(len(points)), label]
    separation = np.zeros(len(points))
    if len(centres) > 1:
        other = np.sqrt(np.partition(apart, 1, axis=1)[:, 1])
        np.divide(other - np.sqrt(near), other, out=separation, where=other > 0)
    columns = np.column_stack((np.ones(len(points)), near, separation, points))
    return (label == np.arange(len(centres))[:, None]).astype(float) @ columns


def _one_round(
    points: DataFrame,
    cols: Sequence[str],
    moving: dict[int, np.ndarray],
    look: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """``look`` (``gather`` or ``measure``) of every fit over all points."""
    width = look(np.zeros((1, len(cols))), np.zeros((1, len(cols)))).shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {fit: np.zeros((len(centres), width)) for fit, centres in moving.items()}
        for batch in batches:
            rows = np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in cols])
            for at in range(0, len(rows), ROWS):
                for fit, centres in moving.items():
                    sums[fit] += look(rows[at : at + ROWS], centres)
        found = [(fit, k, *row) for fit, own in sums.items() for k, row in enumerate(own.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], schema=arrow)

    arrow = pa.schema([("fit", pa.int64()), ("centre", pa.int64()), *((f"s{i}", pa.float64()) for i in range(width))])
    schema = "fit long, centre long, " + ", ".join(f"s{i} double" for i in range(width))
    sums = points.select(*cols).mapInArrow(run, schema).groupBy("fit", "centre")
    rows = sums.agg(*[F.sum(f"s{i}") for i in range(width)]).orderBy("fit", "centre").collect()
    return {fit: np.array([row[2:] for row in rows if row[0] == fit]) for fit in moving}


def fit_all(points: DataFrame, cols: Sequence[str], counts: Sequence[int], seed: int, starts: int) -> dict[int, Fit]:
    """The cheapest of ``starts`` fits for each number of segments; centres that lose all points are dropped."""
    few = points.select(*cols).orderBy(F.xxhash64(*cols), *cols).limit(SEED_ROWS).toPandas().to_numpy(float)
    if not len(few):
        return {}
    fits = [(k, start) for k in counts for start in range(starts)]
    moving = {i: spread_centres(few, k, seed + start) for i, (k, start) in enumerate(fits)}
    still: dict[int, np.ndarray] = {}
    while moving:
        for i, sums in _one_round(points, cols, moving, gather).items():
            sizes = sums[:, 0]
            used = sizes > 0
            means = sums[used, 1:] / sizes[used, None]
            if used.all() and np.abs(means - moving[i]).max() <= STILL:
                del moving[i]
                still[i] = means
            else:
                moving[i] = means
    # Costs and separation take longer than moving a centre, and only count where a fit came to rest.
    rest = {
        i: Fit(still[i], sums[:, 0], sums[:, 1].sum(), sums[:, 2].sum() / sums[:, 0].sum())
        for i, sums in _one_round(points, cols, still, measure).items()
    }
    return {k: min((rest[i] for i, fit in enumerate(fits) if fit[0] == k), key=lambda fit: fit.cost) for k in counts}


def segment_count_scores(points: DataFrame, cols: Sequence[str], counts: Sequence[int], seed: int, starts: int) -> DataFrame:
    """How well each number of segments suits the points, one row per number.

    ``explained`` is the share of the points' squared length that the centres
    account for; ``separation`` the mean of how much nearer a point is to its own
    centre than to the next one (0 to 1). Both are null where they have no meaning.
    No points give no rows.
    """
    rows = []
    for k, fit in fit_all(points, cols, counts, seed, starts).items():
        # Around their means, squares add up: those of the centres and the cost.
        total = fit.cost + float((fit.sizes[:, None] * fit.centres**2).sum())
        explained = float(1 - fit.cost / total) if total else None
        separation = float(fit.separation) if len(fit.centres) > 1 else None
        rows.append((k, len(fit.centres), int(fit.sizes.min()), float(fit.cost), explained, separation))
    schema = "k int, clusters int, smallest long, cost double, explained double, separation double"
    return points.sparkSession.createDataFrame(rows, schema)
