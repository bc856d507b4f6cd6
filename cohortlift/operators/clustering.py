"""Segment model: nearest-centre assignment, k-means fits and fit quality.

A segment model is a handful of centres (k rows of seven numbers), so centres
are pulled to the driver and compiled into column expressions. Assigning a
customer is then a narrow projection inside whole-stage codegen: no join, no
shuffle, and nothing that grows with the data leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[tuple[int, list[float]]]


def collect_centres(centres: DataFrame, cols: Sequence[str], label_col: str = "cluster") -> Centres:
    """Centres of a model table as ``[(label, vector)]`` in label order.

    A model table has one row per segment, so this collects at most k rows.
    """
    rows = centres.select(label_col, *cols).orderBy(label_col).collect()
    return [(int(r[0]), [float(v) for v in r[1:]]) for r in rows]


def _double(v: float) -> str:
    """A double literal in SQL text that parses back to exactly ``v``."""
    v = float(v)
    if math.isfinite(v):
        return f"({v!r}D)"
    return f"CAST('{v}' AS DOUBLE)"


def _distance_sql(cols: Sequence[str], vector: Sequence[float]) -> str:
    terms = [f"(`{c}` - {_double(v)}) * (`{c}` - {_double(v)})" for c, v in zip(cols, vector, strict=True)]
    return f"sqrt({' + '.join(terms)})"


def _items_sql(cols: Sequence[str], centres: Centres) -> str:
    items = [
        f"named_struct('distance', {_distance_sql(cols, vec)}, 'cluster', {int(label)})" for label, vec in centres
    ]
    return f"array({', '.join(items)})"


# The expressions are written as one SQL text each: a model with k centres
# and d features is k * d terms, and building them as a single parsed
# expression costs one call instead of several per term.


def distance_to(cols: Sequence[str], vector: Sequence[float]) -> Column:
    """Euclidean distance from the row's ``cols`` to a fixed vector."""
    return F.expr(_distance_sql(cols, vector))


def _ranked(cols: Sequence[str], centres: Centres) -> Column:
    """Array of ``struct(distance, cluster)`` sorted nearest first, ties by label."""
    return F.expr(f"array_sort({_items_sql(cols, centres)})")


def nearest_label(cols: Sequence[str], centres: Centres) -> Column:
    """Label of the nearest centre; equal distances go to the lower label."""
    return F.expr(f"array_min({_items_sql(cols, centres)}).cluster")


def centre_distances(
    df: DataFrame, cols: Sequence[str], centres: Centres, id_col: str = "customer_request_id"
) -> DataFrame:
    """One row per row of ``df`` and centre: ``cluster``, ``distance``, ``rank_no``.

    ``rank_no`` is 1 for the nearest centre; equal distances rank the lower
    label first, which makes rank 1 the assigned segment.
    """
    return df.select(id_col, F.posexplode(_ranked(cols, centres)).alias("pos", "item")).select(
        id_col,
        F.col("item.cluster").cast("int").alias("cluster"),
        F.col("item.distance").alias("distance"),
        (F.col("pos") + 1).cast("int").alias("rank_no"),
    )


@dataclass
class KMeansResult:
    """Outcome of a multi-start k-means fit."""

    centres: Centres
    best_start: int
    starts: list[dict] = field(default_factory=list)


def relabel_by_centre(centres: list[list[float]]) -> Centres:
    """Label centres 0..k-1 in lexicographic order of their coordinates.

    k-means labels are arbitrary; sorting makes repeated fits of the same data
    agree on which segment is which.
    """
    order = sorted(range(len(centres)), key=lambda j: tuple(centres[j]))
    return [(new, [float(v) for v in centres[old]]) for new, old in enumerate(order)]


def fit_kmeans(
    points: DataFrame,
    cols: Sequence[str],
    k: int = 5,
    seed: int = 42,
    starts: int = 10,
    max_iter: int = 10_000,
    tol: float = 1e-9,
    parallel_starts: int | None = None,
    rows_per_partition: int = 100_000,
    rows: int | None = None,
) -> KMeansResult:
    """Fit k-means ``starts`` times (seeds ``seed`` .. ``seed + starts - 1``).

    Keeps the start with the lowest within-cluster sum of squares, the first
    one on a tie. Each start runs MLlib's distributed Lloyd iterations until no
    centre moves by more than ``tol``, which on real data means no label
    changes; a start that needs more than ``max_iter`` iterations is an error.
    Starts run concurrently as independent Spark jobs over the same
    cached vectors; a start's result does not depend on the others.

    Each Lloyd iteration is one Spark job, so on small inputs job latency, not
    data, dominates: the vectors are spread over ``ceil(rows /
    rows_per_partition)`` partitions, enough to parallelise a large population
    and few enough that a small one is not cut into empty tasks.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(points).select("features")
    if rows is not None:
        vectors = vectors.repartition(max(1, math.ceil(rows / rows_per_partition)))
    vectors = vectors.persist()
    try:

        def one(i: int):
            km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="p")
            model = km.fit(vectors)
            return i, model

        with ThreadPoolExecutor(max_workers=max(1, parallel_starts or starts)) as pool:
            fitted = list(pool.map(one, range(starts)))
    finally:
        vectors.unpersist()
    records = []
    for i, model in fitted:
        summary = model.summary
        if summary.numIter >= max_iter:
            raise RuntimeError(f"k-means start {i} has not converged after {max_iter} iterations; raise max_iter")
        records.append(
            {
                "start": i,
                "seed": seed + i,
                "cost": float(summary.trainingCost),
                "iterations": int(summary.numIter),
                "clusters": len(model.clusterCenters()),
                "model": model,
            }
        )
    best = min(records, key=lambda r: (r["cost"], r["start"]))
    centres = relabel_by_centre([list(map(float, c)) for c in best["model"].clusterCenters()])
    for r in records:
        r["kept"] = r["start"] == best["start"]
        r.pop("model")
    return KMeansResult(centres=centres, best_start=best["start"], starts=records)


def lloyd_refit(
    points: DataFrame,
    cols: Sequence[str],
    initial: Centres,
    max_rounds: int = 300,
) -> tuple[Centres, int]:
    """Lloyd iterations from given labelled centres, labels kept.

    Each round assigns every point to its nearest centre (ties to the lower
    label) and moves each centre to the mean of its points; a centre without
    points stays put. Rounds stop when no point changes label. One round is one
    distributed aggregation whose result is k rows; the centres travel with the
    round's plan as constants.

    Returns the final centres and the number of rounds run.
    """
    centres = [(label, list(vec)) for label, vec in initial]
    previous: Centres | None = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        label = nearest_label(cols, centres)
        before = nearest_label(cols, previous) if previous is not None else F.lit(-1)
        stats = (
            points.select(label.alias("_c"), before.alias("_p"), *cols)
            .groupBy("_c")
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("_c") != F.col("_p")).alias("_changed"),
                *[F.avg(c).alias(c) for c in cols],
            )
            .collect()
        )
        changed = sum(r["_changed"] for r in stats)
        if previous is not None and changed == 0:
            break
        means = {int(r["_c"]): [float(r[c]) for c in cols] for r in stats}
        previous = centres
        centres = [(lab, means.get(lab, vec)) for lab, vec in centres]
    return centres, rounds


def cluster_fit_quality(
    z: DataFrame, labels: DataFrame, cols: Sequence[str], id_col: str = "customer_request_id"
) -> DataFrame:
    """Size, within-cluster sum of squares and mean distance per cluster.

    The centre of a cluster is the mean of its rows. Centres are one row per
    cluster label, so the join back is a broadcast of a label-sized table.
    """
    joined = z.join(labels.select(id_col, "cluster"), id_col, "inner")
    centres = joined.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    with_centre = joined.join(F.broadcast(centres), "cluster")
    sq = None
    for c in cols:
        term = (F.col(c) - F.col(f"_m_{c}")) * (F.col(c) - F.col(f"_m_{c}"))
        sq = term if sq is None else sq + term
    return (
        with_centre.withColumn("_sq", sq)
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_sq").alias("within_ss"),
            F.avg(F.sqrt("_sq")).alias("mean_distance"),
        )
        .select(F.col("cluster").cast("int"), "customers", "within_ss", "mean_distance")
    )


def profile_drift(labelled: DataFrame, profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each segment's current feature means against its stored profile: one row per segment and feature.

    ``difference_in_sd`` is in standard deviations over all customers, null for
    a constant feature. A segment without customers has no current means.
    """
    spread = labelled.agg(*[F.stddev_pop(c).alias(f"sd_{c}") for c in features]).first()
    means = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"now_{c}") for c in features]
    )
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.coalesce("customers", F.lit(0)).alias("customers"),
            F.col(c).cast("double").alias("stored_mean"),
            F.col(f"now_{c}").alias("refitted_mean"),
            (F.col(f"now_{c}") - F.col(c)).alias("difference"),
            ((F.col(f"now_{c}") - F.col(c)) / F.lit(spread[f"sd_{c}"] or None).cast("double")).alias("difference_in_sd"),
        )
        for c in features
    ]
    both = profiles.select(F.col("cluster").cast("int"), *features).join(means, "cluster", "left")
    return both.select("cluster", F.inline(F.array(*rows)))
