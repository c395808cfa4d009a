"""K-means clustering of pump readings into operating regimes, such as normal operation, wear and standstill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_finite, bounded_mean
from fieldmarts.ml.cells import fixed_layout, weighted_cells
from fieldmarts.ml.regression import FEATURES
from fieldmarts.operators.sampling import SEED
from fieldmarts.operators.statistics import compute_summary_stats
from fieldmarts.schemas import PUMP_MEASURES, PUMP_SENSORS
from fieldmarts.session import map_in_parallel
from fieldmarts.sources.tables import Source, read_table

NUM_REGIMES = 4
KMEANS_RUNS = 4

# The width of a grid cell, in standard deviations.
GRID_STEP = 0.5

# Clustering has converged once at most this fraction of readings would be reassigned to another cluster.
REASSIGNMENT_TOLERANCE = 0.01

Point = tuple[float, ...]


def operating_regimes(
    readings_df: DataFrame, num_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Return each complete reading's regime, numbered by ascending vibration, and its distance to the regime mean."""
    complete_df = readings_df.where(all_finite(PUMP_MEASURES))
    feature_stats = compute_summary_stats(complete_df, PUMP_MEASURES)
    points_df = complete_df.withColumns(
        {name: F.zeroifnull(stats.z(name)) for name, stats in feature_stats.items()}
    )
    centres = means = [(0.0,) * len(PUMP_MEASURES)]
    if feature_stats[PUMP_MEASURES[0]].count:
        centres, means = _refine_centres(
            points_df, _initial_centres(points_df, num_regimes), num_regimes
        )
    cluster_order = sorted(range(len(means)), key=lambda index: means[index])
    nearest = F.col("nearest")
    return points_df.withColumn("nearest", _nearest(centres)).select(
        "id",
        "pump_id",
        "ts",
        F.lit([cluster_order.index(index) for index in range(len(means))])[
            nearest
        ].alias("regime"),
        F.sqrt(_squared_distances(means)[nearest]).alias("centre_distance"),
    )


def pump_operating_regimes(
    spark: SparkSession, source: Source, num_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Cluster the pump readings into operating regimes by their four standardised measures."""
    return operating_regimes(read_table(spark, source, PUMP_SENSORS), num_regimes)


def _initial_centres(points_df: DataFrame, num_regimes: int) -> list[Point]:
    """Return the best centres from several k-means runs, using weighted grid cells to avoid repeated table scans."""
    cell_exprs = {
        f"{name}_cell": F.floor(F.col(name) / GRID_STEP) for name in PUMP_MEASURES
    }
    cell_mean = F.array(*map(F.avg, PUMP_MEASURES)).alias("middle")
    cells_df = weighted_cells(
        points_df.withColumns(cell_exprs), list(cell_exprs), cell_mean
    )
    with fixed_layout(
        cells_df.withColumn(FEATURES, array_to_vector("middle")), list(cell_exprs)
    ) as train_df:

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_regimes, weightCol="weight", seed=seed, tol=0.02).fit(
                train_df
            )

        models = map_in_parallel(
            points_df.sparkSession, fit_kmeans, range(SEED, SEED + KMEANS_RUNS)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _refine_centres(
    points_df: DataFrame, centres: list[Point], num_regimes: int
) -> tuple[list[Point], list[Point]]:
    """Refine the centres until the clusters are stable and non-empty, and return them with the actual cluster means.

    Runs k-means iterations on the full dataset. If there are too few clusters, such as when nearly all points
    fall in one grid cell, the point farthest from its nearest mean seeds a new cluster.
    """
    while True:
        cluster_rows = (
            points_df.groupBy(_nearest(centres))
            .agg(*map(bounded_mean, PUMP_MEASURES))
            .collect()
        )
        means = [tuple(row[1:]) for row in sorted(cluster_rows)]
        farthest, reassignment_rate = points_df.agg(
            F.max(F.struct(F.array_min(_squared_distances(means)), *PUMP_MEASURES)),
            F.avg((_nearest(centres) != _nearest(means)).cast("int")),
        ).collect()[0]
        if len(means) < num_regimes and farthest[0] > 0:
            centres = [*means, tuple(farthest[1:])]
        elif len(means) < len(centres) or reassignment_rate > REASSIGNMENT_TOLERANCE:
            centres = means
        else:
            return centres, means


def _squared_distances(centres: Sequence[Point]) -> Column:
    def squared_distance(centre: Point) -> Column:
        offsets = [
            F.col(name) - coordinate for name, coordinate in zip(PUMP_MEASURES, centre)
        ]
        return sum(offset * offset for offset in offsets)

    return F.array(*map(squared_distance, centres))


def _nearest(centres: Sequence[Point]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
