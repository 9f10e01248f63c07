"""K-means on the RFM features, implemented as iterative grouped aggregations.

All runs, for all cluster counts, share one scan: each iteration reads the customers once and shuffles one partial sum
per task and centre. MLlib's ``KMeans`` would scan once per run, does not accept initial centres, and initialises
differently whenever the partitioning changes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.literals import array_literal
from tillroll.partitioning import (
    ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    repartition_deterministically,
    in_memory,
)
from tillroll.schema import RFM_FEATURES, require_columns
from tillroll.settings import SEED, validate_count, get_positive_int_conf
from tillroll.sources.tables import create_small_dataframe

STARTS = 10
MAX_ITERATIONS = 300
# A run has converged once the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
# Over-relaxation factor. Any value below 2 still lowers the cost in every iteration; this one saves about 40% of scans.
STRIDE = 1.8
# More runs use more partitions, but only up to this many tasks: beyond that, launch overhead outweighs the work.
MOST_SMALL_TASKS = 24

CENTRES_SCHEMA = "centre_no int, " + ", ".join(
    f"{feature} double" for feature in RFM_FEATURES
)


@dataclass(frozen=True)
class Centres:
    """Cluster centres in feature space, with one row of ``points`` for each ID in ``numbers`` (ascending)."""

    numbers: tuple[int, ...]
    points: np.ndarray

    def assign(self, scaled_df: DataFrame, output_col: str) -> DataFrame:
        """Add the nearest centre's ID as ``output_col`` and the ``distance`` to it. Ties go to the lowest ID."""
        if not self.numbers:
            return scaled_df.withColumns(
                {
                    output_col: F.lit(None).cast("int"),
                    "distance": F.lit(None).cast("double"),
                }
            )
        with_centres_df = scaled_df.withColumn(
            "centres", array_literal(self.points.ravel().tolist(), "double")
        )
        centre_id = array_literal(list(self.numbers), "int")[F.col("nearest")]
        return _with_nearest_centre(with_centres_df, len(self.numbers)).select(
            *scaled_df.columns,
            centre_id.alias(output_col),
            F.sqrt("squared_distance").alias("distance"),
        )

    def rows(self) -> list[tuple]:
        """Return the centres as rows matching ``CENTRES_SCHEMA``."""
        return [
            (centre_id, *point)
            for centre_id, point in zip(self.numbers, self.points.tolist(), strict=True)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre, for storage."""
        return create_small_dataframe(spark, self.rows(), CENTRES_SCHEMA)

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence]) -> "Centres":
        """Build centres from the output of ``rows()``, in any order."""
        rows = sorted(rows)
        return cls(
            tuple(row[0] for row in rows),
            np.array([row[1:] for row in rows]).reshape(-1, len(RFM_FEATURES)),
        )


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each customer to the nearest of ``centres``.

    ``cost`` is the sum of squared distances to the cluster ``means``. An empty cluster uses its centre as its mean.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    def numbered_by_spend(self) -> Centres:
        """Return the centres numbered from 0 in descending order of spend."""
        order = np.lexsort(-self.means.round(9).T)
        return Centres(tuple(range(len(order))), self.centres[order])


def fit_best_clusterings(
    scaled_df: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = STARTS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering of ``starts`` k-means++ runs for each cluster count. No cluster is empty.

    Cluster counts are capped at the number of distinct feature vectors.
    """
    validate_count("starts", starts, 1)
    for count in cluster_counts:
        validate_count("clusters", count, 2)
    require_columns(scaled_df, "customer_id", *RFM_FEATURES)
    points = scaled_df.select(
        F.xxhash64("customer_id", F.lit(seed)).alias("lot"), *RFM_FEATURES
    )
    results = {}
    with in_memory(_repartition_points(points, starts * len(cluster_counts))) as points:
        initial_centres = _sample_initial_centres(points, max(cluster_counts), starts)
        feasible_counts = sorted(
            {min(count, initial_centres.shape[1]) for count in cluster_counts} - {0}
        )
        # Initial centres are data points, so each run begins with no empty clusters. Keep its last such state.
        for states in run_lloyd_iterations(
            points,
            [
                centres[:count]
                for count in feasible_counts
                for centres in initial_centres
            ],
            tolerance,
            STRIDE,
        ):
            results |= {
                run: clustering
                for run, clustering in states.items()
                if clustering.sizes.all()
            }
    return {
        count: min(
            (result for result in results.values() if len(result.sizes) == count),
            key=lambda result: result.cost,
        )
        for count in feasible_counts
    }


def run_lloyd_iterations(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    relaxation: float = 1.0,
) -> Iterator[dict[int, Clustering]]:
    """Run Lloyd's algorithm from each set of initial centres, yielding the active runs' clusterings per iteration.

    When consecutive updates point in the same direction, the step towards the means is scaled by ``relaxation``.
    """
    active_runs = dict(enumerate(starts))
    previous_steps = dict.fromkeys(active_runs, 0.0)
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            return
        clusterings = dict(
            zip(active_runs, _cluster(points, list(active_runs.values())), strict=True)
        )
        yield clusterings
        active_runs = {}
        for run, clustering in clusterings.items():
            step = clustering.means - clustering.centres
            if np.square(step).sum() > tolerance:
                same_direction = (step * previous_steps[run]).sum() > 0
                active_runs[run] = (
                    clustering.centres + relaxation * step
                    if same_direction
                    else clustering.means
                )
                previous_steps[run] = step


def _repartition_points(points: DataFrame, starts: int) -> DataFrame:
    row_count = points.count()
    rows_per_task = get_positive_int_conf(
        points.sparkSession, ROWS_PER_TASK_SETTING, ROWS_PER_TASK
    )
    return repartition_deterministically(
        points,
        max(row_count, min(row_count * starts, MOST_SMALL_TASKS * rows_per_task)),
        "lot",
    )


def _cluster(points: DataFrame, starts: Sequence[np.ndarray]) -> list[Clustering]:
    stats_df = (
        _assign_nearest_per_start(points, starts)
        .groupBy("start", "nearest")
        .agg(
            F.count("*"),
            F.sum("squared_distance"),
            *(F.avg(feature) for feature in RFM_FEATURES),
        )
    )
    sizes = [np.zeros(len(centres), dtype=np.int64) for centres in starts]
    means = [centres.copy() for centres in starts]
    costs = np.zeros(len(starts))
    for run, nearest, size, squared_distance, *mean in sorted(stats_df.collect()):
        sizes[run][nearest], means[run][nearest] = size, mean
        costs[run] += (
            squared_distance - size * np.square(starts[run][nearest] - mean).sum()
        )
    return [
        Clustering(*fields)
        for fields in zip(starts, sizes, means, costs.clip(0).tolist(), strict=True)
    ]


def _sample_initial_centres(points: DataFrame, count: int, starts: int) -> np.ndarray:
    """Return k-means++ initial centres indexed by (run, centre, feature), with fewer if distinct points run out.

    Each customer gets an exponentially distributed sampling key from a hash of their ID, with the squared distance
    to the nearest chosen centre as its rate. Taking the minimum key gives a weighted sample that needs only an
    aggregation and is independent of row order.
    """
    initial_centres = np.empty((starts, 0, len(RFM_FEATURES)))
    for step in range(count):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("lot", "start", F.lit(step)), 11) + 1
        ) / float(2**53)
        rate = F.coalesce("squared_distance", F.lit(1.0))
        sampled_rows = (
            _assign_nearest_per_start(points, initial_centres)
            .withColumn("wait", F.try_divide(-F.log(uniform), rate))
            .groupBy("start")
            .agg(*(F.min_by(feature, "wait") for feature in RFM_FEATURES))
            .dropna()
            .collect()
        )
        if len(sampled_rows) < starts:
            break
        initial_centres = np.concatenate(
            [initial_centres, [[row[1:]] for row in sorted(sampled_rows)]], axis=1
        )
    return initial_centres


def _assign_nearest_per_start(
    points: DataFrame, starts: Sequence[np.ndarray]
) -> DataFrame:
    all_centres = array_literal(
        [centres.ravel().tolist() for centres in starts], "array<double>"
    )
    with_centres_df = points.select(
        "*", F.posexplode(all_centres).alias("start", "centres")
    )
    return _with_nearest_centre(with_centres_df, max(1, *map(len, starts)))


def _with_nearest_centre(points: DataFrame, max_centres: int) -> DataFrame:
    """Add the index of the ``nearest`` centre in the flattened ``centres`` array and the ``squared_distance`` to it."""

    def build_squared_distance_sql(centre_index: int) -> str:
        offset = centre_index * len(RFM_FEATURES)
        diffs = (
            f"({feature} - get(centres, {offset + axis}))"
            for axis, feature in enumerate(RFM_FEATURES)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    # Unroll the expression per centre because higher-order functions do not support codegen.
    distances_sql = ", ".join(map(build_squared_distance_sql, range(max_centres)))
    return points.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        "*",
        "array_min(distances) AS squared_distance",
        "int(array_position(distances, array_min(distances)) - 1) AS nearest",
    )
