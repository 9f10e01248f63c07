"""Customer segmentation: clustering, profiling, naming and tracking migration between segments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import mean_to_cents
from tillroll.operators import kmeans
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.joins import join_lookup
from tillroll.operators.kmeans import Centres
from tillroll.operators.projection import COMPONENTS, with_pca_coordinates
from tillroll.operators.ranking import add_row_numbers
from tillroll.operators.rfm import aggregate_monthly_orders, compute_rfm
from tillroll.operators.sampling import sample_per_group
from tillroll.operators.scaling import RfmScaler, standardise
from tillroll.partitioning import in_memory
from tillroll.schema import RFM_FEATURES, RFM_MEASURES, require_columns
from tillroll.settings import CLUSTERS, get_positive_int_conf
from tillroll.sources.tables import OutputFolder
from tillroll.workspace import checkpoint, stage

# Business names of the segments, from best to worst, and the recommended action for each.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AT_RISK = "At Risk"
RECOMMENDED_ACTIONS = {
    CHAMPIONS: "Retain & Reward",
    LOYAL: "Upsell & Cross-sell",
    AT_RISK: "Re-activate",
}
UNSEGMENTED = "Unsegmented"

# Centres are collected to the driver and compared with every customer, so fail fast if the labels are actually IDs.
MAX_CENTRES_SETTING = "spark.tillroll.maxCentres"
MAX_CENTRES = 10_000
SCATTER_SAMPLE_SIZE = 200
# A tighter convergence tolerance than usual, so that almost no customer ends up closer to another cluster's mean.
SEGMENTATION_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and fixed cluster centres that together assign any customer to a segment."""

    scaler: RfmScaler
    centres: Centres

    @classmethod
    def by_clustering(cls, rfm: DataFrame, k: int = CLUSTERS) -> "SegmentModel":
        """Fit segments with k-means; segment 0 has the highest spend."""
        scaler = RfmScaler.fit(rfm)
        clusterings = kmeans.fit_best_clusterings(
            scaler.transform(rfm), [k], tolerance=SEGMENTATION_TOLERANCE
        )
        return cls(
            scaler,
            (
                clusterings[max(clusterings)].numbered_by_spend()
                if clusterings
                else Centres.from_rows([])
            ),
        )

    @classmethod
    def from_labels(cls, rfm: DataFrame, labels: DataFrame) -> "SegmentModel":
        """Build a model from existing labels, using each segment's mean as its centre."""
        scaler = RfmScaler.fit(rfm)
        return cls(
            scaler,
            compute_segment_centres(
                get_labelled_customers(scaler.transform(rfm), labels)
            ),
        )

    def assign(self, rfm: DataFrame, output_col: str) -> DataFrame:
        """Add the scaled features, and the number of the nearest centre as ``output_col``."""
        return self.centres.assign(self.scaler.transform(rfm), output_col).drop(
            "distance"
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the ``scaler`` and ``centres`` tables."""
        folder.write_all(
            scaler=self.scaler.to_table(folder.spark),
            centres=self.centres.to_table(folder.spark),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "SegmentModel":
        """Load a model written by ``save``."""
        return cls(
            RfmScaler.from_table(folder.read("scaler")),
            Centres.from_rows(folder.read("centres").collect()),
        )


def build_segment_table(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the RFM, cluster and PCA coordinates of the customers that the model was fitted on."""
    projected = with_pca_coordinates(model.assign(rfm, "cluster_no"))
    return projected.select("customer_id", *RFM_MEASURES, "cluster_no", *COMPONENTS)


def with_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each customer's ``segment_no``, which is null for unlabelled customers."""
    require_columns(labels, "customer_id", "segment_no")
    return customers.join(
        labels.select(F.col("customer_id").cast("string"), "segment_no"),
        "customer_id",
        "left",
    )


def get_labelled_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``segment_no`` and drop unlabelled customers."""
    return with_labels(customers, labels).filter(F.col("segment_no").isNotNull())


def compute_segment_centres(customers: DataFrame) -> Centres:
    """Compute the mean feature vector for each non-null ``segment_no``."""
    means = (
        customers.groupBy("segment_no")
        .avg(*RFM_FEATURES)
        .filter(F.col("segment_no").isNotNull())
    )
    limit = get_positive_int_conf(
        customers.sparkSession, MAX_CENTRES_SETTING, MAX_CENTRES
    )
    if len(rows := means.take(limit + 1)) > limit:
        raise ValueError(
            f"there are more than {limit} segments; raise {MAX_CENTRES_SETTING} if that is intended"
        )
    return Centres.from_rows(rows)


def compute_profiles(customers: DataFrame, key: str) -> DataFrame:
    """Compute each group's size and mean unscaled RFM, rounded half to even to two decimal places."""
    require_columns(customers, key, *RFM_MEASURES)
    means = (
        mean_to_cents(F.sum(measure), F.count("*")).alias(f"mean_{measure}")
        for measure in RFM_MEASURES
    )
    return customers.groupBy(key).agg(F.count("*").alias("customers"), *means)


def assign_segment_names(scaled_rfm: DataFrame, key: str) -> DataFrame:
    """Return the score, business name and recommended action for each segment, for any number of segments.

    The score is the mean of scaled frequency plus monetary minus recency. The highest-scoring segment is named
    ``CHAMPIONS``, the lowest ``AT_RISK`` and all others ``LOYAL``.
    """
    recency, frequency, monetary = (F.avg(feature) for feature in RFM_FEATURES)
    scores = checkpoint(
        scaled_rfm.groupBy(key).agg(
            (frequency + monetary - recency).alias("segment_score")
        )
    )
    sort_key = F.struct(-F.round("segment_score", 12), key)
    best, worst = scores.agg(F.min_by(key, sort_key), F.max_by(key, sort_key)).first()
    segment_name = (
        F.when(F.col(key) == best, CHAMPIONS)
        .when(F.col(key) == worst, AT_RISK)
        .otherwise(LOYAL)
    )
    action_map = F.map_from_arrays(
        F.lit(list(RECOMMENDED_ACTIONS)), F.lit(list(RECOMMENDED_ACTIONS.values()))
    )
    return scores.withColumns(
        {"segment_name": segment_name, "advice": action_map[segment_name]}
    )


def with_segment_names(rfm: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labelled customers to the output of ``assign_segment_names``, scaling features over all customers."""
    labelled = get_labelled_customers(standardise(rfm), labels)
    return join_lookup(
        labelled, assign_segment_names(labelled, "segment_no"), "segment_no"
    )


def build_action_lists(clustered: DataFrame) -> DataFrame:
    """Add segment names and actions to scaled, clustered customers; ``place`` ranks them by spend within each name."""
    named = join_lookup(
        clustered.drop(*RFM_FEATURES),
        assign_segment_names(clustered, "cluster_no"),
        "cluster_no",
    )
    ranked, _ = add_row_numbers(
        named, ["segment_name", F.desc("monetary"), "customer_id"]
    )
    sizes = named.groupBy("segment_name").count().collect()
    segment_offset = sum(
        F.when(F.col("segment_name") > name, size).otherwise(0).cast("long")
        for name, size in sizes
    )
    rank = (F.col("place") - segment_offset).alias("place")
    return ranked.select(
        "customer_id",
        *RFM_MEASURES,
        "cluster_no",
        "segment_score",
        "segment_name",
        "advice",
        rank,
    )


def build_reactivation_list(customers: DataFrame) -> DataFrame:
    """Return at-risk customers ranked by descending monetary value."""
    at_risk = customers.filter(F.col("segment_name") == AT_RISK).select(
        "customer_id", *RFM_MEASURES, "last_seen"
    )
    return add_row_numbers(at_risk, [F.desc("monetary"), "customer_id"])[0]


def aggregate_monthly_by_segment(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate revenue, customers and orders by segment name and month; missing segments become ``UNSEGMENTED``."""
    orders = stage(aggregate_monthly_orders(lines))
    name_lookup = with_segment_names(compute_rfm(orders), labels).select(
        "customer_id", "segment_name"
    )
    return (
        join_lookup(filter_dated_lines(orders), name_lookup, "customer_id", "left")
        .groupBy(
            F.coalesce("segment_name", F.lit(UNSEGMENTED)).alias("segment_name"),
            "invoice_month",
        )
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("invoice_no").alias("total_orders"),
        )
    )


def count_segment_migrations(
    model: SegmentModel, rfm_before: DataFrame, rfm_after: DataFrame
) -> DataFrame:
    """Count customers per segment transition; 'none' means the customer had no positive net spend."""
    before = model.assign(rfm_before, "from_segment").select(
        "customer_id", F.col("from_segment").cast("string")
    )
    after = model.assign(rfm_after, "to_segment").select(
        "customer_id", F.col("to_segment").cast("string")
    )
    migrations = (
        before.join(after, "customer_id", "full")
        .drop("customer_id")
        .dropna(how="all")
        .fillna("none")
    )
    return migrations.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customers")
    )


def refit(scaled_rfm: DataFrame, labels: DataFrame) -> tuple[DataFrame, Centres]:
    """Warm-start k-means from the means of the labelled segments, so that segment numbers keep their meaning.

    Returns every customer's old and new segment, and the final centres.
    """
    customers = checkpoint(
        with_labels(scaled_rfm.select("customer_id", *RFM_FEATURES), labels)
    )
    with in_memory(customers):
        centres = compute_segment_centres(customers)
        history = list(
            kmeans.run_lloyd_iterations(
                customers, [centres.points] if centres.numbers else []
            )
        )
    if history:
        centres = Centres(centres.numbers, history[-1][0].means)
    assignments = centres.assign(customers, "new_segment").select(
        "customer_id",
        F.col("segment_no").alias("old_segment"),
        "new_segment",
        "distance",
        F.lit(len(history)).alias("rounds"),
    )
    return assignments.filter(F.lit(bool(centres.numbers))), centres


def sample_for_scatter_plot(
    scaled_rfm: DataFrame, labels: DataFrame, size: int = SCATTER_SAMPLE_SIZE
) -> DataFrame:
    """Randomly sample up to ``size`` customers per segment, with coordinates from a PCA fitted on all customers."""
    labelled = checkpoint(
        get_labelled_customers(
            with_pca_coordinates(scaled_rfm).select("customer_id", *COMPONENTS), labels
        )
    )
    segment_sizes = labelled.groupBy("segment_no").agg(
        F.count("*").alias("segment_size")
    )
    sampled = sample_per_group(labelled, "segment_no", size).join(
        segment_sizes, "segment_no"
    )
    return sampled.select("customer_id", "segment_no", "segment_size", *COMPONENTS)
