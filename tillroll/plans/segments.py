"""Jobs that segment customers with k-means or analyse the existing segments in ``segment_labels``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.operators import kmeans, segments
from tillroll.operators.incremental import compute_rfm_before_and_after
from tillroll.operators.scaling import RfmScaler, standardise
from tillroll.plans import inputs
from tillroll.plans.publishing import publish_segmentation
from tillroll.settings import CLUSTERS, validate_count
from tillroll.sources.tables import OutputFolder, read_table, create_small_dataframe

MOST_CLUSTERS = 8


def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster customers by scaled RFM and write the segments, their profiles, the plot coordinates and the model."""
    validate_count("clusters", clusters, 2)
    return publish_segmentation(
        inputs.load_rfm(spark, data_dir), OutputFolder(spark, output_dir), clusters
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster customers and return each cluster's size and mean RFM, in descending order of spend."""
    validate_count("clusters", clusters, 2)
    rfm = inputs.load_rfm(spark, data_dir)
    clustered_df = segments.SegmentModel.by_clustering(rfm, clusters).assign(
        rfm, "cluster_no"
    )
    return as_doubles(segments.compute_profiles(clustered_df, "cluster_no")).orderBy(
        "cluster_no"
    )


def named_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster customers, name the clusters and write an action list per name, highest-value customers first."""
    validate_count("clusters", clusters, 2)
    rfm = inputs.load_rfm(spark, data_dir)
    action_lists = segments.build_action_lists(
        segments.SegmentModel.by_clustering(rfm, clusters).assign(rfm, "cluster_no")
    )
    written_df = OutputFolder(spark, output_dir).write(
        "action_lists", as_doubles(action_lists), partition_by="segment_name"
    )
    return written_df.select(*action_lists.columns)


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_clusters: int = MOST_CLUSTERS,
) -> DataFrame:
    """Fit k-means for each k from 2 to ``most_clusters`` and report cost and cluster sizes to help choose k."""
    validate_count("most_clusters", most_clusters, 2)
    clusterings_by_k = kmeans.fit_best_clusterings(
        standardise(inputs.load_rfm(spark, data_dir)), range(2, most_clusters + 1)
    )
    clusterings_by_k.pop(1, None)
    centres = [
        (k, *centre)
        for k, clustering in clusterings_by_k.items()
        for centre in clustering.numbered_by_spend().rows()
    ]
    folder = OutputFolder(spark, output_dir)
    folder.write(
        "centres_by_k",
        create_small_dataframe(spark, centres, f"k int, {kmeans.CENTRES_SCHEMA}"),
    )
    return create_small_dataframe(
        spark,
        [
            (k, best.sizes.sum(), best.cost, best.sizes.min(), best.sizes.max())
            for k, best in clusterings_by_k.items()
        ],
        "k int, customers bigint, cost double, smallest_cluster bigint, largest_cluster bigint",
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each labelled segment's size and mean recency, frequency and spend."""
    labelled_df = segments.get_labelled_customers(
        inputs.load_rfm(spark, data_dir), inputs.load_segment_labels(spark, data_dir)
    )
    return as_doubles(segments.compute_profiles(labelled_df, "segment_no"))


def named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business segment name and recommended action for each labelled customer."""
    return _load_named_customers(spark, data_dir).select(
        "customer_id", "segment_no", "segment_score", "segment_name", "advice"
    )


def at_risk_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reactivation list of at-risk customers, highest value first."""
    customers = as_doubles(
        segments.build_reactivation_list(_load_named_customers(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).write("reactivation_list", customers)


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, customer count and order count for each named segment."""
    lines = inputs.load_cleaned_lines(spark, data_dir)
    return as_doubles(
        segments.aggregate_monthly_by_segment(
            lines, inputs.load_segment_labels(spark, data_dir)
        )
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer migrations between segments after adding the feed, with the scaler and centres held fixed."""
    rfm_before, rfm_after = compute_rfm_before_and_after(
        read_table(spark, data_dir, "invoice_lines"),
        read_table(spark, data_dir, "invoice_feed"),
    )
    return segments.count_segment_migrations(
        segments.SegmentModel.from_labels(
            rfm_before, inputs.load_segment_labels(spark, data_dir)
        ),
        rfm_before,
        rfm_after,
    )


def segment_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit k-means, initialised from the labelled segments to keep segment numbers stable, and save the model."""
    rfm = inputs.load_rfm(spark, data_dir)
    scaler = RfmScaler.fit(rfm)
    migrations, centres = segments.refit(
        scaler.transform(rfm), inputs.load_segment_labels(spark, data_dir)
    )
    segments.SegmentModel(scaler, centres).save(OutputFolder(spark, output_dir))
    return migrations


def segment_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = segments.SCATTER_SAMPLE_SIZE
) -> DataFrame:
    """Return a small sample of customers, stratified by segment, with scatter plot coordinates."""
    return segments.sample_for_scatter_plot(
        standardise(inputs.load_rfm(spark, data_dir)),
        inputs.load_segment_labels(spark, data_dir),
        size,
    )


def _load_named_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_segment_names(
        inputs.load_rfm(spark, data_dir), inputs.load_segment_labels(spark, data_dir)
    )
