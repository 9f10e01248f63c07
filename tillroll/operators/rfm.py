"""Customer recency, frequency and monetary value (RFM), as current values and month-end snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, month_index, whole_days_between
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.ranking import compute_running_sums
from tillroll.schema import MONEY, RFM_MEASURES, require_columns
from tillroll.workspace import checkpoint, stage

SCORE_LEVELS = 5


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return each customer's latest invoice date, invoice count and net spend, which may be zero or negative.

    Lines are partially aggregated per invoice first, which spreads a skewed customer across all tasks.
    """
    require_columns(lines, "invoice_no", "invoice_date", "customer_id", "total_sales")
    return lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_seen"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_sales").alias("monetary"),
    )


def compute_rfm_from_totals(
    totals: DataFrame, latest_line: DataFrame | None = None
) -> DataFrame:
    """Compute RFM for customers with positive net spend, followed by the remaining columns of ``totals``.

    Recency is the number of whole days to a reference time one day after the latest line of any customer, so it is at
    least 1. A customer with no dated lines gets 0 and therefore appears the most recent. Unless ``latest_line``
    supplies the latest timestamp in ``last_seen``, ``totals`` is scanned a second time to find it.
    """
    latest_ts = (
        (totals if latest_line is None else latest_line)
        .agg(F.max("last_seen"))
        .scalar()
    )
    recency = F.coalesce(_recency(F.col("last_seen"), latest_ts), F.lit(0))
    extra_cols = [
        name for name in totals.columns if name not in ("customer_id", *RFM_MEASURES)
    ]
    positive_totals = totals.filter(F.col("monetary") > 0)
    return positive_totals.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary", *extra_cols
    )


def compute_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM from cleaned lines, checkpointing the totals so that the lines are scanned only once."""
    return compute_rfm_from_totals(checkpoint(customer_totals(lines)))


def aggregate_monthly_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer, invoice and month. The result can replace them in RFM and monthly reports."""
    require_columns(lines, "invoice_no", "invoice_date", "customer_id", "total_sales")
    return lines.groupBy("customer_id", "invoice_no", invoice_month()).agg(
        F.max("invoice_date").alias("invoice_date"),
        F.sum("total_sales").alias("total_sales"),
    )


def build_monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute point-in-time RFM as of the end of every calendar month.

    All windows run over monthly aggregates, so their size is bounded by the number of months, not by line count.
    """
    first_month = F.min("invoice_month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    active_months = stage(
        aggregate_monthly_orders(filter_dated_lines(lines))
        .withColumn("is_new", F.col("invoice_month") == first_month)
        .groupBy("customer_id", "invoice_month")
        .agg(
            F.max("invoice_date").alias("last_seen"),
            F.count_if("is_new").alias("new_orders"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    final_month = F.lit(
        active_months.agg(F.max(month_index("invoice_month"))).first()[0]
    ).cast("int")

    running_window = Window.partitionBy("customer_id").orderBy("invoice_month")
    running_totals = active_months.withColumns(
        {
            "frequency": F.sum("new_orders").over(running_window),
            "monetary": F.sum("total_sales").over(running_window),
        }
    )
    customers = _forward_fill_months(running_totals, final_month, "customer_id").filter(
        F.col("monetary") > 0
    )
    latest_by_month = active_months.groupBy("invoice_month").agg(
        F.max("last_seen").alias("latest")
    )
    reference_dates = _forward_fill_months(latest_by_month, final_month).select(
        "snapshot_month", "latest"
    )
    # Safe to broadcast: one row per calendar month, regardless of data volume.
    return customers.join(F.broadcast(reference_dates), "snapshot_month").select(
        "snapshot_month",
        "customer_id",
        _recency(F.col("last_seen"), F.col("latest")).alias("recency"),
        "frequency",
        "monetary",
    )


def compute_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Assign a quintile score from 1 to 5 per measure, based on the share of customers who are strictly worse.

    Scores depend on only four cut points per measure. These are computed over distinct values to avoid skew from the
    many customers who share the same frequency.
    """
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metrics = {name: metric.cast(MONEY) for name, metric in metrics.items()}
    unpivoted = rfm.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    ranked = compute_running_sums(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        reach=F.col("count"),
    )
    customer_count = max(ranked.totals["reach"] // len(metrics), 1)

    def quintile_index(worse_count: Column) -> Column:
        return F.call_function("div", worse_count * SCORE_LEVELS, F.lit(customer_count))

    cum_count = F.col("reach") - F.col("measure").cast("long") * customer_count
    steps = ranked.rows.withColumn(
        "rise", quintile_index(cum_count) - quintile_index(cum_count - F.col("count"))
    )
    cuts = steps.filter(F.col("rise") > 0).collect()

    def compute_score(index: int, metric: Column) -> Column:
        increments = (
            F.when(metric > cut.merit, cut.rise).otherwise(0)
            for cut in cuts
            if cut.measure == index
        )
        return sum(increments, F.lit(1))

    scores = [
        compute_score(index, metric).alias(name)
        for index, (name, metric) in enumerate(metrics.items())
    ]
    return rfm.select("customer_id", *scores).withColumn(
        "rfm_code", F.concat_ws("", *metrics)
    )


def _recency(last_seen: Column, latest_ts: Column) -> Column:
    return whole_days_between(last_seen, latest_ts) + 1


def _forward_fill_months(
    monthly: DataFrame, final_month: Column, *keys: str
) -> DataFrame:
    """Forward-fill each row over every ``snapshot_month`` up to, but excluding, the month of the key's next row."""
    month = month_index("invoice_month")
    next_month = F.lead(month).over(Window.partitionBy(*keys).orderBy("invoice_month"))
    return (
        monthly.withColumn(
            "quiet_months", F.coalesce(next_month - 1, final_month) - month
        )
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .withColumn("snapshot_month", F.add_months("invoice_month", "months_later"))
    )
