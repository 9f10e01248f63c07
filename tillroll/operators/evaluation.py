"""Classification metrics, all derived from one small table of counts by actual and predicted class.

``group_cols`` lists the columns that identify one evaluated model, such as ``["run_no", "model_name"]``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_divide
from tillroll.schema import require_columns
from tillroll.workspace import checkpoint

SCORES = ("precision_score", "recall_score", "f1_score")
# Round scores to this many decimals when ranking, so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def count_outcomes(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``customers`` per model and observed (``actual``, ``predicted``) pair, skipping rows with either null."""
    require_columns(predictions_df, *group_cols, "actual", "predicted")
    scored_df = predictions_df.filter(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    return scored_df.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("customers")
    )


def build_confusion_matrix(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build a dense, zero-filled confusion matrix over the union of each model's actual and predicted classes."""
    outcomes_df = checkpoint(outcomes_df)
    labels_df = outcomes_df.select(
        *group_cols, F.explode(F.array("actual", "predicted")).alias("class_no")
    )
    classes_df = labels_df.groupBy(*group_cols).agg(
        F.collect_set("class_no").alias("classes")
    )
    zero_cells_df = classes_df.withColumn("actual", F.explode("classes")).select(
        *group_cols,
        "actual",
        F.explode("classes").alias("predicted"),
        F.lit(0).alias("customers"),
    )
    cells_df = outcomes_df.unionByName(zero_cells_df)
    return cells_df.groupBy(*group_cols, "actual", "predicted").agg(
        F.sum("customers").alias("customers")
    )


def build_classification_report(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    class_scores_df = checkpoint(_class_scores(outcomes_df, group_cols))
    aggregators = {
        "accuracy": lambda _: _accuracy(),
        "macro avg": F.avg,
        "weighted avg": _weighted_mean,
    }
    summary_rows = [
        F.struct(
            F.lit(name).alias("class_name"),
            *(agg_fn(score).alias(score) for score in SCORES),
            F.sum("support").alias("support"),
        )
        for name, agg_fn in aggregators.items()
    ]
    summary_df = (
        class_scores_df.groupBy(*group_cols)
        .agg(F.array(*summary_rows).alias("rows"))
        .select(*group_cols, F.inline("rows"))
    )
    per_class_df = class_scores_df.select(
        *group_cols,
        F.col("class_no").cast("string").alias("class_name"),
        *SCORES,
        "support",
    )
    return per_class_df.unionByName(summary_df)


def compute_model_scores(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each model's scored row count, accuracy and support-weighted F1."""
    return (
        _class_scores(outcomes_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("test_rows"),
            _accuracy().alias("accuracy"),
            _weighted_mean("f1_score").alias("weighted_f1"),
        )
    )


def build_leaderboard(outcomes_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank models per ``within`` group by descending weighted F1, then ``model_name``; flag the first ``is_best``."""
    rank_window = Window.partitionBy(*within).orderBy(
        F.round("weighted_f1", SCORE_DECIMALS).desc(), "model_name"
    )
    ranked_df = compute_model_scores(outcomes_df, [*within, "model_name"]).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.withColumn("is_best", F.col("place") == 1)


def _class_scores(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def count_customers_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("customers")).otherwise(0))

    is_actual = F.col("actual") == F.col("class_no")
    is_predicted = F.col("predicted") == F.col("class_no")
    counts_df = (
        outcomes_df.withColumn(
            "class_no", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*group_cols, "class_no")
        .agg(
            count_customers_if(is_actual).alias("support"),
            count_customers_if(is_predicted).alias("chosen"),
            count_customers_if(is_actual & is_predicted).alias("correct"),
        )
    )
    scores = {
        "precision_score": safe_divide("correct", "chosen"),
        "recall_score": safe_divide("correct", "support"),
        "f1_score": safe_divide(
            2 * F.col("correct"), F.col("support") + F.col("chosen")
        ),
    }
    return counts_df.withColumns(scores).fillna(0.0, SCORES)


def _accuracy() -> Column:
    return F.sum("correct") / F.sum("support")


def _weighted_mean(score: str) -> Column:
    return F.sum(F.col(score) * F.col("support")) / F.sum("support")
