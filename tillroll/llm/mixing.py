"""Mix sources to target weights using full epochs plus a weighted sample without replacement for the remainder."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.characters import OTHER, classify_characters
from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.running import aggregate_preceding_rows
from tillroll.llm.texts import Texts, find_words, make_text_udf
from tillroll.operators.joins import join_lookup
from tillroll.settings import SEED
from tillroll.workspace import stage


def measure_words(text: Column | str) -> Column:
    """Compute fallback metrics for documents that have no token counts or quality scores yet.

    ``size`` is the number of whitespace-separated words, and ``quality`` is the fraction of the text that is not
    punctuation or symbols. Both are 0 for null or empty text.
    """

    def compute_metrics(texts: Texts) -> pa.Array:
        lengths = np.diff(texts.offsets)
        symbol_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(classify_characters(texts.data) == OTHER), texts.offsets
            )
        )
        metrics = [
            find_words(texts).counts,
            (lengths - symbol_counts) / np.maximum(lengths, 1),
        ]
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in metrics], ["size", "quality"]
        )

    return make_text_udf(compute_metrics, "size long, quality double")(text)


@dataclass(frozen=True)
class Mix:
    """A sampling plan that selects and repeats documents to approximate each source's target token count.

    Each source is first repeated for as many full epochs as fit in its target. To fill the remainder, its documents
    are sorted by an exponential sampling key divided by their quality (Efraimidis and Spirakis, 2006), and whole
    documents are selected in that order while they bring the total closer to the target. The error per source is
    therefore at most half a document. Keys use a seeded hash of the ID for reproducibility; ties go to the smaller ID.

    ``quotas`` defines the plan: for each source, the number of full epochs and the cutoff key for one extra copy.
    """

    documents: DataFrame
    keys: DataFrame
    quotas: DataFrame

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        metrics: Column,
        weights: DataFrame,
        epochs: float,
        max_epochs: float,
        seed: int = SEED,
    ) -> "Mix":
        """Allocate ``epochs`` times the total token count across the sources in ``docs_df`` (``doc_id``, ``source``).

        ``metrics`` is a struct of each document's ``size`` in tokens and its ``quality``. ``weights`` has ``source``
        and ``weight`` columns. Each source is capped at ``max_epochs`` times its own token count, and the excess is
        redistributed to the other sources by weight.

        Null is treated as its own source, and sources without a positive weight get no tokens. Null or negative sizes
        count as 0, and those documents are never selected. Documents without a positive quality are sampled last.
        Rows with a null ID are dropped, and duplicate IDs keep the row with the smallest size. Other columns do not
        affect sampling. Empty input produces an empty result.
        """
        if not (epochs >= 0 and max_epochs >= 0):
            raise ValueError(
                f"epochs and max_epochs must not be negative, got {epochs!r} and {max_epochs!r}"
            )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
        ) / 2**52
        sampling_key = F.when(
            _is_positive("measures.quality"), -F.ln(uniform) / F.col("measures.quality")
        )
        keyed_docs_df = docs_df.select(
            "doc_id",
            _null_safe_source_key(),
            metrics.alias("measures"),
            F.struct("*").alias("row"),
        ).select(
            "doc_id",
            "origin",
            F.greatest(F.col("measures.size").cast("long"), F.lit(0)).alias("size"),
            sampling_key.otherwise(float("inf")).alias("key"),
            "row",
        )
        keyed_docs_df = deduplicate_by_id(keyed_docs_df, "doc_id", "size")
        keys_df = stage(keyed_docs_df.drop("row"))
        return cls(
            keyed_docs_df,
            keys_df,
            stage(
                _compute_source_quotas(
                    keys_df,
                    _compute_source_targets(keys_df, weights, epochs, max_epochs),
                )
            ),
        )

    def plan(self) -> DataFrame:
        """Return the sampling plan with one row per document.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (tokens across all copies), ``copies``
        and ``source``.
        """
        sampled_tokens = (F.col("copies") * F.col("size")).alias("taken")
        plan_df = self._with_copies(self.keys)
        return plan_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "copies",
            "origin.source",
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with all their original columns, one row per copy.

        The copy count depends only on the document's sampling key and its source's quota, so text is shuffled only
        if there are too many sources to broadcast.
        """
        sampled_df = self._with_copies(self.documents).filter("copies > 0")
        return sampled_df.select(
            "row", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("row.*")

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(
            F.struct("key", "doc_id") <= F.col("last_sampled"), F.lit(False)
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole_epochs") + is_sampled.cast("long")
        ).otherwise(0)
        return keyed_df.join(self.quotas, "origin").withColumn("copies", copies)


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with null last."""
    sources_df = docs_df.select(
        F.lit(0).alias("all"),
        F.col("source").isNull().alias("unnamed"),
        _null_safe_source_key(),
    ).distinct()
    indexed_df = aggregate_preceding_rows(
        sources_df, "all", ["unnamed", "origin"], F.sum, earlier=F.lit(1)
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        F.coalesce("earlier", F.lit(0)) % len(weight_cycle)
    ]
    return indexed_df.select("origin.source", weight.alias("weight"))


def _compute_source_targets(
    keys_df: DataFrame, weights: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``: its weight times a shared scale factor, up to its cap.

    This is a water-filling allocation in which sources saturate in order of cap / weight. Assuming that a prefix of
    them is saturated gives a candidate scale for the rest. An incorrect prefix wastes tokens and yields a lower scale,
    so the maximum candidate is the correct one.
    """
    valid_weights_df = (
        weights.filter(_is_positive("weight"))
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sizes_df = keys_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    token_cap = F.col("source_size") * float(max_epochs)
    sources_df = stage(
        sizes_df.join(valid_weights_df, "origin", "left")
        .fillna(0, "weight")
        .withColumn("ceiling", token_cap)
    )
    total_tokens, total_weight = (
        sources_df.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    weighted_df = sources_df.filter("weight > 0").withColumns(
        {"all": F.lit(0), "full_at": F.try_divide("ceiling", "weight")}
    )
    prefix_sums_df = aggregate_preceding_rows(
        weighted_df,
        "all",
        ["full_at", "origin"],
        F.sum,
        full_tokens=F.col("ceiling"),
        full_weight=F.col("weight"),
    ).fillna(0, ["full_tokens", "full_weight"])
    candidate_scale = F.try_divide(
        epochs * total_tokens - F.col("full_tokens"),
        total_weight - F.col("full_weight"),
    )
    scale = prefix_sums_df.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources_df.select(
        "origin",
        "source_size",
        F.least("ceiling", scale * F.col("weight")).alias("target"),
    )


def _compute_source_quotas(keys_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    targets_df = targets_df.withColumn(
        "whole_epochs", F.floor(F.try_divide("target", "source_size"))
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    prefix_sums_df = aggregate_preceding_rows(
        keys_df, "origin", ["key", "doc_id"], F.sum, before=F.col("size")
    ).fillna(0, "before")
    sampled_df = join_lookup(prefix_sums_df, targets_df, "origin").filter(
        F.col("before") + F.col("size") / 2 <= remainder
    )
    # Group by the nested field: Spark splits a skewed source in the join only if nothing relies on its partitioning.
    cutoffs_df = sampled_df.groupBy(F.col("origin.source").alias("source")).agg(
        F.max(F.struct("key", "doc_id")).alias("last")
    )
    return targets_df.join(
        cutoffs_df.select(_null_safe_source_key(), F.col("last").alias("last_sampled")),
        "origin",
        "left",
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _is_positive(col_name: str) -> Column:
    return (F.col(col_name) > 0) & ~F.isnan(col_name)
