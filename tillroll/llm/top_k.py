"""Exact top-k inner product search using distributed histogram selection.

The search passes never shuffle candidates or materialise the full score matrix. In each pass, every task scores its
candidates against a block of queries and builds 256-bin histograms. The merged histograms identify the bin containing
each query's kth score, and the next pass subdivides that bin until the bin width is 1. A final pass selects the
candidates that score at or above that value.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.vectors import as_matrix, is_finite
from tillroll.operators.ranking import get_top_n_per_group
from tillroll.settings import validate_count
from tillroll.sources.tables import create_small_dataframe
from tillroll.workspace import generate_unique_path, stage

QUERIES_PER_BLOCK = 8192
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

_BIN_BITS = 8
_NUM_BINS = 1 << _BIN_BITS
_MAX_SCORES_PER_BATCH = 1 << 20
_MAX_SCORE = 2**63 - 1


def top_k_search(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``embedding``, such as those produced by ``vectors.quantise``.
    Candidates with the query's own ID are excluded. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, with ties broken by the smaller ID. At most ``block_queries`` queries are broadcast at a time.

    Rows with a null ID, null vector or null element are dropped. Duplicate IDs keep the vector that sorts first.
    Shorter vectors are zero-padded. Scores are exact, but saturate instead of overflowing a long. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    validate_count("k", k, 1)
    validate_count("block_queries", block_queries, 1)
    spark = candidates_df.sparkSession
    candidates_df = stage(_get_valid_vectors(candidates_df))
    queries_df = stage(_get_valid_vectors(queries_df))
    (candidate_dim, candidate_norm), (query_dim, query_norm) = (
        _get_max_dimensions_and_norm(candidates_df),
        _get_max_dimensions_and_norm(queries_df),
    )
    score_bits = (
        min(math.ceil(1.001 * candidate_norm * query_norm), _MAX_SCORE).bit_length() + 1
    )
    num_passes = math.ceil(score_bits / _BIN_BITS)

    output_paths = []
    for query_table in _iter_query_blocks(queries_df, block_queries):
        lower_bounds = np.full(len(query_table), -(1 << num_passes * _BIN_BITS - 1))
        vectors = as_matrix(query_table["embedding"], max(candidate_dim, query_dim))
        block = _QueryBlock(query_table["vec_id"].to_numpy(), vectors, lower_bounds, k)
        for remaining_passes in reversed(range(num_passes)):
            block = _refine_lower_bounds(
                block, candidates_df, remaining_passes * _BIN_BITS
            )
        matches_df = candidates_df.mapInArrow(
            block.finalists, "query_id long, vec_id long, score long"
        )
        ranked_df = get_top_n_per_group(
            matches_df, "query_id", [F.desc("score"), "vec_id"], k
        )
        output_paths.append(generate_unique_path(spark))
        ranked_df.withColumnRenamed("place", "rank").write.parquet(output_paths[-1])
    return (
        spark.read.schema(RESULT_SCHEMA).parquet(*output_paths)
        if output_paths
        else create_small_dataframe(spark, [], RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, where ``floors`` holds a lower bound on each query's kth score."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    k: int

    def histograms(
        self, batches: Iterator[pa.RecordBatch], shift: int
    ) -> Iterator[pa.RecordBatch]:
        """Count scores in bins of width ``2 ** shift`` starting at each query's lower bound, plus an overflow bin.

        Bins below the partition's local kth score cannot contain the global kth score and are omitted.
        """
        counts = np.zeros((len(self.ids), _NUM_BINS + 1), np.int64)
        for query_idx, _, scores in self._reaching_floor(batches):
            bins = np.minimum(
                (scores - self.floors[query_idx]).view(np.uint64) >> shift, _NUM_BINS
            )
            np.add.at(
                counts.ravel(), query_idx * (_NUM_BINS + 1) + bins.astype(np.intp), 1
            )
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (counts_above < self.k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "count": counts[query_idx, bins]}
        )

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's top matches at or above the lower bound, at most k per query even with ties."""
        top_k = np.empty((3, 0), np.int64)
        for matches in self._reaching_floor(batches):
            top_k = np.hstack([top_k, matches])
            query_idx, candidate_ids, scores = top_k
            top_k = top_k[:, np.lexsort([candidate_ids, -scores, query_idx])]
            top_k = top_k[
                :,
                np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
                < self.k,
            ]
        yield pa.record_batch(
            {"query_id": self.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _reaching_floor(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield block-local query indices, candidate IDs and scores for pairs at or above the lower bound."""
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // max(self.vectors.shape))
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                candidate_ids = chunk["vec_id"].to_numpy()
                scores = _inner_products(
                    self.vectors, as_matrix(chunk["embedding"], self.vectors.shape[1])
                )
                query_idx, candidate_idx = np.nonzero(
                    (scores >= self.floors[:, None])
                    & (self.ids[:, None] != candidate_ids)
                )
                yield query_idx, candidate_ids[candidate_idx], scores[
                    query_idx, candidate_idx
                ]


def _refine_lower_bounds(
    block: _QueryBlock, candidates_df: DataFrame, shift: int
) -> _QueryBlock:
    """Raise each lower bound to the bin containing the query's kth score, or its lowest if it has fewer than k."""
    descending_bin_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    cutoff_bins = (
        candidates_df.mapInArrow(
            lambda batches: block.histograms(batches, shift),
            "query long, bin long, count long",
        )
        .repartition("query")
        .groupBy("query", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "higher", F.sum("count").over(descending_bin_window) - F.col("count")
        )
        .filter(F.col("higher") < block.k)
        .groupBy("query")
        .agg(F.min("bin").alias("bin"))
        .toArrow()
    )
    lower_bounds = block.floors.copy()
    lower_bounds[cutoff_bins["query"].to_numpy()] += (
        cutoff_bins["bin"].to_numpy() << shift
    )
    return replace(block, floors=lower_bounds)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 when the norm product is small enough and Python ints otherwise."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    may_lose_precision = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2.0**52
    )
    scores = np.where(may_lose_precision, 0, left @ right.T).astype(np.int64)
    for query_idx in np.flatnonzero(may_lose_precision.any(axis=1)):
        exact_scores = candidates[may_lose_precision[query_idx]].astype(
            object
        ) @ queries[query_idx].astype(object)
        scores[query_idx, may_lose_precision[query_idx]] = np.clip(
            exact_scores, -_MAX_SCORE, _MAX_SCORE
        )
    return scores


def _get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<long>").alias("embedding")
    valid_df = vectors_df.filter(is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding
    )
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


def _get_max_dimensions_and_norm(vectors_df: DataFrame) -> tuple[int, float]:
    """Return the maximum dimension count and maximum L2 norm across all vectors."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    return tuple(
        vectors_df.agg(
            F.max(F.size("embedding")).alias("size"), F.max(norm).alias("norm")
        )
        .fillna(0)
        .first()
    )


def _iter_query_blocks(queries_df: DataFrame, block_size: int) -> Iterator[pa.Table]:
    """Yield all queries in ID order, in blocks of at most ``block_size`` rows."""
    remaining_df = queries_df
    while len(
        query_table := remaining_df.orderBy("vec_id").limit(block_size).toArrow()
    ):
        yield query_table
        remaining_df = queries_df.filter(
            F.col("vec_id") > query_table["vec_id"][-1].as_py()
        )
