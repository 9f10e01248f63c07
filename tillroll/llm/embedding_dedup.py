"""Find near-duplicate embeddings by prefiltering on short binary codes and verifying with exact cosine similarity.

Each distinct vector is assigned to a few cells, and cells too large for one task are split into tiles. The first pass
shuffles only the codes. Full vectors are then fetched only for candidate pairs that the confidence bound cannot rule
out. A pair that shares several cells is evaluated in the one with the lowest id.

Cells partition a dense cluster by its noise: the cluster stays connected, but most of its pairs share no cell. Links
within each connected component are therefore recounted over all its pairs, also in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.binary_codes import (
    get_code_dtype,
    encode,
    may_reach_threshold,
    random_rotation,
)
from tillroll.llm.cells import Cells
from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.links import (
    LINKS_SCHEMA,
    connected_components,
    select_representatives,
    get_tile_sides,
    summarise_links,
    with_components,
)
from tillroll.llm.sparse import SparseBlock, compute_weighted_overlaps
from tillroll.llm.vectors import as_matrix, is_finite
from tillroll.operators.joins import join_lookup
from tillroll.settings import SEED, validate_count
from tillroll.sources.tables import create_small_dataframe
from tillroll.workspace import stage

COSINE_THRESHOLD = 0.9
MARGIN_STD_DEVS = 4.0
ROWS_PER_CELL = 512
MAX_SAMPLE_VALUES = 1 << 22

_TILE_KEYS = ["cell", "left_part", "right_part"]
_TILE_ASSIGNMENT_SCHEMA = "cell int, left_part long, right_part long, id long, on_left boolean, on_right boolean"
_TILE_ASSIGNMENT_COLUMNS = [
    field.split()[0] for field in _TILE_ASSIGNMENT_SCHEMA.split(", ")
]


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    margin_std_devs: float = MARGIN_STD_DEVS,
    cell_rows: int = ROWS_PER_CELL,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    seed: int = SEED,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) by linking pairs with cosine similarity of at least ``threshold``.

    Return ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the vector has that id). Links are verified in double precision, so there
    are no false positives, and all links within a component are counted. A link that alone would connect two components
    or isolated vectors is missed if its endpoints share no cell, or if its similarity is underestimated by more than
    ``margin_std_devs`` standard deviations. Cells are fitted on a sample of at most ``max_sample_values`` vector
    elements; all vectors are indexed.

    Identical vectors are always linked. Null, empty and zero vectors, and those with null or non-finite elements, are
    kept without links. Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate ids are resolved by
    keeping the smallest vector, and other columns are ignored. Empty input gives an empty result.
    """
    validate_count("cell_rows", cell_rows, 1)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold!r}")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid_vector = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    df = deduplicate_by_id(df, "id", "vector").withColumn(
        "digest", F.when(is_valid_vector, digest)
    )
    distinct_df = stage(
        select_representatives(df, F.any_value("vector").alias("vector"))
    )

    num_vectors, dimensions = distinct_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    links_df = create_small_dataframe(vectors.sparkSession, [], LINKS_SCHEMA)
    if num_vectors:
        rotation = random_rotation(dimensions, seed)

        def sample_unit_vectors(size: int) -> np.ndarray:
            return _normalise_and_rotate(
                _sample_vectors(
                    distinct_df, min(size, max_sample_values // len(rotation)), seed
                ),
                rotation,
            )

        matcher = _Matcher(
            rotation,
            Cells.fit(sample_unit_vectors, num_vectors, cell_rows),
            threshold,
            margin_std_devs,
        )
        block_rows = 3 * cell_rows
        links_df = _recount_group_links(
            distinct_df,
            stage(_find_links(distinct_df, matcher, block_rows)),
            matcher,
            block_rows,
        )
    return with_components(df.drop("vector"), distinct_df, links_df).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _Matcher:
    """The indexing and matching steps that run on executors."""

    rotation: np.ndarray
    cells: Cells
    threshold: float
    deviations: float

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the binary code and nearest cells of each vector."""
        for batch in batches:
            unit_vectors = _normalise_and_rotate(batch["vector"], self.rotation)
            codes = [
                code.tobytes() for code in encode(unit_vectors, batch["id"].to_numpy())
            ]
            offsets = lengths_to_offsets(np.full(len(batch), self.cells.probes)).astype(
                np.int32
            )
            cells = pa.ListArray.from_arrays(
                offsets, self.cells.nearest(unit_vectors).ravel()
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "code": pa.array(codes, pa.binary()),
                    "cells": cells,
                }
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of vectors with at least one candidate match in the tile."""
        left, right, is_candidate = self._doubtful(tile)
        return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify the candidate pairs that share no earlier cell, and summarise the resulting links."""
        left, right, is_candidate = self._doubtful(tile)
        cells = as_matrix(tile["cells"], self.cells.probes)
        is_earlier = cells < tile["cell"][0].as_py()
        left_cells, right_cells = (
            SparseBlock(
                len(side), is_earlier[side].nonzero()[0], cells[side][is_earlier[side]]
            )
            for side in (left, right)
        )
        is_candidate &= (
            compute_weighted_overlaps(
                left_cells, right_cells, np.ones(len(left_cells.rows))
            )
            == 0
        )

        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, right, is_candidate = (
            left[row_mask],
            right[column_mask],
            is_candidate[np.ix_(row_mask, column_mask)],
        )
        left_matches, right_matches = np.nonzero(
            is_candidate & self._linked(tile, left, right)
        )
        return summarise_links(tile, left[left_matches], right[right_matches])

    def recount(self, tile: pa.Table) -> pa.Table:
        """Count the rows linked to each vector by comparing all pairs in one tile of a component."""
        left, right, pair_mask = get_tile_sides(tile)
        is_linked = pair_mask & self._linked(tile, left, right)
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        return pa.table(
            {"id": tile["id"], "links": link_counts, "reaches": tile["reaches"]}
        ).filter(link_counts > 0)

    def _linked(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors = _rescale_vectors(tile["vector"], len(self.rotation))
        sq_norms = (vectors**2).sum(axis=1)
        return (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= self.threshold
        )

    def _doubtful(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = get_tile_sides(tile)
        codes = np.frombuffer(
            b"".join(tile["code"].to_pylist()), get_code_dtype(len(self.rotation))
        )
        return (
            left,
            right,
            pair_mask
            & may_reach_threshold(
                codes[left], codes[right], self.threshold, self.deviations
            ),
        )


def _sample_vectors(distinct_df: DataFrame, size: int, seed: int) -> pa.ChunkedArray:
    """Sample vectors in a seeded random order. Ids are sampled first to avoid shuffling the other vectors."""
    sampled_ids = (
        distinct_df.select("id", F.xxhash64(F.lit(seed), "id").alias("draw"))
        .orderBy("draw")
        .limit(max(1, size))
    )
    return (
        distinct_df.join(F.broadcast(sampled_ids), "id")
        .select("draw", "vector")
        .toArrow()
        .sort_by("draw")["vector"]
    )


def _find_links(
    distinct_df: DataFrame, matcher: _Matcher, block_rows: int
) -> DataFrame:
    index_df = stage(
        distinct_df.select("id", "vector").mapInArrow(
            matcher.index, "id long, code binary, cells array<int>"
        )
    )
    members_df = index_df.select("id", "code", F.explode("cells").alias("cell"))
    tiled_df = _assign_tiles(members_df, "cell", block_rows).select(
        *_TILE_ASSIGNMENT_COLUMNS, "code"
    )
    candidates_df = tiled_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: matcher.screen(tile), _TILE_ASSIGNMENT_SCHEMA
    )
    candidate_vectors_df = candidates_df.join(index_df, "id").join(
        distinct_df.select("id", "copies", "vector"), "id"
    )
    return candidate_vectors_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: matcher.confirm(tile), LINKS_SCHEMA
    )


def _recount_group_links(
    distinct_df: DataFrame, links_df: DataFrame, matcher: _Matcher, block_rows: int
) -> DataFrame:
    """Recount and summarise all links within each connected component of ``links_df``.

    A component that is already a clique has no missing links, so its existing counts are reused.
    """
    members_df = stage(
        links_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(distinct_df.select("id", "copies"), "id")
        .join(connected_components(links_df.select("id", "reaches")), "id", "left")
        .select(
            "id", "links", "copies", F.coalesce("component_id", "id").alias("reaches")
        )
    )
    is_complete = F.min(F.col("links") + F.col("copies")) == F.sum("copies")
    members_df = stage(
        join_lookup(
            members_df,
            members_df.groupBy("reaches").agg(is_complete.alias("complete")),
            "reaches",
        )
    )
    incomplete_df = members_df.filter("not complete").join(
        distinct_df.select("id", "vector"), "id"
    )
    tile_keys = ["reaches", "left_part", "right_part"]
    tiled_df = _assign_tiles(incomplete_df, "reaches", block_rows).select(
        *tile_keys, "id", "on_left", "on_right", "copies", "vector"
    )
    recounted_df = tiled_df.groupBy(*tile_keys).applyInArrow(
        lambda tile: matcher.recount(tile), LINKS_SCHEMA
    )
    return recounted_df.unionByName(
        members_df.filter("complete").select(recounted_df.columns)
    )


def _assign_tiles(members_df: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Return one row per member and tile. Each ``key`` group is hashed into blocks, and a tile is a pair of blocks."""
    oversized_df = (
        members_df.groupBy(key)
        .agg(F.ceil(F.count("*") / block_rows).alias("parts"))
        .filter("parts > 1")
    )
    block = F.pmod(F.xxhash64("id"), "parts")
    other_block = F.col("other")
    return (
        join_lookup(members_df, oversized_df, key, "left")
        .fillna(1, "parts")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {
                "left_part": F.least(block, other_block),
                "right_part": F.greatest(block, other_block),
            }
        )
        .withColumns(
            {"on_left": block <= other_block, "on_right": block >= other_block}
        )
    )


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow or underflow when squaring, without losing precision."""
    matrix = as_matrix(vectors, dimensions)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _normalise_and_rotate(
    vectors: pa.Array | pa.ChunkedArray, rotation: np.ndarray
) -> np.ndarray:
    matrix = _rescale_vectors(vectors, len(rotation))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix @ rotation
