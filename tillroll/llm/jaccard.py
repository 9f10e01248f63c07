"""Jaccard similarity self-join on word n-gram sets, using blocked sparse matrix multiplication.

Given the document by n-gram incidence matrix ``A``, ``A @ A.T`` holds the overlap of every document pair. Rows are
partitioned into blocks of bounded size, and each pair of blocks is a tile multiplied by one task. Sets of sizes ``a``
and ``b`` need an overlap of at least ``t * (a + b) / (1 + t)`` to reach similarity ``t``. This bound prunes at three
levels: rows with too little overlap with the whole corpus, tiles in which a row has no possible match, and individual
pairs. None of these filters introduces false negatives.

Exact duplicates are collapsed into one row. So are documents with an identical pattern: the same set size and the same
shared n-grams, differing only in n-grams unique to each document (e.g. pages generated from one template). Large groups
of either kind therefore cost no more than other documents.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_row_indices
from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.incidence import build_incidence_matrix
from tillroll.llm.joins import join_to_totals
from tillroll.llm.links import (
    LINKS_SCHEMA,
    select_representatives,
    get_tile_sides,
    summarise_links,
    with_components,
)
from tillroll.llm.sparse import SparseBlock, compute_weighted_overlaps
from tillroll.operators.joins import join_lookup
from tillroll.settings import validate_count
from tillroll.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ROWS = 1024
# A row with more entries than this counts as several rows towards the block size.
ENTRIES_PER_ROW = 256


def cluster_by_jaccard(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and group them into connected components.

    Each document is represented by the distinct ``n``-word shingles of its full ``text``, with A to Z lowercased and
    words split on spaces, tabs and line breaks. Returns ``doc_id``, ``n_shingles`` (the set size), ``component_id``
    (the smallest id in the component, possibly its own) and ``n_links`` (the number of directly linked documents).

    A text with fewer than ``n`` words forms a single n-gram. A null or blank text has an empty set and no links. The
    threshold is inclusive. Rows with a null ``doc_id`` are dropped, duplicate ids are deduplicated by keeping the
    minimum text, and other columns are ignored. Empty input returns an empty result.
    """
    validate_count("n", n, 1)
    validate_count("block_rows", block_rows, 1)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold!r}")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.col("text").cast("string").alias("text"),
    )
    shingle_sets, entries = build_incidence_matrix(
        deduplicate_by_id(texts, "id", "text"), n
    )
    representatives = stage(
        select_representatives(shingle_sets, F.min("size").alias("size"))
    )
    candidates = stage(_filter_candidate_rows(entries, representatives, min_similarity))
    rows = stage(_collapse_identical_patterns(candidates))

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_similarity)

    summaries = (
        _tiles(rows, block_rows)
        .join(rows.select("id", "size", "copies", "columns", "weights"), "id")
        .groupBy("left_block", "right_block")
        .applyInArrow(find_links, LINKS_SCHEMA)
    )
    return with_components(
        shingle_sets,
        representatives,
        _expand_identical_patterns(stage(summaries), candidates, rows),
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        cluster_by_jaccard(docs, n, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_lookup(docs, duplicate_ids, "doc_id", "left_anti").select(docs["*"])


def _filter_candidate_rows(
    entries: DataFrame, representatives: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the matrix rows of representatives with enough shared n-grams to possibly match another row.

    Prefix filtering: a match may lack at most ``slack`` of a row's shared n-grams, so the rarest column common to two
    linked rows is in the ``leading`` prefix of both. ``largest`` is an upper bound on the size of a match. Rows with
    the same size and entries have the same ``pattern``.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("holders", "column", "weight"))
    )
    rows = (
        entries.groupBy("id")
        .agg(F.sum("weight").alias("shared"), sorted_entries.alias("entries"))
        .join(representatives, "id")
    )
    slack = F.col("shared") - F.expr(
        f"(size * {numerator} + {denominator - 1}) div {denominator}"
    )

    def accumulate_prefix(acc: Column, entry: Column) -> Column:
        prefix_length = acc["leading"] + (acc["weight"] <= slack).cast("int")
        return F.struct(
            (acc["weight"] + entry["weight"]).alias("weight"),
            prefix_length.alias("leading"),
        )

    initial = F.struct(F.lit(0).cast("long").alias("weight"), F.lit(0).alias("leading"))
    return rows.filter(slack >= 0).select(
        "id",
        "size",
        "copies",
        F.expr(f"shared * {numerator + denominator} div {numerator} - size").alias(
            "largest"
        ),
        F.col("entries.column").alias("columns"),
        F.col("entries.weight").alias("weights"),
        F.slice(
            "entries.column",
            1,
            F.aggregate("entries", initial, accumulate_prefix)["leading"],
        ).alias("leading"),
        F.ceil(F.size("entries") / ENTRIES_PER_ROW).alias("room"),
        F.array(
            *(F.xxhash64(F.lit(seed), "size", "entries") for seed in range(2))
        ).alias("pattern"),
    )


def _collapse_identical_patterns(candidates: DataFrame) -> DataFrame:
    shared_columns = (
        F.any_value(name).alias(name)
        for name in candidates.columns
        if name not in ("pattern", "id", "copies")
    )
    return candidates.groupBy("pattern").agg(
        F.min("id").alias("id"), F.sum("copies").alias("copies"), *shared_columns
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign a ``block`` to every row that shares a prefix column with another row.

    Block assignment does not affect the links found. Grouping rows by the smallest id that shares a prefix column
    co-locates likely matches, so most off-diagonal tiles are empty. Large groups are split evenly.
    """
    prefixes = rows.select("id", "room", F.explode("leading").alias("column"))
    column_anchors = (
        prefixes.groupBy("column")
        .agg(F.min("id").alias("anchor"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    row_anchors = (
        join_to_totals(prefixes, column_anchors, "column")
        .groupBy("id", "room")
        .agg(F.min("anchor").alias("anchor"))
    )
    block_counts = row_anchors.groupBy("anchor").agg(
        F.ceil(F.sum("room") / block_rows).alias("parts")
    )
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("id"), "parts"))
    return join_to_totals(row_anchors, block_counts, "anchor").select(
        "id", block.alias("block")
    )


def _tiles(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row to the tiles whose other block has one of its prefix columns in a row of compatible size."""
    blocked_rows = stage(
        rows.select("id", "size", "largest", "leading").join(
            _assign_blocks(rows, block_rows), "id"
        )
    )
    prefixes = blocked_rows.select(
        "id", "size", "largest", "block", F.explode("leading").alias("column")
    )
    size_bounds = prefixes.groupBy("column", F.col("block").alias("other")).agg(
        F.min("size").alias("other_size"), F.max("largest").alias("other_largest")
    )
    return (
        join_to_totals(prefixes, size_bounds, "column")
        .filter("other_size <= largest and size <= other_largest")
        .select(
            "id",
            F.least("block", "other").alias("left_block"),
            F.greatest("block", "other").alias("right_block"),
            (F.col("block") <= F.col("other")).alias("on_left"),
            (F.col("block") >= F.col("other")).alias("on_right"),
        )
        .distinct()
    )


def _expand_identical_patterns(
    summaries: DataFrame, candidates: DataFrame, collapsed: DataFrame
) -> DataFrame:
    """Propagate each representative's links to all rows with its pattern, also linking those rows if similar enough."""
    link_counts = collapsed.join(
        summaries.groupBy("id").agg(F.sum("links").alias("outside")), "id", "left"
    ).fillna(0, "outside")
    representatives = link_counts.select(
        "pattern",
        F.col("id").alias("reaches"),
        F.col("copies").alias("all_copies"),
        "outside",
    )
    internal_links = F.when(
        F.col("size") <= F.col("largest"), F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    members = join_to_totals(candidates, representatives, "pattern").withColumn(
        "links", F.col("outside") + internal_links
    )
    return (
        members.filter("links > 0")
        .select(*summaries.columns)
        .union(summaries.withColumn("links", F.lit(0)))
    )


def _find_tile_links(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    left, right, pair_mask = get_tile_sides(tile)
    sizes = tile["size"].to_numpy()
    columns = tile["columns"].combine_chunks()

    def build_block(indices: np.ndarray) -> SparseBlock:
        column_lists = columns.take(indices)
        return SparseBlock(
            len(indices),
            lengths_to_row_indices(column_lists.value_lengths().to_numpy()),
            column_lists.flatten().to_numpy(),
        )

    overlaps = compute_weighted_overlaps(
        build_block(left),
        build_block(right),
        tile["weights"].combine_chunks().take(left).flatten().to_numpy(),
    )
    is_similar = overlaps * min_similarity.denominator >= min_similarity.numerator * (
        sizes[left, None] + sizes[right] - overlaps
    )
    first, second = np.nonzero(is_similar & pair_mask)
    return summarise_links(tile, left[first], right[second])
