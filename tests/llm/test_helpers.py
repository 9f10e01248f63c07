"""Test the shared helpers against plain Python reference implementations."""

import random
import re
from itertools import accumulate, pairwise
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import (
    LARGE_DATA_CONF,
    SKEWED_DATA_CONF,
    assert_same_rows,
    configured,
)
from tests.llm.corpora import (
    compute_expected_components,
    create_partitioned_df,
    make_texts,
)
from tillroll.llm import links, texts
from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.joins import join_to_totals
from tillroll.llm.running import aggregate_preceding_rows
from tillroll.llm.sparse import SparseBlock, compute_weighted_overlaps


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aab\0é \t\n\x0b\x1c\xa0", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    batch = make_texts(strings)
    spans = texts.find_words(batch)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in strings]
    assert spans.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = texts.hash_spans(batch.data, spans.starts, spans.lengths).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_slicing_never_splits_a_text():
    strings = ["a" * size for size in (0, 3, 30, 4, 4, 4, 0)]
    with mock.patch.object(texts, "SLICE_BYTES", 10):
        batches = [
            batch.to_arrow().to_pylist() for _, batch in make_texts(strings).in_slices()
        ]
    assert [list(map(len, batch)) for batch in batches] == [
        [0, 3],
        [30],
        [4, 4],
        [4, 0],
    ]


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = np.where(np.arange(4000) % 2, 0.005, 0.3)
    left = rng.random((150, 4000)) < density
    right = rng.random((90, 4000)) < density
    weights = rng.integers(1, 50, 4000)
    left_block = SparseBlock(150, *left.nonzero())
    right_block = SparseBlock(90, *right.nonzero())
    np.testing.assert_array_equal(
        compute_weighted_overlaps(left_block, right_block, weights[left_block.columns]),
        (left * weights) @ right.T,
    )


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((999, leaf) for leaf in range(300, 600)),
    ]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(70)]
    expected = [
        (node, component_id)
        for node, (component_id, _) in compute_expected_components(
            range(-99, 1000), edges
        ).items()
        if node != component_id
    ]
    with mock.patch.object(links, "stage", wraps=links.stage) as stage_spy:
        assert_same_rows(
            links.connected_components(
                create_partitioned_df(spark, edges * 2, "a long, b long")
            ),
            expected,
        )
    assert stage_spy.call_count <= 14


def test_running_sums_carry_across_range_partitions_of_skewed_group(spark):
    group_sizes = {"hot": 300, None: 40, "single": 1}
    rows = [
        (group, position)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    prefix_sums = [None, *accumulate(range(300))]
    with configured(spark, LARGE_DATA_CONF):
        result = aggregate_preceding_rows(
            create_partitioned_df(spark, rows, "name string, x long"),
            "name",
            ["x"],
            F.sum,
            total=F.col("x"),
        )
        assert_same_rows(
            result,
            [(group, position, prefix_sums[position]) for group, position in rows],
        )


def test_join_to_totals_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with configured(spark, SKEWED_DATA_CONF):
        result = join_to_totals(df, df.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("id")
        )
        assert tuple(result.collect()[0]) == (20_000**2 + 40_000, 59_999)
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_by_id_regardless_of_other_columns(spark):
    rows = [
        (1, "b", {"k": 1}),
        (1, "a", None),
        (1, None, None),
        (2, None, None),
        (2, None, None),
        (None, "c", None),
    ]
    deduplicated = deduplicate_by_id(
        create_partitioned_df(
            spark, rows, "id long, row string, `a.b` map<string,int>"
        ),
        "id",
        "row",
    )
    assert deduplicated.columns == ["id", "row", "a.b"]
    assert_same_rows(deduplicated, [(1, "a", None), (2, None, None)])
