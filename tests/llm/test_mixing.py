"""Test source mixing against budget allocation and weighted sampling in plain Python."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured, to_pandas
from tests.llm.corpora import DOCUMENTS_SCHEMA, create_partitioned_df
from tillroll.llm.jobs import build_default_mix
from tillroll.llm.mixing import Mix, assign_cyclic_weights
from tillroll.sources.tables import read_table

SIZED = "doc_id long, source string, size long, quality double"
WEIGHTS = "source string, weight double"


def plan_mix(docs, weights, *args, **kwargs):
    return Mix.of(docs, F.struct("size", "quality"), weights, *args, **kwargs).plan()


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    scale = budget / sum(weights[source] for source in sizes) if sizes else 0
    capped = {
        source: max_epochs * size
        for source, size in sizes.items()
        if scale * weights[source] > max_epochs * size
    }
    if not capped:
        return {source: scale * weights[source] for source in sizes}
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped
    }
    return capped | allocate_budget(
        uncapped_sizes, weights, budget - sum(capped.values()), max_epochs
    )


def test_plan_matches_sorting_each_source_by_sampling_key(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "a": 1.2, "b": 0.5, "c": 2, "d": 2.5, "tiny": 9, None: 0.1}
    sources = rng.choices(list(weights), [40, 20, 15, 6, 12, 1, 6], k=900)
    rows = [
        (doc_id, source, rng.randint(1, 300), rng.random())
        for doc_id, source in enumerate(sources)
    ]
    docs = create_partitioned_df(spark, rows, SIZED)
    hashes = dict(docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id")).collect())
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in weights
    }
    targets = allocate_budget(sizes, weights, 1.7 * sum(sizes.values()), 3)

    expected, cumulative_sizes = [], Counter()
    for doc_id, source, size, _ in sorted(
        rows, key=lambda row: -math.log(hashes[row[0]] % 2**64 / 2**64) / row[3]
    ):
        full_epochs, remainder = divmod(targets[source], sizes[source])
        copies = int(full_epochs) + (cumulative_sizes[source] + size / 2 <= remainder)
        cumulative_sizes[source] += size
        expected.append(
            (
                doc_id,
                size,
                sizes[source],
                float(targets[source]),
                copies * size,
                copies,
                source,
            )
        )
    with configured(spark, LARGE_DATA_CONF):
        assert_same_rows(
            plan_mix(
                docs,
                create_partitioned_df(spark, weights.items(), WEIGHTS),
                1.7,
                3,
                seed=7,
            ),
            expected,
        )
    assert {row[5] for row in expected} == {0, 1, 2, 3}
    assert all(
        abs(sum(row[4] for row in expected if row[6] == name) - targets[name]) <= 150
        for name in weights
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    qualities = [1.0, 4.0, 0.0, None, float("nan")]
    rows = [(doc_id, "web", 1, qualities[doc_id % 5]) for doc_id in range(50_000)] + [
        (-1, "unlisted", None, 1.0)
    ]
    plan = to_pandas(
        plan_mix(
            create_partitioned_df(spark, rows, SIZED),
            create_partitioned_df(spark, [("web", 1)], WEIGHTS),
            0.02,
            1,
        ),
        "doc_id",
    )
    counts = plan.groupby(plan.doc_id % 5).copies.sum()
    assert (
        counts.sum() == 1000
        and counts[1] / counts[0] == pytest.approx(4, rel=0.2)
        and counts[2:].sum() == 0
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a1", "Ａ", "\U0001f381", None]
    result = assign_cyclic_weights(
        create_partitioned_df(spark, zip(sources * 2), "source string"), (3, 1, 2)
    )
    assert dict(result.collect()) == dict(
        zip(sources, [3, 1, 2, 3, 1, 2, 3], strict=True)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "one\ttwo\nthree\xa0four five", None, "a"),
        (1, "one\ttwo\nthree\xa0four five", None, "a"),
        (2, None, None, "a"),
        (3, "", None, "b"),
        (4, "word " * 400_000, None, None),
        (None, "no id", None, "0"),
    ]
    docs = create_partitioned_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["size", "copies", "row"], F.lit("clash"))
    )
    mix = build_default_mix(docs)
    expected = [
        (1, 4, 4, 8.0, 8, 2, "a"),
        (2, 0, 4, 8.0, 0, 0, "a"),
        (3, 0, 0, 0.0, 0, 0, "b"),
        (4, 400_000, 400_000, 599_998.0, 400_000, 1, None),
    ]
    assert_same_rows(mix.plan(), expected)
    assert_same_rows(mix.rows(), docs.where("doc_id in (1, 4)"))


def test_texts_are_not_shuffled_regardless_of_document_count(spark, larger_shop):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        mixed_docs = build_default_mix(
            read_table(spark, larger_shop, "documents")
        ).rows()
        assert (
            "hashpartitioning"
            not in mixed_docs._jdf.queryExecution().executedPlan().toString()
        )


def test_handles_empty_input(spark):
    assert (
        build_default_mix(create_partitioned_df(spark, [], DOCUMENTS_SCHEMA))
        .plan()
        .collect()
        == []
    )
