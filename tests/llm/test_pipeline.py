"""End-to-end tests of the corpus pipeline on synthetic documents with known expected outcomes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_low_quality_text,
    generate_prose,
    create_partitioned_df,
)
from tillroll.sources.tables import read_table, table_path
from tillroll.workspace import stage

CLEAN = set(range(200))
JUNK = set(range(200, 260))
TOXIC = set(range(260, 320))
COPIES = set(range(320, 340))
BLANK_DOC_IDS = {400, 401}
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: generate_prose(rng, 12) for doc_id in CLEAN} | {
        doc_id: generate_low_quality_text(rng) for doc_id in JUNK
    }
    texts |= {doc_id: generate_prose(rng, 12, insults=3) for doc_id in TOXIC} | {
        400: None,
        401: "",
    }
    texts |= {doc_id: texts[doc_id - 320] + " Ta." * (doc_id % 2) for doc_id in COPIES}
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["a", "b", "b", None]))
        for doc_id, text in texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "toxic", "label", "size", "copies", "tokens", "component_id"],
        F.lit("clash"),
    )
    docs = create_partitioned_df(
        spark,
        [*rows, *rows[:5], (None, generate_prose(rng, 12), "en", "a")],
        DOCUMENTS_SCHEMA,
    ).withColumns(conflicting_columns)
    docs.write.parquet(table_path(folder, "documents"))
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id % 4
    ]
    create_partitioned_df(spark, labels, LABELS_SCHEMA).write.parquet(
        table_path(folder, "labels")
    )
    return folder


def test_each_stage_removes_only_its_target_documents(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    columns, counts = docs.columns, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(run_stage(spark, docs, corpus))
        counts[name] = Counter(row.doc_id for row in docs.collect())
    assert set(counts["quality"]) == CLEAN | TOXIC | COPIES | {None}
    assert set(counts["toxicity"]) == CLEAN | COPIES
    assert counts["near_duplicates"] == Counter(CLEAN)
    assert set(counts["mixing"]) <= CLEAN and counts["mixing"].total() == pytest.approx(
        1.5 * len(CLEAN), abs=6
    )
    assert counts["tokenizing"] == counts["mixing"]
    assert all(
        row.decodes_to_text and len(row.packed_ids) == 4 * row.n_tokens > 0
        for row in docs.collect()
    )


def test_downstream_stages_handle_texts_the_quality_filter_would_drop(spark, corpus):
    long_text = generate_prose(random.Random(1), 30_000)
    docs = create_partitioned_df(
        spark,
        [(400, None, None, None), (401, "", None, None), (402, long_text, None, None)],
        DOCUMENTS_SCHEMA,
    )
    outputs = {
        name: run_stage(spark, docs, corpus).collect()
        for name, run_stage in corpus_pipeline.STAGES[1:]
    }
    assert {row.doc_id for row in outputs.pop("mixing")} == {402}
    assert all(
        sorted(row.doc_id for row in rows) == [400, 401, 402]
        for rows in outputs.values()
    )
    assert all(
        row.decodes_to_text and (row.n_tokens == 0) == (row.doc_id in BLANK_DOC_IDS)
        for row in outputs["tokenizing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_partitioned_df(spark, [], schema).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
