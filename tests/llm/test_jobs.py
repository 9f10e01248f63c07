"""Test the corpus jobs on the sample tables against reference SQL or held-out labels."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, run_sql, to_pandas
from tillroll.cli import main
from tillroll.llm import jobs, jobs_sql
from tillroll.llm.examples import is_held_out
from tillroll.sources.tables import read_table, table_path


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "embedding_duplicates", "text_duplicates"]
)
def test_job_matches_reference_sql(spark, larger_shop, plans_until, name):
    result = getattr(jobs, name)(spark, larger_shop)
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), larger_shop)
    assert "Cartesian" not in plans_until(result) and "NestedLoop" not in plans_until(
        result
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_shop, tmp_path, job, label
):
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = read_table(spark, larger_shop, "labels").withColumn(label, flipped_label)
    labels.write.parquet(table_path(tmp_path, "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(larger_shop, "documents"))

    result = to_pandas(job(spark, str(tmp_path)), "doc_id")
    assert result.equals(to_pandas(job(spark, larger_shop), "doc_id"))
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(
        run_sql("FROM labels", larger_shop).to_pandas()
    )
    assert (
        result.score.between(0, 1).all()
        and (held_out.predicted == held_out[label]).mean() >= 0.95
    )


def test_source_mix_has_one_and_a_half_times_the_input_word_count(spark, larger_shop):
    result = to_pandas(jobs.source_mix(spark, larger_shop), "doc_id")
    word_count_sql = r"SELECT len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM documents ORDER BY doc_id"
    assert (
        list(result["size"]) == run_sql(word_count_sql, larger_shop)["size"].to_pylist()
    )
    sources = result.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert (
        (sources.taken - sources.target).abs() <= sources.largest / 2
    ).all() and result.copies.max() == 2


def test_job_runs_from_cli(spark, sample_shop, capsys):
    assert main(["document_licenses", sample_shop], jobs.JOBS) == 0
    assert "license_sentences" in capsys.readouterr().out
