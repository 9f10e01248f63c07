"""Turn raw documents into token shards: filter by quality and toxicity, deduplicate, mix the sources, and tokenise.

Every stage takes the session, the previous stage's output, and the data directory, from which the classifiers read
``labels``. All stages except the last preserve their input's columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, jaccard, jobs
from tillroll.llm.quality import QualityClassifier
from tillroll.llm.toxicity import ToxicityClassifier
from tillroll.sources.tables import read_table
from tillroll.workspace import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Null and blank texts are dropped; duplicate rows get the same result."""
    return QualityClassifier.fit(
        docs, jobs.load_training_labels(spark, sf_dir, "quality")
    ).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold. Null texts are kept; null ids are dropped."""
    labels = jobs.load_training_labels(spark, sf_dir, "toxic")
    return ToxicityClassifier.fit(docs, labels).keep(docs, labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null texts are kept; null ids are dropped."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the source mix. Drop documents with no words or a null id."""
    return jobs.build_default_mix(docs).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``n_tokens``, ``packed_ids`` and a round-trip decoding check. Null texts have no tokens."""
    tokens = bpe.encode_and_verify("text", jobs.load_default_vocabulary(spark))
    return docs.select(
        "doc_id", "lang", "source", "text", tokens.alias("tokens")
    ).select(
        "doc_id",
        "lang",
        "source",
        F.expr("length(tokens.packed_ids) div 4").alias("n_tokens"),
        "tokens.packed_ids",
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
