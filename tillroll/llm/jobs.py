"""Corpus jobs. Each takes a SparkSession and a data directory, and applies one operator to a whole table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, mixing, quality, toxicity
from tillroll.llm.embedding_dedup import cluster_by_cosine
from tillroll.llm.examples import is_held_out
from tillroll.llm.jaccard import cluster_by_jaccard
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.top_k import top_k_search
from tillroll.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, label_by_words
from tillroll.llm.url_templates import TemplateTree
from tillroll.llm.vectors import quantise
from tillroll.llm.vocabulary import Vocabulary
from tillroll.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_EPOCHS = 2

VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

VOCABULARY_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, keep/drop prediction, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.QualityClassifier.fit(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at the default and per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic")
    predictions = toxicity.ToxicityClassifier.fit(docs, labels).judge(docs, labels)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        F.col("toxic").alias("over_language_threshold"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_default_mix(read_table(spark, data_dir, "documents")).plan()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top ten neighbours, by integer inner product, of each vector whose id ends in 00."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", VECTOR_SCALE).alias("embedding")
    )
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity and flag the one to keep in each cluster."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokens = bpe.encode_and_verify(
        "text", load_default_vocabulary(spark, vocabulary_path)
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            F.expr("length(tokens.packed_ids) div 4").alias("n_tokens"),
            F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their strictest category, and the matched sentence ids."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_join(name, " ").alias(name)
            for name in ("licenses", "license_sentences")
        ),
        "terms",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, based on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the spam rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"),
        TemplateTree.fit(label_by_words(pages)),
        URL_RULES,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


JOBS = (
    quality_scores,
    toxicity_scores,
    source_mix,
    nearest_vectors,
    embedding_duplicates,
    token_digests,
    document_licenses,
    text_duplicates,
    url_verdicts,
)


def load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load ``doc_id`` and the given column, as ``label``, from the ``labels`` table, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def build_default_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix that allocates ``EPOCHS`` times the total word count across sources by ``SOURCE_WEIGHTS``."""
    weights = mixing.assign_cyclic_weights(
        docs.filter(F.col("doc_id").isNotNull()), SOURCE_WEIGHTS
    )
    return mixing.Mix.of(
        docs, mixing.measure_words("text"), weights, EPOCHS, MAX_EPOCHS
    )


def load_default_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``path``, defaulting to ``VOCABULARY_FILE`` in the local ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        spark,
        path or f"file:{Path(os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).absolute()}",
    )
