"""Synthetic test corpora and brute-force reference implementations."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.texts import Texts
from tillroll.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Made-up words used as placeholders for real insults.
INSULTS = ("grubnik", "snorfle", "blatherskite", "müffelkopf")

_SYLLABLES = ("ta", "ri", "mo", "ne", "lu", "ka", "sen", "dor", "pi", "va", "é")


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def make_texts(strings: list[str | None]) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, sentences: int = 8, insults: int = 0) -> str:
    words = " ".join(
        " ".join(generate_words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(sentences)
    ).split()
    for insult in rng.choices(INSULTS, k=insults):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(30, 90))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(sorted(words[:5] * 12)),
            "$$$ ".join(words),
        ]
    )


def compute_expected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its connected component id (the smallest reachable id) and its degree."""
    component_ids = {node: node for node in ids}
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        node: (component_id, degrees[node])
        for node, component_id in component_ids.items()
    }
