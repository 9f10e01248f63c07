"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import generate_prose, create_partitioned_df, make_texts
from tillroll.llm import bpe, jobs
from tillroll.llm.vocabulary import Vocabulary

TEXT_FRAGMENTS = [
    *"'sStdm re ve ll a1.\n\t\x1c\x85\xa0 é中\U0001f381\0",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.parse(path.read_bytes())


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def assert_same_ids(
    strings: list[str], vocabulary: Vocabulary, tokenizer: Tokenizer
) -> None:
    ids, offsets = bpe.encode_texts(make_texts(strings), vocabulary)
    for text, (start, stop) in zip(strings, pairwise(offsets), strict=True):
        assert (
            ids[start:stop].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text[:80])
    assert bpe.decode_ids(ids, offsets, vocabulary).to_pylist() == strings


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_arbitrary_texts_match_reference(vocabulary, library, strings):
    assert_same_ids(strings, vocabulary, library)


def test_whitespace_apostrophes_and_added_tokens_match_reference(vocabulary, library):
    rng = random.Random(0)
    assert_same_ids(
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(30_000)
        ],
        vocabulary,
        library,
    )


def test_character_classes_match_reference_in_first_four_unicode_planes(
    vocabulary, library
):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    strings = [
        "".join(f"{char}'s" for char in chars[start : start + 64])
        for start in range(0, len(chars), 64)
    ]
    assert_same_ids(strings, vocabulary, library)


def test_long_words_and_tied_merge_ranks_match_reference(vocabulary, library):
    rng = random.Random(1)
    strings = [
        unit * count
        for unit in ("a", "=", " ", "ab", "0", "é")
        for count in (3, 64, 127, 128, 129, 5001)
    ]
    assert_same_ids(
        [*strings, "".join(rng.choices("etaoinshr", k=200_000))], vocabulary, library
    )


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "It's<|endoftext|> 中"),
        (3, "It's<|endoftext|> 中"),
    ]
    rows.append((None, generate_prose(random.Random(0), 25_000)))
    docs = create_partitioned_df(spark, rows, "doc_id long, text string").withColumn(
        "ids", F.lit("clash")
    )
    encoded = docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        encoded.withColumn("decoded", bpe.decode("ids", vocabulary)), expected
    )
    assert (
        docs.filter("doc_id < 0")
        .select(bpe.encode_and_verify("text", vocabulary))
        .collect()
        == []
    )


def test_decodes_arbitrary_and_invalid_token_ids(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50256, 99_999], k=20) for _ in range(300)]
    rows = [
        *((ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists),
        (None, ""),
        ([None, -5], ""),
    ]
    df = create_partitioned_df(spark, rows, "ids array<int>, expected string")
    assert (
        df.filter(
            ~bpe.decode("ids", vocabulary).eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_token_digests_match_reference_for_all_sample_documents(
    spark, sample_shop, library
):
    expected = []
    for row in run_sql("SELECT doc_id, text FROM documents", sample_shop).to_pylist():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(jobs.token_digests(spark, sample_shop), expected)


def test_rejects_unsupported_tokenizer_config(path):
    with pytest.raises(ValueError, match="normalizer.type is 'NFC'"):
        Vocabulary.parse(
            json.dumps(json.loads(path.read_bytes()) | {"normalizer": {"type": "NFC"}})
        )
