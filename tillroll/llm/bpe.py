"""Byte-level BPE encoding and decoding as Spark column functions.

The functions are row-wise: they need no shuffle, give duplicate results for duplicate rows and ignore other columns.
Texts are never truncated or padded, and no special tokens are inserted. Null text is treated as empty and has no ids.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.characters import SPACE, classify_characters
from tillroll.llm.merging import merge_words
from tillroll.llm.texts import Texts, make_text_udf
from tillroll.llm.vocabulary import Vocabulary
from tillroll.sources.files import FileSystem

# Suffixes that stay attached to a word-initial apostrophe during pre-tokenization.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a ``tokenizer.json`` from any file system that Spark can access. Executors do not need a local copy."""
    return Vocabulary.parse(FileSystem(spark, path).read(path))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as an array of token ids. Added tokens found in the text map directly to their ids."""

    def encode_batch(texts: Texts) -> pa.Array:
        token_ids, offsets = encode_texts(texts, vocabulary)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)

    return make_text_udf(encode_batch, "array<int>")(text)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including added tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded(id_arrays: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
        return decode_ids(
            id_arrays.flatten().fill_null(-1).to_numpy(), offsets, vocabulary
        )

    return decoded(token_ids)


def encode_and_verify(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one pass, so token shards can be written with a round-trip check.

    Return a struct of ``packed_ids`` (little-endian uint32, the format trainers read) and ``decoded``.
    """

    def round_trip_batch(texts: Texts) -> pa.Array:
        ids, offsets = encode_texts(texts, vocabulary)
        packed = (
            Texts(ids.astype("<u4").view(np.uint8), 4 * offsets)
            .to_arrow()
            .cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [packed, decode_ids(ids, offsets, vocabulary)], ["packed_ids", "decoded"]
        )

    return make_text_udf(round_trip_batch, "packed_ids binary, decoded string")(text)


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. BPE merges run once per distinct word."""
    word_offsets = _find_word_offsets(texts, vocabulary)
    words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
    unique_words = Texts.of(words.dictionary)
    token_slots = merge_words(unique_words, vocabulary)
    is_added = pc.is_in(
        words.dictionary, pa.array(list(vocabulary.added), pa.large_binary())
    )
    for word_idx in pc.indices_nonzero(is_added).to_pylist():
        token_slots[
            unique_words.offsets[word_idx] : unique_words.offsets[word_idx + 1]
        ] = -1
        token_slots[unique_words.offsets[word_idx]] = vocabulary.added[
            words.dictionary[word_idx].as_py()
        ]

    word_indices = words.indices.to_numpy()
    token_counts = np.diff(lengths_to_offsets(token_slots >= 0)[unique_words.offsets])[
        word_indices
    ]
    return (
        token_slots[concat_ranges(unique_words.offsets[word_indices], token_counts)],
        lengths_to_offsets(token_counts)[np.searchsorted(word_offsets, texts.offsets)],
    )


def decode_ids(
    token_ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    """Decode flattened token ids into one string per offset range."""
    in_vocabulary = (token_ids >= 0) & (token_ids < len(vocabulary.tokens))
    tokens = Texts.of(vocabulary.tokens.take(pa.array(token_ids, mask=~in_vocabulary)))
    text_bytes = Texts(tokens.data, tokens.offsets[offsets]).to_arrow().to_pylist()
    return pa.array([data.decode(errors="replace") for data in text_bytes], pa.string())


def _find_word_offsets(texts: Texts, vocabulary: Vocabulary) -> np.ndarray:
    """Pre-tokenize the texts and return each word's start offset, followed by the final end offset.

    Merges never cross word boundaries. A word is an added token, a contraction, a whitespace run, or a run of letters,
    numbers or other symbols with an optional leading space. A whitespace run excludes its last character when
    non-whitespace follows.
    """
    data = texts.data
    char_classes = classify_characters(texts.data)
    added_spans = _find_added_token_spans(texts, vocabulary)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[added_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    after_space = 1 + np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_boundary[last_space] = True
    is_boundary[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for position, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + position]]
            matches = matches[data[matches + position] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_added_token_spans(texts: Texts, vocabulary: Vocabulary) -> np.ndarray:
    spans = []
    if vocabulary.added:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        )
        data = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            spans += [match.span() for match in pattern.finditer(data, start, stop)]
    return np.array(spans, np.int64).reshape(-1, 2)
