"""Language-agnostic composition and repetition statistics for separating prose from low-quality text."""

import string

import numpy as np

from tillroll.llm.arrays import lengths_to_row_indices
from tillroll.llm.texts import (
    Texts,
    find_spans,
    find_words,
    hash_ngrams,
    hash_spans,
    lower_ascii,
    count_distinct_hashes,
)

_BYTE_GROUPS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "line_end": b"\n",
    "pause": b".,;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]{}<>",
    "symbol": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def compute_document_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Return each statistic as an array with one value per document. All statistics are 0 for empty text."""
    byte_lengths = np.diff(texts.offsets)
    num_docs = len(texts)
    histogram = np.bincount(
        np.repeat(256 * np.arange(num_docs), byte_lengths) + texts.data,
        minlength=256 * num_docs,
    )
    byte_shares = _safe_ratio(histogram.reshape(num_docs, 256), byte_lengths[:, None])
    words = find_words(texts)
    lines = find_spans(texts, texts.data != ord("\n"))
    word_to_doc = lengths_to_row_indices(words.counts)
    line_to_doc = lengths_to_row_indices(lines.counts)
    word_hashes = hash_spans(lower_ascii(texts.data), words.starts, words.lengths)
    word_last_bytes, line_last_bytes = (
        texts.data[spans.starts + spans.lengths - 1] for spans in (words, lines)
    )
    repeats_previous_word = np.zeros(len(word_hashes), bool)
    repeats_previous_word[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        word_to_doc[1:] == word_to_doc[:-1]
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(word_to_doc, values, num_docs), words.counts)

    def average_over_lines(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(line_to_doc, values, num_docs), lines.counts)

    return {
        "words": words.counts,
        "lines": lines.counts,
        **{
            f"{name}_share": byte_shares[:, list(group)].sum(axis=1)
            for name, group in _BYTE_GROUPS.items()
        },
        "letter_share": byte_shares[:, _IS_LETTER].sum(axis=1),
        "byte_entropy": -(
            byte_shares * np.log2(np.where(byte_shares > 0, byte_shares, 1))
        ).sum(axis=1),
        "mean_word_length": average_over_words(words.lengths),
        "short_word_share": average_over_words(words.lengths <= 3),
        "long_word_share": average_over_words(words.lengths > 20),
        "odd_word_start_share": average_over_words(
            ~_IS_LETTER[texts.data[words.starts]]
        ),
        "odd_word_end_share": average_over_words(~_IS_LETTER[word_last_bytes]),
        "stutter_share": average_over_words(repeats_previous_word),
        "mean_line_length": average_over_lines(lines.lengths),
        "finished_line_share": average_over_lines(
            np.isin(line_last_bytes, list(b'.?"'))
        ),
        **_compute_repetition_stats("word", word_hashes, words.counts),
        **_compute_repetition_stats(
            "trigram", *hash_ngrams(word_hashes, words.counts, 3)
        ),
        **_compute_repetition_stats(
            "line", hash_spans(texts.data, lines.starts, lines.lengths), lines.counts
        ),
    }


def _compute_repetition_stats(
    unit: str, hashes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    _, occurrences, distinct_counts = count_distinct_hashes(hashes, counts)
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, lengths_to_row_indices(distinct_counts), occurrences - 1)
    return {
        f"repeated_{unit}_share": _safe_ratio(counts - distinct_counts, counts),
        f"top_{unit}_share": _safe_ratio(max_repeats, counts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
