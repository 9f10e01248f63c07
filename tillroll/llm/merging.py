"""Byte-pair merging: merge the lowest-ranked pair of adjacent tokens, leftmost first, until no merge applies."""

import heapq

import numpy as np

from tillroll.llm.texts import Texts
from tillroll.llm.vocabulary import NO_MERGE, Vocabulary

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap instead.
MAX_SCAN_WORD_BYTES = 128


def merge_words(words: Texts, vocabulary: Vocabulary) -> np.ndarray:
    """Return an array aligned with ``words.data`` where each word's span holds its token ids, right-padded with -1."""
    byte_ids = vocabulary.byte_ids[words.data]
    lengths = np.diff(words.offsets)
    token_ids = np.full(len(byte_ids), -1, np.int32)
    is_short = lengths <= MAX_SCAN_WORD_BYTES
    _merge_by_scanning(
        byte_ids, words.offsets[:-1][is_short], lengths[is_short], vocabulary, token_ids
    )
    if not is_short.all():
        ranks = dict(
            zip(vocabulary.pairs.tolist(), range(len(vocabulary.pairs)), strict=True)
        )
        for start, length in zip(
            words.offsets[:-1][~is_short], lengths[~is_short], strict=True
        ):
            merged = _merge_with_heap(
                byte_ids[start : start + length].tolist(), ranks, vocabulary.merged
            )
            token_ids[start : start + len(merged)] = merged
    return token_ids


def _merge_by_scanning(
    byte_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    out: np.ndarray,
) -> None:
    """Apply merges with a vectorised scan, writing the token ids to ``out``.

    Each word is a contiguous row of tokens, plus a row with the merge rank of the boundary after each token. Each step
    merges the lowest-ranked pair in every row and recomputes the two adjacent ranks. This shortens every row by one
    token, so words with the same token count are processed as one batch, longest first.
    """
    max_length = int(lengths.max(initial=0))
    offsets = np.empty(0, np.int64)
    tokens, ranks = np.empty((2, 0, max_length), np.int32)
    for width in range(max_length, 0, -1):
        new_offsets = starts[lengths == width]
        new_tokens = byte_ids[new_offsets[:, None] + np.arange(width)]
        new_ranks = np.full(new_tokens.shape, NO_MERGE, np.int32)
        new_ranks[:, :-1] = vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        offsets, tokens, ranks = (
            np.append(offsets, new_offsets),
            np.vstack([tokens, new_tokens]),
            np.vstack([ranks, new_ranks]),
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != NO_MERGE
        out[offsets[~can_merge, None] + np.arange(width)] = tokens[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
        offsets, merge_pos, row_idx = (
            offsets[can_merge],
            merge_pos[can_merge],
            np.arange(np.count_nonzero(can_merge)),
        )
        tokens, ranks = (
            values[keep_mask].reshape(len(row_idx), width - 1)
            for values in (tokens, ranks)
        )
        tokens[row_idx, merge_pos] = vocabulary.merged[min_ranks[can_merge]]
        for boundary in (merge_pos - 1, merge_pos):
            in_bounds = (boundary >= 0) & (boundary < width - 2)
            word_idx = row_idx[in_bounds]
            pos = boundary[in_bounds]
            ranks[word_idx, pos] = vocabulary.ranks(
                tokens[word_idx, pos], tokens[word_idx, pos + 1]
            )


def _merge_with_heap(
    tokens: list[int], ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    """Merge in the same order as the scan, using a min-heap over a linked list of tokens and skipping stale entries."""
    end = len(tokens)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))

    def get_pair_rank(pos: int) -> int | None:
        if pos < 0 or tokens[pos] < 0 or next_pos[pos] == end:
            return None
        return ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

    heap = sorted(
        (rank, pos) for pos in range(end) if (rank := get_pair_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == rank:
            tokens[pos], tokens[next_pos[pos]] = int(merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (new_rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (new_rank, neighbour))
    return [token for token in tokens if token >= 0]
