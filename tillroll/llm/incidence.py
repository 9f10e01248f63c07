"""Build a compressed document-by-n-gram incidence matrix for computing overlaps between documents.

Columns with a single entry contribute to no overlap and are dropped. Columns with identical document sets, such as the
n-grams of a shared passage, are merged into one column weighted by their count. N-grams and merged columns are
identified by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, find_run_starts, splitmix64
from tillroll.llm.texts import (
    Texts,
    find_words,
    hash_ngrams,
    hash_spans,
    lower_ascii,
    count_distinct_hashes,
)
from tillroll.workspace import stage

ENTRIES_PER_STRIPE = 1_000_000
LEAST_STRIPES = 256
# A task packs about a million entries at a time. A higher fan-out would leave too few entries per packet.
MAX_FAN_OUT = 16_384
# An n-gram is hot once it has been seen in this many documents. The list of hot n-grams is sent to every task, so its
# size is capped; n-grams beyond the cap are processed normally, which does not affect the result.
HOT_DOCUMENTS = 256
MAX_HOT_NGRAMS = 1_000_000

_LEAST_NEIGHBOURS = 3
_SLICES_PER_PACKET = 8
_PACKET_SCHEMA = "stripe long, ids binary, ngrams binary"
_ENTRY_NAMES = ["id", "holders", "column", "weight"]


@dataclass(frozen=True)
class _NgramSets:
    """The distinct n-grams of each document in a slice, stored in one flat array."""

    ids: np.ndarray
    sizes: np.ndarray
    ngrams: np.ndarray

    def digests(self) -> list[bytes | None]:
        ngrams_by_doc = np.split(self.ngrams, lengths_to_offsets(self.sizes)[1:-1])
        return [
            hashlib.blake2b(ngrams, digest_size=16).digest() if len(ngrams) else None
            for ngrams in ngrams_by_doc
        ]


def build_incidence_matrix(docs: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Return document statistics and matrix entries, using two scans of documents with a unique ``id`` and a ``text``.

    The first DataFrame has one row per document: ``id``, the ``size`` of its n-gram set and a ``digest`` of that set
    (null if empty). The second has one row per entry: ``id``, ``column``, ``weight`` and ``holders``, which is constant
    within a column and orders the columns from rare to common.

    Entries are hash-partitioned by column into stripes and shuffled in packed arrays, at about nine bytes each. To
    avoid skew, hot n-grams are partitioned by document instead and their columns are not merged. Above ``MAX_FAN_OUT``
    stripes, a two-stage shuffle keeps the packed arrays large without changing the overlaps.
    """
    stats_df = stage(
        docs.mapInArrow(
            partial(_compute_doc_and_ngram_stats, n=n),
            "id long, size long, digest binary, ngram long, holders long",
        )
    )
    doc_stats_df = stats_df.filter(F.col("id").isNotNull()).select(
        "id", "size", "digest"
    )
    hot_stats = (
        stats_df.filter(F.col("ngram").isNotNull())
        .groupBy("ngram")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") >= HOT_DOCUMENTS)
        .orderBy(F.desc("holders"), "ngram")
        .limit(MAX_HOT_NGRAMS)
        .toArrow()
        .sort_by("ngram")
    )
    num_docs, num_entries = doc_stats_df.agg(F.count("*"), F.sum("size")).first()
    required_stripes = max(
        LEAST_STRIPES, math.ceil((num_entries or 0) / ENTRIES_PER_STRIPE)
    )
    num_bundles = min(required_stripes, MAX_FAN_OUT)
    num_stripes = num_bundles * math.ceil(required_stripes / num_bundles)
    # Document frequencies of hot n-grams are lower bounds. The offset sorts them after every exactly counted column.
    hot_ngrams = hot_stats["ngram"].to_numpy()
    hot_sort_keys = hot_stats["holders"].to_numpy() + num_docs

    def reduce_stripe(packets: pa.Table) -> pa.Table:
        ids, ngrams = _unpack_entries(packets)
        if packets["stripe"][0].as_py() < num_stripes:
            return _merge_shared_columns(ids, ngrams)
        sort_keys = hot_sort_keys[np.searchsorted(hot_ngrams, ngrams)]
        return pa.table([ids, sort_keys, ngrams, np.ones_like(ids)], _ENTRY_NAMES)

    packets_df = docs.mapInArrow(
        partial(_pack_entries, n=n, hot=hot_ngrams, stripes=num_bundles), _PACKET_SCHEMA
    )
    matrix_df = (
        _split_bundles(packets_df, num_bundles, num_stripes)
        .groupBy("stripe")
        .applyInArrow(reduce_stripe, "id long, holders long, column long, weight long")
        .groupBy("id", "holders", "column")
        .agg(F.sum("weight").alias("weight"))
    )
    return doc_stats_df, matrix_df


def _iter_ngram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[_NgramSets]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for rows, texts in Texts.of(batch["text"]).in_slices():
            words = find_words(texts)
            word_hashes = hash_spans(
                lower_ascii(texts.data), words.starts, words.lengths
            )
            ngrams, _, sizes = count_distinct_hashes(
                *hash_ngrams(word_hashes, words.counts, n)
            )
            yield _NgramSets(ids[rows], sizes, ngrams.view(np.int64))


def _compute_doc_and_ngram_stats(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, plus one row per n-gram that occurs in several documents of the same slice."""
    column_names = ["id", "size", "digest", "ngram", "holders"]
    for sets in _iter_ngram_sets(batches, n):
        nulls = pa.nulls(len(sets.ids), pa.int64())
        yield pa.record_batch(
            [sets.ids, sets.sizes, pa.array(sets.digests(), pa.binary()), nulls, nulls],
            column_names,
        )
        ngrams, doc_freq = np.unique(sets.ngrams, return_counts=True)
        frequent = np.flatnonzero(doc_freq >= _LEAST_NEIGHBOURS)
        nulls = pa.nulls(len(frequent), pa.int64())
        null_digests = pa.nulls(len(frequent), pa.binary())
        yield pa.record_batch(
            [nulls, nulls, null_digests, ngrams[frequent], doc_freq[frequent]],
            column_names,
        )


def _pack_entries(
    batches: Iterator[pa.RecordBatch], n: int, hot: np.ndarray, stripes: int
) -> Iterator[pa.RecordBatch]:
    partitioned_slices = (
        _partition_entries(sets, hot, stripes) for sets in _iter_ngram_sets(batches, n)
    )
    return map(_build_packets, batched(partitioned_slices, _SLICES_PER_PACKET))


def _split_bundles(packets_df: DataFrame, num_bundles: int, stripes: int) -> DataFrame:
    """Repartition packets from coarse stripes (bundles) into ``stripes`` stripes, a multiple of ``num_bundles``.

    Each bundle is salted into one ``lane`` per output stripe, so a repacked group is no larger than a stripe.
    """
    if num_bundles == stripes:
        return packets_df

    def repack(packets: pa.Table) -> pa.Table:
        ids, ngrams = _unpack_entries(packets)
        is_hot = np.full(len(ids), packets["stripe"][0].as_py() >= num_bundles)
        return pa.table(
            _build_packets(
                ((_assign_stripes(ids, ngrams, is_hot, stripes), ids, ngrams),)
            )
        )

    salted_df = packets_df.withColumn(
        "lane", F.pmod(F.xxhash64("ids"), F.lit(stripes // num_bundles))
    )
    return salted_df.groupBy("stripe", "lane").applyInArrow(repack, _PACKET_SCHEMA)


def _build_packets(slices: tuple[tuple[np.ndarray, ...], ...]) -> pa.RecordBatch:
    """Pack the slices' entries into one row per non-empty stripe. Document ids are delta-encoded and compressed."""
    order = np.argsort(
        np.concatenate([stripe_ids for stripe_ids, _, _ in slices]), kind="stable"
    )
    stripe_ids, ids, ngrams = (
        np.concatenate(arrays)[order] for arrays in zip(*slices, strict=True)
    )
    run_starts = find_run_starts(stripe_ids)
    packed_ids = [
        pa.compress(np.diff(chunk, prepend=0), "zstd", asbytes=True)
        for chunk in np.split(ids, run_starts)[1:]
    ]
    packed_ngrams = Texts(
        ngrams.view(np.uint8), ngrams.itemsize * np.append(run_starts, len(ngrams))
    ).to_arrow()
    columns = [
        stripe_ids[run_starts].astype(np.int64),
        pa.array(packed_ids, pa.binary()),
        packed_ngrams.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["stripe", "ids", "ngrams"])


def _partition_entries(
    sets: _NgramSets, hot: np.ndarray, stripes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stripe, document id and n-gram of each entry.

    Among documents with identical n-gram sets, only the smallest id is ever compared, so hot entries are dropped for
    the other duplicates in the slice.
    """
    ids = np.repeat(sets.ids, sets.sizes)
    is_hot = np.zeros(len(sets.ngrams), bool)
    keep_mask = np.ones(len(ids), bool)
    if len(hot):
        is_hot = hot.take(np.searchsorted(hot, sets.ngrams), mode="clip") == sets.ngrams
        digests = sets.digests()
        representative_rows = {
            digests[row]: row for row in np.argsort(sets.ids)[::-1].tolist()
        }
        keep_mask = ~is_hot | np.repeat(
            [representative_rows[digest] == row for row, digest in enumerate(digests)],
            sets.sizes,
        )
    return (
        _assign_stripes(ids, sets.ngrams, is_hot, stripes)[keep_mask],
        ids[keep_mask],
        sets.ngrams[keep_mask],
    )


def _assign_stripes(
    ids: np.ndarray, ngrams: np.ndarray, is_hot: np.ndarray, stripes: int
) -> np.ndarray:
    """Assign stripes by n-gram hash. Hot entries are hashed by document id into a separate, higher range of stripes."""
    stripe_ids = (ngrams.view(np.uint64) % stripes).astype(
        np.min_scalar_type(2 * stripes)
    )
    stripe_ids[is_hot] = stripes + splitmix64(ids[is_hot]) % stripes
    return stripe_ids


def _unpack_entries(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed_ngrams = packets["ngrams"].to_pylist()
    ids = [
        np.frombuffer(
            pa.decompress(id_bytes, len(ngram_bytes), "zstd"), np.int64
        ).cumsum()
        for id_bytes, ngram_bytes in zip(
            packets["ids"].to_pylist(), packed_ngrams, strict=True
        )
    ]
    return np.concatenate(ids), np.frombuffer(b"".join(packed_ngrams), np.int64)


def _merge_shared_columns(ids: np.ndarray, ngrams: np.ndarray) -> pa.Table:
    """Drop single-document columns and merge those with identical document sets, keyed by a hash of the set."""
    order = np.argsort(ngrams)
    ids = ids[order]
    run_starts = find_run_starts(ngrams[order])
    doc_freq = np.diff(run_starts, append=len(ids))
    ids = ids[np.repeat(doc_freq > 1, doc_freq)]
    doc_freq = doc_freq[doc_freq > 1]
    column_ids = np.repeat(
        np.add.reduceat(splitmix64(ids), lengths_to_offsets(doc_freq)[:-1]).view(
            np.int64
        ),
        doc_freq,
    )
    order = np.lexsort([ids, column_ids])
    run_starts = find_run_starts(ids[order], column_ids[order])
    unique_indices = order[run_starts]
    weights = np.diff(run_starts, append=len(ids))
    return pa.table(
        [
            ids[unique_indices],
            np.repeat(doc_freq, doc_freq)[unique_indices],
            column_ids[unique_indices],
            weights,
        ],
        _ENTRY_NAMES,
    )
