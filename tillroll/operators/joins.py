"""Join helpers for skewed keys, such as a best seller or a wholesale customer, and for tables with few matching keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.partitioning import LINES_PER_TASK, LINES_PER_TASK_SETTING
from tillroll.settings import get_positive_int_conf
from tillroll.workspace import stage

BLOOM_FILTER_WORDS = 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a computed lookup table of unknown size with one row per key.

    The lookup table is staged first so that Spark knows its actual size and broadcasts it if it is under
    ``spark.sql.autoBroadcastJoinThreshold``, avoiding a shuffle of ``df``. Otherwise each side gets its own shuffle,
    which is the only plan shape in which adaptive query execution splits a skewed key across tasks. Joining directly
    to an aggregate on the same key would send all rows for that key to one task. For the same reason, group by the
    join key before this join rather than immediately after it.
    """
    return df.join(stage(lookup_df), join_key, how)


def with_hash_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a hash join hint to a materialised table with one row per key, so the large side never sorts or spills.

    Uses a broadcast join if the table is within the per-task row limit, and a shuffle hash join otherwise.
    """
    can_broadcast = lookup_df.count() <= get_positive_int_conf(
        lookup_df.sparkSession, LINES_PER_TASK_SETTING, LINES_PER_TASK
    )
    return lookup_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    Key types must match on both sides; nulls compare equal. ``keys_df`` is broadcast as a Bloom filter of at most
    ``BLOOM_FILTER_WORDS`` rows. False positives become increasingly common beyond about ten million keys, so the
    first result always needs an exact join or aggregation.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.lit(0)
    for offset in (40, 46, 52):
        bitmask = bitmask.bitwiseOR(
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
            )
        )
    bloom_df = stage(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)
