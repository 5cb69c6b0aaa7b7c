"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import quote_identifier
from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize_with_count

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SLICE = 4096

# Any key beyond this limit holds under 0.1% of the rows, which adaptive query execution can balance.
MAX_HOT_KEYS = 1024

MAX_BROADCAST_ROWS = 100_000

# Maximum size of the join key Bloom filter in 64-bit words, regardless of key cardinality.
KEY_FILTER_WORDS = 1 << 19


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count. ``weight`` is the row count column of pre-aggregated input."""
    key_counts_df = df.groupBy(F.xxhash64(*keys).alias("key")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("size")
    )
    hot_keys_df = (
        key_counts_df.where(F.col("size") > ROWS_PER_SLICE)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    max_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    return {
        key: min(ceil(n_rows / ROWS_PER_SLICE), max_buckets)
        for key, n_rows in hot_keys_df.collect()
    }


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: dict[int, int] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the fact rows of hot keys and replicating their lookup rows per salt bucket.

    Unless ``hot_keys`` is given, detecting them takes an extra pass over ``facts_df``. The salt is a hash of the
    row, so it is deterministic across task retries.
    """
    hot_keys = find_hot_keys(facts_df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return facts_df.join(lookup_df, list(keys), how)
    key_hash_sql = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys)
    map_entries_sql = ", ".join(f"{key}L, {count}" for key, count in hot_keys.items())
    n_buckets = F.expr(
        f"IF({key_hash_sql} IN ({hot_keys_sql}), map({map_entries_sql})[{key_hash_sql}], 1)"
    )
    salt = F.when(
        n_buckets > 1, F.pmod(F.hash(*facts_df.columns), n_buckets)
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        facts_df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def dimension_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow dimension table, using a broadcast join if its row count allows and a salted join otherwise."""
    if dimension_df.count() <= MAX_BROADCAST_ROWS:
        return facts_df.join(F.broadcast(dimension_df), list(keys), how)
    return salted_join(facts_df, dimension_df, keys, how)


def possible_matches(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Prefilter ``df`` to the rows whose key may be in ``keys_df``, without shuffling ``df``.

    Uses a broadcast, single-hash Bloom filter of bounded size. A subsequent join must remove the false positives.
    """
    if any(dict(df.dtypes)[key] != dict(keys_df.dtypes)[key] for key in keys):
        # Skip the filter because equal values of different types hash differently.
        return df
    key_hash_sql = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    word_index = F.pmod(F.shiftright(F.expr(key_hash_sql), 6), KEY_FILTER_WORDS)
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash_sql} & 63))")
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def lookup_join(facts_df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join a fact table of any size to a large lookup table with a unique key.

    Spark cannot broadcast the left side of a left join. Semi-joining ``table`` to the fact keys first avoids shuffling
    it when the materialized facts are small. Otherwise, only the rows that pass the Bloom filter are shuffled.
    """
    facts_df, n_facts = materialize_with_count(facts_df)
    table = possible_matches(table, facts_df, key)
    matched_df = table.join(facts_df.select(key).distinct(), key, "left_semi")
    joined_df = salted_join(
        facts_df,
        matched_df,
        [key],
        "left",
        hot_keys={} if n_facts <= ROWS_PER_SLICE else None,
    )
    return joined_df.select(
        *facts_df.columns, *(name for name in table.columns if name != key)
    )
