"""Join helpers that salt skewed keys and broadcast small tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_BYTES = 8 << 20

# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# Maximum size of the key Bloom filter, in 64-bit words.
_FILTER_WORDS = 1 << 21


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, salting the join key to avoid skew.

    Table rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. ``rows`` is read twice and should be materialized. ``salt_by`` must vary within a key.
    """
    key = [key] if isinstance(key, str) else list(key)
    n_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    replicated_df = salted_df.select(*key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast, based on its JSON size."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if it is small, otherwise use ``salted_join``."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, salt_by, how)


def prefilter_by_key_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows matching ``keys_df``, plus some false positives, without shuffling ``rows``.

    Uses a single-hash Bloom filter of bounded size, so it can be broadcast for any number of keys.
    Tens of millions of keys start to saturate it and raise the false positive rate.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", expr("1L"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "semi")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, prefiltering so that only likely matches are shuffled."""
    return (
        prefilter_by_key_hash(rows, keys_df)
        .join(keys_df, keys_df.columns, "semi")
        .select(rows.columns)
    )
