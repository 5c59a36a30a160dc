"""Deterministic hashes for content fingerprints, reproducible sampling and shard assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, or null for null input.

    Shuffle this instead of the full text. The probability of any collision among a trillion
    texts is about one in 10^15.
    """
    return unhex(substring(sha2(text, 256), 1, 32))


def uniform_hash(key: Column, seed: str) -> Column:
    """Hash `key` and `seed` to a value in [0, 1). Different seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def assign_shard(key: Column, n_shards: int) -> Column:
    """Return a shard ID in [0, `n_shards`), uniformly distributed even for patterned keys."""
    return pmod(xxhash64(lit("shard"), key), lit(n_shards)).cast("int")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns` that, unlike plain ``xxhash64``, encodes null positions."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate function: return a short, order-independent checksum string of all rows."""
    return concat_ws(":", count("*"), F.sum(row_hash(columns).cast("decimal(28, 0)")))
