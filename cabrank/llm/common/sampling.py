"""Deterministic hash-based sampling. Results depend only on row values, so they are stable across task retries."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 52


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash `keys` to a uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)


def downsample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample about `limit` rows, or all rows if there are at most `limit`, adding each row's random value as `draw`."""
    return df.withColumn("draw", uniform(*keys)).filter(
        col("draw") * df.count() < limit
    )


def collect_sample(sampled: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows. The input is already downsampled, so task output doesn't grow with the table."""
    return sampled.orderBy("draw").limit(limit).toArrow()


def assign_fold(key: str, num_folds: int) -> Column:
    """Return a row's zero-based fold: the CRC-32 of its key as a string, modulo `num_folds`."""
    return crc32(col(key).cast("string")) % num_folds
