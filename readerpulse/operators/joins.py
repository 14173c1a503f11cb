"""Join helpers that only broadcast a side whose size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in encoded bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Row count and an upper estimate of the encoded size of ``df``, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    return int(row["bytes"] or 0) + 16 * int(row["rows"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is at most ``max_bytes``.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits partitions of hot keys.
    """
    if max_bytes <= 0:
        return df
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


# Rows of a device are dealt to so many tasks, by their article, so that a busy device does not fill one.
DEVICE_SHARES = 8
SHARE = "device_share"


def join_devices(rows: DataFrame, devices: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``rows`` with the columns of their device, NULL where ``devices`` (one row each) lacks it.

    Rows that are dealt by device and ``device_share`` stay where they are: a large ``devices`` comes to each share.
    """
    side = broadcast_if_small(devices, max_bytes)
    if SHARE not in rows.columns or side is not devices:
        return rows.join(side, "deviceid", "left")
    shares = F.explode(F.sequence(F.lit(0), F.lit(DEVICE_SHARES - 1)))
    # A task holds its few devices, rather than sort its many rows.
    return rows.join(devices.withColumn(SHARE, shares).hint("shuffle_hash"), ["deviceid", SHARE], "left")
