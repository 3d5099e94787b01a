"""Decide whether to broadcast a DataFrame based on its measured size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.ledgerlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. The scan stops at the row limit."""
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    if int(max_bytes) <= 0:
        return False
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("width"))
    limited_sizes = row_sizes.coalesce(1).limit(MAX_BROADCAST_ROWS + 1)
    row_count, total_bytes = limited_sizes.agg(F.count("*"), F.sum("width")).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. It should be materialized or cheap to compute."""
    return F.broadcast(df) if fits_in_broadcast(df) else df
