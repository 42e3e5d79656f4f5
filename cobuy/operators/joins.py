"""Size-checked broadcast of join sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when its rows, written as JSON text, take at most this many bytes.
BROADCAST_MAX_BYTES = 256 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the rows of ``df`` take at most ``max_bytes`` as JSON text (summed per partition, not estimated)."""
    return (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast for ``df`` when its size is proven small.

    Beyond the bound the plain DataFrame is returned and the join shuffles
    (or adaptive execution converts it once real sizes are known).
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
