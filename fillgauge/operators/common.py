"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size up to which a lookup table is broadcast to every task.  Lookup tables
# here are configuration (codes, weights, rules); beyond this bound the join
# stays a shuffle join and adaptive execution decides at run time.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its planned size is at most ``max_bytes``.

    The optimizer's size estimate of a scan is the size of its files and
    never shrinks below the output of the filters and aggregates above it,
    so it bounds what would be broadcast without running a job.
    """
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df
