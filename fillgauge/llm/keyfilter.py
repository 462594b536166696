"""A bit table of fixed size that tells which 64-bit keys may be in a set.

Its size never grows with the set, so it can be sent to every task.  A key of
the set always passes; others pass more often the fuller the table is, so an
exact join has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(keys: DataFrame, column: str, log2_slots: int = 17) -> np.ndarray:
    """The table of a bigint column's values: 2**log2_slots slots of 64 bits."""
    key = F.col(column)
    slots = (
        keys.where(key.isNotNull())
        .select(
            key.bitwiseAND(F.lit((1 << log2_slots) - 1)).cast("int").alias("slot"),
            F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {log2_slots}) & 63 as int))").alias("bit"),
        )
        .groupBy("slot")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << log2_slots, np.uint64)
    table[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the table's set."""
    log2_slots = np.uint64(len(table).bit_length() - 1)
    bits = table[keys & np.uint64(len(table) - 1)]
    return (bits >> ((keys >> log2_slots) & np.uint64(63))) & np.uint64(1) == 1
