"""Tell every task which rows of a table a later join needs.

The filter has a fixed size.  Where more keys are wanted than it has room for
it lets more rows through; it never holds one back that is wanted.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter (8 MB).
BITS = 1 << 26


def send_filter(keys: DataFrame) -> Broadcast:
    """Send a filter for the values of a table's only column, of type long."""
    place = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(BITS)).cast("int").alias("place"))
    words = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits")).toArrow()
    bits = np.zeros(BITS >> 6, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys the filter lets through."""
    place = keys % BITS
    return (bits[place >> 6] >> (place & 63)) & 1 == 1
