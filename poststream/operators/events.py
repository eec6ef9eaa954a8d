"""Numeric event handlers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def odd_value_filter(events: DataFrame) -> DataFrame:
    """Events whose value leaves remainder 1 on division by 2.

    ``%`` is the truncated remainder, whose sign follows the dividend, so
    negative odd values (remainder -1), zero and even values are dropped.
    Works the same on a table and on a stream.
    """
    return events.filter(F.col("value") % 2 == 1).select("seq", "value")


#: Reference SQL (DuckDB): events with an odd, positive remainder.
ODD_VALUES_SQL = "SELECT seq, value FROM ring_events WHERE value % 2 = 1"
