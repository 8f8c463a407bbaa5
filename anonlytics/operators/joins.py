"""Joins against lookup tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def fits_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``side`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however large
    the side turns out to be.
    """
    return side.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Column | list[str] | str,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting the lookup only when its size is proven small.

    Beyond the bound the join falls back to a shuffle join planned by Catalyst
    (sort-merge, with AQE free to re-plan it at run time).
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return facts.join(side, on, how)
