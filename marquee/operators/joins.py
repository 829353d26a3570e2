"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have and still be broadcast by
# ``broadcast_if_small``.  Lookup tables here are a few narrow columns, so this
# keeps a broadcast well under a hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Above the bound the table is returned unchanged and Spark plans a shuffle
    join (with AQE's skew handling).  The check is one count of a table that is
    meant to be small, usually already materialised.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def item_side(table: DataFrame) -> DataFrame:
    """A table of one or a few rows per item for joins with candidate pairs or ratings.

    Most users share the popular items, so pairs and ratings aren't shuffled by
    item unless the catalogue is too large to be broadcast.
    """
    return broadcast_if_small(table.checkpoint())


def user_side(table: DataFrame) -> DataFrame:
    """A table of one row per user, for joins on ``user_idx`` with the many candidates of each user.

    Joined by hash: candidates that are dealt by user already are neither
    shuffled nor sorted, and a task holds the few rows of its own users.
    """
    return table.hint("shuffle_hash")
