"""Column expressions: genre tokens, titles, decay, ranking gains.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation (higher-order array functions excepted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def genre_tokens(genres: str | Column) -> Column:
    """Pipe-delimited genres as an array: tokens trimmed, empties dropped, first copy kept.

    Null genres give an empty array.  Case is kept: 'Drama' and 'drama' differ.
    """
    col = F.col(genres) if isinstance(genres, str) else genres
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), r"\|"), lambda t: F.trim(t))
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def first_genre(genres: str | Column, unknown: str = "__unknown__") -> Column:
    """First non-empty trimmed genre token, or ``unknown``."""
    return F.coalesce(F.try_element_at(genre_tokens(genres), F.lit(1)), F.lit(unknown))


def decay_weight(ts: str | Column, max_ts: str | Column, half_life_days: float = 30.0) -> Column:
    """``0.5 ^ ((max_ts - ts) / (half_life_days * 86400))``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    max_ts = F.col(max_ts) if isinstance(max_ts, str) else max_ts
    return F.pow(F.lit(0.5), (max_ts - ts) / F.lit(half_life_days * SECONDS_PER_DAY))


def parse_decimal_long(text: str | Column) -> Column:
    """Trimmed text that is a plain decimal integer, as a long; anything else is null."""
    col = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast("long"))


def dcg_gain(rank: str | Column) -> Column:
    """``1 / log2(rank + 1)``."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.lit(1.0) / F.log2(rank + F.lit(1))


def ideal_dcg(n: str | Column) -> Column:
    """DCG of ranks 1..n (0 for n <= 0)."""
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), n.cast("int")), F.lit(0.0),
                    lambda acc, r: acc + F.lit(1.0) / F.log2(r + F.lit(1)))
    )
