"""Number functions: rating histograms, squares, roots and unit changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CM_TO_FEET = 0.0328


def vote_columns(prefix: str = "votes_", scores: int = 10) -> list[str]:
    """Names of the per-score vote-count columns, score 1 first."""
    return [f"{prefix}{i}" for i in range(1, scores + 1)]


def histogram_mean(counts: Sequence[Column], total: Column) -> Column:
    """Mean score from per-score counts: sum of score x count over ``total``.

    ``counts[i]`` holds the votes for score ``i + 1``. The weighted sum is a
    64-bit integer; the result is a double, null when ``total`` is 0 or null
    or any count is null.
    """
    weighted = sum((c.cast("long") * F.lit(i + 1) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    return F.try_divide(weighted.cast("double"), total.cast("double"))


def histogram_median(counts: Sequence[Column]) -> Column:
    """Median score from per-score counts (score ``i + 1`` has ``counts[i]`` votes).

    The scores are taken as a sorted list of n = sum(counts) values; the median
    is the mean of the values at 1-based ranks (n + 1) div 2 and n div 2 + 1.
    Null when n is 0 or any count is null.
    """
    running = []
    acc = None
    for c in counts:
        acc = c.cast("long") if acc is None else acc + c.cast("long")
        running.append(acc)
    n = running[-1]
    low_rank = F.floor((n + F.lit(1)) / F.lit(2))
    high_rank = F.floor(n / F.lit(2)) + F.lit(1)

    def score_at(rank: Column) -> Column:
        expr = None
        for i, r in enumerate(running):
            expr = F.when(r >= rank, F.lit(i + 1)) if expr is None else expr.when(r >= rank, F.lit(i + 1))
        return expr

    return F.when(n > 0, (score_at(low_rank) + score_at(high_rank)) / F.lit(2.0))


def square(x: Column) -> Column:
    """x * x as a 64-bit integer, so 50000 gives 2500000000 rather than overflowing."""
    return x.cast("long") * x.cast("long")


def square_root(x: Column) -> Column:
    """Square root as a double; a negative value gives NaN."""
    return F.sqrt(x.cast("double"))


def unit_convert(x: Column, factor: float = CM_TO_FEET) -> Column:
    """Multiply by a fixed conversion factor (centimetres to feet by default)."""
    return x * F.lit(factor)
