"""Running aggregates and first-in-first-out matching for keys of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.min: F.least, F.max: F.greatest}


def running(
    df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], totals: Mapping[str, tuple[Callable, Column | str]], itself: bool = True
) -> DataFrame:
    """Add aggregates over all rows of the same ``keys`` up to each row, in ``order``.

    ``totals`` maps a new column to ``F.sum``, ``F.min`` or ``F.max`` and what it takes. ``block``
    is a column that rises with the order, such as the day. Rows are only sorted
    within a key's block, and what came before the block is added from
    the blocks' own totals, so a key that holds a large share of all rows is spread
    over as many tasks as it has blocks. Without ``itself`` a row's own value is left out.
    Keys and blocks aren't null.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys, block).agg(*[total(value).alias(f"_{name}") for name, (total, value) in totals.items()])
    blocks = blocks.select(*keys, block, *[total(f"_{name}").over(before).alias(f"_{name}") for name, (total, _) in totals.items()])
    found = df.join(blocks, [*keys, block])
    return found.select(*df.columns, *[_COMBINE[total](F.col(f"_{name}"), total(value).over(inside)).alias(name) for name, (total, value) in totals.items()])


def taken_back(moves: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], units_per_part: int = 256) -> DataFrame:
    """Match units that go back with the oldest ones that came in and are still there.

    ``moves`` has ``units``, above zero for what comes in and below for what goes back,
    and a unique ``order`` within its ``keys``. The result has a struct ``back`` and a struct ``came``, each a row
    of ``moves``, and the ``units`` matched; ``came`` is null for units that find nothing.

    Units are numbered by running totals, so every row covers a stretch of numbers, and
    rows match where their stretches overlap. What finds nothing when it goes back
    never takes later units: it is how far the balance has fallen below zero. Stretches meet in parts of
    ``units_per_part`` numbers, so that the rows of one key are not all compared.
    """
    names = moves.columns
    units = F.col("units").cast("bigint")
    sums = {"_in": (F.sum, F.greatest(units, F.lit(0))), "_out": (F.sum, F.greatest(-units, F.lit(0)))}
    found = running(moves, keys, block, order, sums).withColumn("_left", F.col("_in") - F.col("_out"))
    found = running(found, keys, block, order, {"_lowest": (F.min, "_left")}, itself=False)
    row = F.struct(*names)
    missed_before = F.greatest(-F.coalesce("_lowest", F.lit(0)), F.lit(0))
    missed = F.greatest(missed_before, -F.col("_left"))
    back = found.where("units < 0").select(*keys, row.alias("back"), (F.col("_out") + units - missed_before).alias("a"), (F.col("_out") - missed).alias("b"), (missed - missed_before).alias("missed"))
    came = found.where("units > 0").select(*keys, row.alias("came"), (F.col("_in") - units).alias("c"), F.col("_in").alias("d"))

    def part(number: str | Column) -> Column:
        return F.floor(number / F.lit(units_per_part))

    cut_back = back.where("a < b").withColumn("part", F.explode(F.sequence(part(F.col("a")), part(F.col("b") - 1))))
    cut_came = came.withColumn("part", F.explode(F.sequence(part(F.col("c")), part(F.col("d") - 1))))
    start = F.greatest("a", "c")
    both = cut_back.join(cut_came, [*keys, "part"]).where((start < F.least("b", "d")) & (part(start) == F.col("part")))
    matched = both.select("back", "came", (F.least("b", "d") - start).alias("units"))
    alone = back.where("missed > 0").select("back", F.lit(None).cast(matched.schema["came"].dataType).alias("came"), F.col("missed").alias("units"))
    return matched.union(alone)
