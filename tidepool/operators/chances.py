"""Chances of an outcome, learnt from groups of rows that never include the row itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group's own rate weighs as much as the wider group's once it has so many rows. Traits that tell little would otherwise add noise.
PRIOR_ROWS = 50


def held_out_chance(rows: DataFrame, outcome: str, fold: Column, traits: Sequence[Column], prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """``rows`` with ``chance``: the likely mean of ``outcome`` (0 or 1), learnt from the other folds only.

    Groups narrow down trait by trait: first all rows, then those with the same first trait, then
    also the same second one, and so on. Each group's rate is drawn towards that of the
    wider group before it, the more so the fewer rows it has. A null trait counts as empty
    text; rows with a null outcome get a chance but teach nothing. Without any row in other folds the
    chance is one half.

    The rows are read once and counted into cells of equal traits and fold; all rates
    come from these few cells.
    """
    names = [f"_trait_{k}" for k in range(len(traits))]
    marked = rows.select("*", fold.alias("_fold"), *[F.coalesce(t.cast("string"), F.lit("")).alias(n) for t, n in zip(traits, names, strict=True)])
    cells = marked.groupBy("_fold", *names).agg(F.count(outcome).alias("_n"), F.coalesce(F.sum(outcome), F.lit(0)).alias("_hits"))
    chance = F.lit(0.5)
    for depth in range(len(names) + 1):
        alike, own = Window.partitionBy(*names[:depth]), Window.partitionBy("_fold", *names[:depth])
        n, hits = (F.sum(c).over(alike) - F.sum(c).over(own) for c in ("_n", "_hits"))
        weight = prior_rows if depth else 1e-9
        cells = cells.withColumn("chance", (hits + weight * chance) / (n + weight))
        chance = F.col("chance")
    return marked.join(cells.drop("_n", "_hits"), ["_fold", *names]).select(*rows.columns, "chance")
