"""Association rules between items that are bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_path

RULE_SCHEMA = "antecedent array<string>, consequent string, baskets bigint, confidence double, lift double"


def basket_rules(lines: DataFrame, basket: str, item: str, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Rules 'baskets with all of ``antecedent`` also hold ``consequent``'.

    Both limits are included. The support limit becomes a whole number of baskets
    first, by exact arithmetic: as a product of floating-point numbers it can miss
    baskets right on the limit. No lines give no rules.
    """
    spark, path = lines.sparkSession, work_path(lines.sparkSession, "baskets")
    lines.groupBy(basket).agg(F.collect_set(item).alias("items")).select("items").write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULE_SCHEMA)
    least = max(1, math.ceil(Fraction(str(min_support)) * total))
    if least > total:
        return spark.createDataFrame([], RULE_SCHEMA)
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("baskets"),
        "confidence",
        "lift",
    )
