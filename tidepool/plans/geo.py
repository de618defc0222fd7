"""Jobs over nested geographic documents stored one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.json import CORRUPT_COLUMN, is_json_object, parse_json
from tidepool.operators.nearest import nearest_places
from tidepool.operators.nested import explode_records, flatten_structs
from tidepool.sources.files import read_whole_files, readable_documents
from tidepool.sources.tables import read_table

# Declared layout of one document.
GEO_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("updated", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("name", T.StringType()),
                                    T.StructField("category", T.StringType()),
                                    T.StructField("population", T.LongType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def geo_docs_read_multiline(spark: SparkSession, docs_path: str) -> DataFrame:
    """One typed nested row per document file.

    A file that is not one complete JSON object gives a row of nulls with the
    file text in ``_corrupt_record``; for every other file that column is
    null, even where a field did not fit its type (that field alone is null).
    """
    texts = read_whole_files(spark, docs_path)
    doc = parse_json(F.col("value"), GEO_SCHEMA)
    fields = [doc.getField(n).alias(n) for n in GEO_SCHEMA.fieldNames()]
    corrupt = F.when(~is_json_object(F.col("value")), F.col("value")).alias(CORRUPT_COLUMN)
    return texts.select(*fields, corrupt)


def readable_geo_docs(spark: SparkSession, docs_path: str) -> DataFrame:
    """Only documents whose file is one complete JSON object."""
    return readable_documents(spark, docs_path, GEO_SCHEMA)


def geo_docs_flatten(spark: SparkSession, docs_path: str) -> DataFrame:
    """Readable documents with every struct expanded into path-named columns;
    the features array stays whole."""
    return flatten_structs(readable_geo_docs(spark, docs_path))


FEATURE_NAMES = {"id": "feature_id", "type": "feature_type"}


def geo_features(docs: DataFrame) -> DataFrame:
    """One flattened row per feature beside its document's id and meta fields."""
    return explode_records(
        docs,
        "features",
        keep={"doc_id": "id", "meta_id": "meta.id", "meta_name": "meta.name"},
        element_prefix=FEATURE_NAMES,
    )


def geo_features_explode(spark: SparkSession, docs_path: str) -> DataFrame:
    """One row per feature of every readable document."""
    return geo_features(readable_geo_docs(spark, docs_path))


def feature_counts(features: DataFrame) -> DataFrame:
    """Per category: features, features with a population, and their total."""
    pop = F.col("properties_population")
    return features.groupBy(F.col("properties_category").alias("category")).agg(
        F.count(F.lit(1)).alias("features"),
        F.count(pop).alias("with_population"),
        F.sum(pop).alias("population_sum"),
    )


def geo_feature_counts(spark: SparkSession, docs_path: str) -> DataFrame:
    """Feature count and known population per feature category."""
    return feature_counts(geo_features_explode(spark, docs_path))


def geo_nearest_features(spark: SparkSession, tables_root: str, k: int = 3) -> DataFrame:
    """The nearest other places to every place in the geo documents, across all documents.

    Features without coordinates, or with ones that aren't pairs of longitude and latitude, are no places.
    """
    docs = read_table(spark, tables_root, "geo_docs").select("file_name", parse_json(F.col("body"), GEO_SCHEMA).alias("doc"))
    features = docs.select("file_name", F.posexplode("doc.features").alias("position", "feature"))
    numbers = features.select(F.struct("file_name", (F.col("position") + 1).alias("position")).alias("place"), F.col("feature.geometry.coordinates").alias("c"))
    points = F.transform(F.sequence(F.lit(0), F.size("c") - 2, F.lit(2)), lambda i: F.struct(F.get("c", i).alias("lon"), F.get("c", i + 1).alias("lat")))
    numbers = numbers.where((F.size("c") >= 2) & (F.size("c") % 2 == 0)).withColumn("points", points)
    on_globe = F.forall("points", lambda p: F.coalesce((F.abs(p["lon"]) <= 180) & (F.abs(p["lat"]) <= 90), F.lit(False)))
    found = nearest_places(numbers.where(on_globe), k)
    return found.select("place.file_name", "place.position", "rank", F.col("near.file_name").alias("near_file"), F.col("near.position").alias("near_position"), "distance_km")
