"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language, lines, packing, simhash
from tidepool.llm.storage import stored, text_key
from tidepool.sources.tables import read_table

SURE = 0.5


def _like(docs: DataFrame, text: str) -> list:
    """The columns of ``docs`` out of the struct ``doc``, with another text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is told with a score of at least one half; those without letters go.

    Without any labelled document no language is known, and none stays.
    """
    found = language.identified(docs, language.fit(docs)).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE))
    return found.select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that repeat earlier text; documents of which nothing is left go."""
    found = lines.deduplicated(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return found.select(*_like(docs, "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    Rows that share that doc_id all stay; of other rows that share a doc_id, only those
    whose own text is a near duplicate go.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    copies = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    copies = stored(copies, "copies")  # its size is then known, and while it is small the texts aren't shuffled
    same = docs["doc_id"].eqNullSafe(F.col("of_id")) & (text_key() == F.col("of_key"))
    return docs.join(copies, same, "left_anti").select(*docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, give or take a few edits."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048."""
    return packing.packed_sequences(docs, capacity=2048)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing every stage's result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
