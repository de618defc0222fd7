"""Ready-made jobs over a folder of tables: documents, benchmark and conversations.

Every function takes a session and the folder, and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    chat, decontamination, divergence, language, lattice, licenses, lines, packing, search, sharding, simhash, spelling, wordpiece,
)
from tidepool.llm.storage import stored
from tidepool.session import work_path
from tidepool.sources.tables import read_table


def _held_out() -> Column:
    """One document in five, by its id, is never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the runs of lines that repeat 50 or more words of earlier text."""
    found = lines.deduplicated(read_table(spark, tables, "documents"))
    return found.select("doc.doc_id", "removed_lines", "text")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items occur in which documents, and how many edits apart."""
    return decontamination.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles at most two bits apart."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_distance=2).drop("text_key")


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and rules found in every document."""
    return licenses.license_scan(read_table(spark, tables, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe what reading them back gives.

    Per conversation: its number of turns, a SHA-256 of roles and texts, length and
    SHA-256 of the text to learn from, and the length of the formatted text.
    """
    found = chat.formatted(chat.as_tree(turns))
    found = found.select("conv_id", "text", chat.turns_of(F.col("text")).alias("turns"), chat.learnt_text(F.col("text"), F.col("loss")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every document whose id is divisible by 20."""
    rows = read_table(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    return search.search(rows, rows.where("id % 20 = 0"), k=10).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return wordpiece.token_counts(read_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' tokens, packed into sequences of at most 2048."""
    return packing.packed_sequences(read_table(spark, tables, "documents"), capacity=2048)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A place in one of 40 shards of near equal size for every document; the map of slots to shards is kept in the work folder."""
    placed = sharding.sharded(read_table(spark, tables, "documents"), shards=40, map_path=work_path(spark, "shard-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four labelled documents in five."""
    docs = read_table(spark, tables, "documents")
    found = language.identified(docs, language.fit(docs.where(~_held_out())))
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def divergent_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the words of each source of documents depart from its language's and from other sources'."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings grouped by links of a cosine of at least 0.95."""
    return lattice.near_duplicates(read_table(spark, tables, "embeddings"), threshold=0.95)


def word_forms(docs: DataFrame) -> DataFrame:
    """The words of ``docs``, each with a similar word that is at least five times as common."""
    return spelling.spelling_variants(stored(spelling.word_counts(docs), "word-counts"))
