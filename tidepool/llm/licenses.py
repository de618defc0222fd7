"""Finding licence statements in documents with ordered signature rules, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.license_rules import CONFIDENCE, rules
from tidepool.llm.storage import text_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that separate words, and everything else.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_GATE_WORDS = (
    "licen[cs]e|lizenz|spdx|commons|cc0|gnu|permission|mulan|agreement|redistribution|royalty|artistic"
    "|unencumbered|waived|openssl|advertising|evil|beer|fuck"
)
#: A text without any of these has no phrase and matches no rule.
GATE = rf"(?i){_GATE_WORDS}|cc{GAP}by"


def _spaced(pattern: str) -> str:
    """A pattern of words for text in which each word has a space of its own on both sides."""
    return f" (?:{pattern.replace(' ', '  ')}) "


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text, each with a space on both sides."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), GAP, "  ")
    return F.substring(spaced, F.lit(2), F.length(spaced) - 2)


def _count(spaced: Column) -> Column:
    return F.floor((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2)


def rule_matches(candidates: DataFrame) -> DataFrame:
    """``(doc_id, text_key, row, label, priority, first, last)`` for each match that no other one covers.

    ``candidates`` has doc_id, text_key, row and ``words`` from :func:`spaced_words`.
    A rule is tried only where its keyword occurs. A match is dropped if it lies
    inside another one of the same or a stronger priority; of equal matches the
    earlier rule's stays. Places are counted in words.
    """
    spark = candidates.sparkSession
    table = [(r.rule, r.label, r.priority, r.keyword, _spaced(r.pattern)) for r in rules()]
    table = spark.createDataFrame(table, "rule int, label string, priority int, keyword string, pattern string")
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules()})])
    present = F.filter(keywords, lambda k: F.contains("words", F.concat(F.lit(" "), k, F.lit(" "))))
    tried = candidates.withColumn("keyword", F.explode(present)).join(F.broadcast(table), "keyword")
    matches = F.regexp_extract_all("words", F.col("pattern"), F.lit(0))
    found = tried.withColumn("matches", matches).where(F.size("matches") > 0)
    parts = F.arrays_zip(F.split("words", F.col("pattern")).alias("gap"), F.col("matches").alias("match"))
    found = found.select("doc_id", "text_key", "row", "rule", "label", "priority", F.posexplode(parts).alias("k", "part"))
    gap, size = _count(F.col("part.gap")), F.coalesce(_count(F.col("part.match")), F.lit(0))
    so_far = Window.partitionBy("row", "rule").orderBy("k")
    found = found.select("*", F.sum(gap + size).over(so_far).alias("end"), size.alias("size")).where("size > 0")
    found = found.withColumn("start", F.col("end") - F.col("size"))
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for level in CONFIDENCE:
        reach = F.max(F.when(F.col("priority") <= level, F.col("end"))).over(before)
        covered = covered | ((F.col("priority") == level) & (reach >= F.col("end")))
    return found.withColumn("covered", F.coalesce(covered, F.lit(False))).where("not covered").select(
        "doc_id", "text_key", "label", "priority", F.col("start").alias("first"), (F.col("end") - 1).alias("last")
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """What each row of ``docs (doc_id, text)`` says about licences.

    Columns: doc_id; n_words; n_base, first_word and last_word for the places of
    the plain phrases; base_labels; labels, which adds those of the rules; score,
    the confidence of the strongest statement (a plain phrase by itself gives 0.5).
    Labels are distinct, sorted and joined by commas. A null text counts as empty:
    no words, no labels, score 0. Rows equal in doc_id and text get equal results.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    phrase = _spaced("|".join(PHRASES))
    gated = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"), text.alias("text"))
    words = F.when(F.col("text").rlike(GATE), spaced_words(F.col("text")))
    base = gated.select("doc_id", "text_key", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"), words.alias("words"))
    base = base.withColumn("places", F.coalesce(F.regexp_extract_all("words", F.lit(phrase), F.lit(0)), F.array().cast("array<string>")))
    base = base.withColumn("gaps", F.when(F.size("places") > 0, F.split("words", phrase)))
    names = F.create_map(*[F.lit(x) for words, label in PHRASES.items() for x in (_spaced(words)[4:-2], label)])
    labels = F.array_sort(F.array_distinct(F.transform("places", lambda p: names[F.trim(p)])))
    last = F.col("n_words") - _count(F.element_at("gaps", -1)) - _count(F.element_at("places", -1))
    base = base.select(
        "doc_id", "text_key", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.when(F.size("places") > 0, _count(F.get("gaps", F.lit(0)))).alias("first_word"),
        F.when(F.size("places") > 0, last).alias("last_word"), labels.alias("base"),
    )
    candidates = gated.where(F.col("text").rlike(GATE)).select(
        "doc_id", "text_key", F.monotonically_increasing_id().alias("row"), spaced_words(F.col("text")).alias("words")
    )
    confidence = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    found = rule_matches(candidates).groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    found = found.agg(F.collect_set("label").alias("more"), F.max(confidence[F.col("priority")]).alias("sure"))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
    every = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    score = F.coalesce("sure", F.when(F.size("base") > 0, 0.5).otherwise(0.0))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), score.alias("score"),
    )
