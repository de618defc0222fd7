"""Empty tables, repeated rows and very long texts, for operators that take documents; all texts are made up here."""

import pytest
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language, licenses, lines, search, sharding, wordpiece


def leaks_of(docs):
    items = docs.sparkSession.createDataFrame([(1, "the quick brown fox jumps over the lazy dog near the river")], "item_id bigint, text string")
    return decontamination.leaks(docs, items)


def languages_of(docs):
    return language.identified(docs, language.fit(docs)).select("doc.doc_id", "lang_pred", "score")


def remaining_lines(docs):
    return lines.deduplicated(docs).select("doc.doc_id", "text", "removed_lines")


OPERATORS = [remaining_lines, leaks_of, licenses.license_scan, wordpiece.token_counts, languages_of]


@pytest.mark.parametrize("operator", [*OPERATORS, sharding.sharded])
def test_an_empty_table_gives_no_rows(docs, operator):
    assert operator(docs("x").where("false")).count() == 0


@pytest.mark.parametrize("operator", OPERATORS)
def test_repeated_rows_get_equal_results(docs, operator):
    text = "MIT license. The quick brown fox jumps over the lazy dog near the river.\n" * 3
    given = docs((3, text), (3, text), (4, "another text"), (3, text)).withColumn("lang", F.lit("en"))
    rows = [tuple(r) for r in operator(given).where("doc_id = 3").collect()]
    assert len(rows) == 3 and len(set(rows)) == 1


def test_repeated_rows_each_have_a_place_in_a_shard(docs):
    placed = sharding.sharded(docs(*[(1, "same")] * 5, (2, None)), shards=2).collect()
    assert len({(r["shard"], r["slot"]) for r in placed}) == 6


def test_lines_of_a_very_long_text(docs):
    long = "\n".join(f"line {i} of a very long text" for i in range(60_000))
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remaining_lines(docs((1, long), (2, f"own words\n{long}"))).collect()}
    assert found == {1: (long, 0), 2: ("own words", 60_000)}


def test_licences_of_a_very_long_text(docs):
    row, = licenses.license_scan(docs("word " * 400_000 + "mit license " * 2_000 + "end")).collect()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (404_001, 2_000, 400_000, 403_998, "mit")


def test_search_over_a_very_long_text(docs):
    rows = docs("common " * 400_000 + "rare", "common words", "other").select(F.col("doc_id").alias("id"), "text")
    found = search.search(rows, rows.where("id = 0")).orderBy("rank").collect()
    assert [r["id"] for r in found] == [0, 1]
