"""Chat formatting and the stages of the corpus pipeline against plain versions; all texts are made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import chat, jobs, packing

TURNS = "conv_id bigint, turn int, role string, text string"
#: Control strings of the template, escaped ones, and odd characters.
PARTS = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<|", "\\", "\n", " ", "assistant", "ok", "é", "😀", "%0A", "<", "|>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations_read_back_whole(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(25):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice([None, "".join(rng.choices(PARTS, k=rng.randrange(12)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a b\n|", None]), text))
    rows += [(77, 0, "assistant", "long <|im_end|>" * 50_000), (78, 0, "user", "x"), (78, 0, "user", "x"), (None, 1, "assistant", "no id")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "'kept out' message_id", "0 score")
    found = {r["conv_id"]: r for r in jobs.chat_digests(table).collect()}
    assert found.keys() == {c for c, *_ in rows}
    for conv, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), digest(learnt))
    assert jobs.chat_digests(table.where("false")).count() == 0


def test_the_best_path_of_each_reply_tree_is_formatted(spark):
    rng = random.Random(5)
    messages = []
    for tree in range(12):
        first = len(messages)
        for k in range(rng.randrange(1, 14)):
            parent = rng.randrange(first, first + k) if k else None
            messages.append((len(messages), parent, tree, rng.choice(["user", "assistant"]), f"m{len(messages)}", rng.choice([None, 0.0, 0.5, 1.0])))
    circle = [(900, 901, 50, "user", "a", 1.0), (901, 900, 50, "user", "b", 1.0)]
    orphan = [(950, 12345, 60, "assistant", "its parent is missing", 1.0)]
    schema = "message_id bigint, parent_id bigint, conv_id int, role string, text string, score double"
    found = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in chat.formatted(spark.createDataFrame(messages + circle + orphan, schema)).select("conv_id", chat.turns_of(F.col("text")).alias("turns")).collect()}
    known, parents, expected = {m[0]: m for m in messages}, {m[1] for m in messages}, {}
    for leaf in (m for m in messages if m[0] not in parents):
        path = [leaf]
        while path[0][1] is not None:
            path.insert(0, known[path[0][1]])
        rank = (-sum(m[5] or 0.0 for m in path) / len(path), -len(path), leaf[0])
        expected[leaf[2]] = min(expected.get(leaf[2], (rank, path)), (rank, path), key=lambda found: found[0])
    assert found == {tree: [m[4] for m in path] for tree, (_, path) in expected.items()} | {60: ["its parent is missing"]}


def prose(seed, words, letters="abcdefg"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(words))


@pytest.fixture()
def corpus(docs):
    def build(*rows):
        return docs(*rows).withColumn("doc", F.lit("an extra column")).withColumn("score", F.lit(None).cast("double"))

    return build


def ids(found, given):
    assert found.columns == given.columns
    return sorted((r["doc_id"] for r in found.collect()), key=str)


def test_stage_language_drops_texts_without_letters(spark, corpus):
    given = corpus((1, prose(1, 60)), (2, "123 ... 456"), (3, None), (4, ""), (5, prose(2, 60, "uvwxyz")), (5, prose(2, 60, "uvwxyz")), (6, "ab" * 90_000))
    given = given.withColumn("lang", F.expr("case when doc_id in (1, 6) then 'aa' when doc_id = 5 then 'uu' end"))
    assert ids(corpus_pipeline.known_language(spark, given, ""), given) == [1, 5, 5, 6]
    assert ids(corpus_pipeline.known_language(spark, given.where("false"), ""), given) == []


def test_stage_repeated_lines_cuts_texts_and_drops_what_is_empty(spark, corpus):
    shared, own = prose(3, 70), prose(4, 20)
    given = corpus((1, shared), (2, f"{own}\n{shared}"), (3, shared), (4, None), (5, ""), (5, "short"))
    found = corpus_pipeline.without_repeated_lines(spark, given, "")
    assert ids(found, given) == [1, 2, 4, 5, 5]
    row = found.where("doc_id = 2").first()
    assert (row["text"], row["n_chars"], row["doc"]) == (own, len(own), "an extra column")
    assert ids(corpus_pipeline.without_repeated_lines(spark, given.where("false"), ""), given) == []


def test_stage_near_duplicates_keeps_one_of_each_group(spark, corpus):
    text, other = prose(5, 500), prose(6, 500)
    given = corpus((4, text), (7, text + " end"), (7, other), (9, text), (None, text), (3, None), (8, ""), (2, prose(7, 500)), (2, prose(7, 500)))
    found = corpus_pipeline.one_of_each_group(spark, given, "")
    assert ids(found, given) == [2, 2, 3, 4, 7]
    assert found.where("doc_id = 7").first()["text"] == other
    assert ids(corpus_pipeline.one_of_each_group(spark, given.where("false"), ""), given) == []


def test_stage_benchmark_leaks_drops_documents_that_hold_items(spark, corpus, scratch):
    item = prose(8, 25)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    given = corpus((1, f"{prose(9, 40)} {item.upper()}! {prose(10, 5)}"), (2, prose(11, 90)), (3, None), (4, ""), (2, prose(11, 90)))
    assert ids(corpus_pipeline.without_benchmark_leaks(spark, given, scratch), given) == [2, 2, 3, 4]
    assert ids(corpus_pipeline.without_benchmark_leaks(spark, given.where("false"), scratch), given) == []


def test_stages_in_a_row_pack_what_all_of_them_kept(spark, corpus, scratch):
    item, shared = prose(12, 25), prose(13, 60)
    texts = [f"{prose(20 + k, 300)}\n{shared}" for k in range(6)]
    given = corpus(*enumerate([*texts, texts[0], "!!!", f"{prose(14, 50)} {item}", None])).withColumn("lang", F.lit("aa"))
    given.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    tokens = packing.chunk_tokens(None)
    expected = {k: len(tokens.of_text(text if k == 0 else text.split("\n")[0])) // 4 + 1 for k, text in enumerate(texts)}
    assert {r["doc_id"]: r["n"] for r in packed} == expected
