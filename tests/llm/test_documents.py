"""Each operator against a plain version of the same computation, on small rows made up here."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import decontamination, graph, jobs, language, licenses, lines, packing, search, sharding, simhash, wordpiece
from tidepool.llm.license_rules import rules

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefg") for _ in range(words))


# SimHash


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "a b c a b c a b c", "É é\x0bİ x\x85y z", "w " * 700_000])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_linked_fingerprints_are_exactly_those_two_bits_apart(spark):
    rng = random.Random(5)
    prints = {0, 3, 1 << 63}
    for _ in range(60):
        seed = rng.getrandbits(64)
        prints |= {seed ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4]))) for _ in range(4)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    for distance in (1, 2):
        found = graph.components(simhash.links(spark.createDataFrame(signed, "print bigint"), distance)).collect()
        expected = {p: p for p, in signed}
        for _ in range(len(signed)):
            before = dict(expected)
            for (a,), (b,) in itertools.combinations(signed, 2):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                    expected[a] = expected[b] = min(expected[a], expected[b])
            if before == expected:
                break
        roots = {p: p for p, in signed} | {r["node"]: r["root"] for r in found}
        assert roots == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "u bigint, v bigint")
    found = {r["node"]: r["root"] for r in graph.components(edges).collect()}
    assert {n: r for n, r in found.items() if r != n} == {i: 0 for i in range(1, 61)} | {101: 100}


def test_near_duplicates_group_copies_and_empty_texts(spark, docs):
    text = prose(random.Random(1), 400)
    given = docs((9, text), (4, text), (7, text + " more"), (3, None), (2, ""), (None, " "), (1, prose(random.Random(2), 400)))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(given).collect()}
    assert len(found) == 7
    assert found[9][1] == found[4][1] == 4
    assert found[3] == found[2] == found[None] == ("0" * 16, 2)
    assert found[1][1] == 1
    assert simhash.near_duplicates(given.where("false")).count() == 0


# Lines


def plain_dedup(texts, min_words):
    """Delete every run of whole lines with enough words that started earlier anywhere."""
    seen, out = set(), []
    for text in texts:
        doc = [line.strip() for line in (text or "").split("\n") if line.strip()]
        gone = set()
        for a in range(len(doc)):
            runs = [tuple(doc[a:b]) for b in range(a + 1, len(doc) + 1) if sum(len(line.split()) for line in doc[a:b]) >= min_words]
            gone.update(*(range(a, a + len(run)) for run in runs if run in seen))
            seen.update(runs)
        out.append([line for i, line in enumerate(doc) if i not in gone])
    return out


@pytest.mark.parametrize("seed", range(4))
def test_deduplicated_lines_match_a_plain_scan(docs, seed):
    rng = random.Random(seed)
    pool = [prose(rng, rng.choice([1, 3, 6, 14])) for _ in range(12)]
    texts = []
    for _ in range(30):
        own = [prose(rng, rng.randrange(1, 9)) for _ in range(3)]
        start = rng.randrange(10)
        texts.append("\n".join([*own[:2], *pool[start : start + rng.randrange(6)], own[2], *pool[: rng.randrange(3)]]))
    texts += ["same line again\n" * 40, texts[0], None, "", "\n\n"]
    rows = lines.deduplicated(docs(*texts), min_words=12).select("doc.doc_id", "text", "removed_lines").collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(texts)
    for i, expected in enumerate(plain_dedup(texts, 12)):
        assert [line.strip() for line in (found[i]["text"] or "").split("\n") if line.strip()] == expected
    assert found[texts.index(None)]["text"] is None


def test_a_shared_passage_stays_once_and_other_columns_pass(spark, docs):
    rng = random.Random(3)
    passage, own = prose(rng, 60), [prose(rng, 30) for _ in range(3)]
    given = docs((5, f"{own[0]}\n{passage}"), (6, f"{passage}\n{own[1]}"), (7, own[2])).withColumn("runs", F.lit("kept"))
    found = {r["doc_id"]: r for r in lines.deduplicated(given).select("doc.doc_id", "text", "removed_lines", "doc.runs").collect()}
    assert [found[i]["text"] for i in (5, 6, 7)] == [f"{own[0]}\n{passage}", own[1], own[2]]
    assert found[6]["runs"] == "kept"


def test_a_repeat_extends_as_far_as_any_earlier_text_goes_on_alike(docs):
    rng = random.Random(8)
    passage, *more = (prose(rng, n) for n in (60, 20, 20, 20))
    texts = [passage, f"{passage}\n{more[0]}", f"{passage}\n{more[1]}\n{more[2]}", f"{passage}\n{more[1]}\n{more[0]}", f"{passage}\n{more[0]}"]
    found = {r["doc_id"]: r["text"] for r in lines.deduplicated(docs(*texts)).select("doc.doc_id", "text").collect()}
    assert [found[i] for i in range(5)] == [passage, more[0], f"{more[1]}\n{more[2]}", more[0], ""]


# Benchmark items


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_matches_the_edit_table():
    rng = random.Random(11)
    for _ in range(150):
        item = "".join(rng.choice("abc ") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randrange(0, 60))) + item[: rng.randrange(len(item) + 1)]
        assert decontamination.Pattern(item).distance(text) == plain_distance(item, text)


def test_leaks_are_found_with_edits_and_clean_documents_left_alone(spark, docs):
    rng = random.Random(4)
    items = [prose(rng, 30) for _ in range(3)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(8, "too short"), (9, None)], "item_id bigint, text string")
    changed = items[1].replace(" ", "  ").upper().replace("ALPHA", "ALPA", 1)
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(items[2].split()))
    given = docs(prose(rng, 50) + " " + items[0] + ". " + prose(rng, 9), changed, far, None, "", prose(rng, 300), "too short")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.leaks(given, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 8)} and found[0, 0] == found[6, 8] == 0
    kept = decontamination.without_leaks(given, benchmark)
    assert kept.columns == given.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}
    assert decontamination.leaks(given, benchmark.where("false")).count() == 0


def test_a_replaced_word_does_not_hide_a_leak(spark, docs):
    item = "a train leaves the station at noon and travels north at sixty miles an hour until dusk"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    given = docs(f"so {item.replace('station', 'village')} then", "a train leaves at noon and a bus travels north until dusk")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.leaks(given, benchmark).collect()] == [(0, 1)]


def test_grouped_pieces_lose_no_item_within_its_budget():
    rng = random.Random(6)
    for _ in range(300):
        item = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(40, 130)))
        text = list(item)
        for _ in range(rng.randrange(len(item) // 8)):
            text[rng.randrange(len(text))] = rng.choice(["", "a", "bc"])
        edits = plain_distance(item, f" {''.join(text)} ")
        found = decontamination.Finder([(1, item)], 0.1).hits("".join(text))
        assert [h["edits"] for h in found] == [edits] * (edits <= int(len(item) * 0.1))


def test_short_items_are_found_verbatim_as_whole_words():
    items = [(1, "what is a cat"), (2, decontamination.plain("天空为什么是蓝色的")), (3, "x")]
    finder = decontamination.Finder(items, 0.06)
    found = {t: [h["item_id"] for h in finder.hits(t)] for t in ("What is a cat?", "so what is a cat then", "what is a cats", "what is a bat", "请问天空为什么是蓝色的呢", "x", "xx", "")}
    assert list(found.values()) == [[1], [1], [], [], [2], [3], [], []]


def test_an_item_over_a_block_border_is_found():
    item = prose(random.Random(6), 40)
    finder = decontamination.Finder([(1, decontamination.plain(item))], 0.06)
    for shift in (-200, -100, 0):
        assert finder.hits("x" * (decontamination.TEXT_BYTES + shift) + " " + item + " y" * 50) == [{"item_id": 1, "edits": 0}]


# Licences


def test_license_scan_places_and_labels(docs):
    texts = [
        "Licensed under the Apache License, Version 2.0. MIT-License! cc... BY 4.0",
        "The GNU Lesser General Public License v3.0 applies; gnu general\npublic license",
        "mit license mit license",
        "SPDX-License-Identifier: GPL-3.0",
        "Ein Text mit Lizenz",
        None,
        "",
        "¿mit licenſe? ½ K license",
    ]
    found = {r["doc_id"]: r for r in licenses.license_scan(docs(*texts)).collect()}
    first = found[0]
    assert (first["n_words"], first["n_base"], first["first_word"], first["last_word"]) == (14, 3, 3, 10)
    assert first["base_labels"] == "apache,cc-by,mit" and first["labels"] == "apache,apache-2.0,cc-by,cc-by-4.0,mit"
    assert found[1]["base_labels"] == "gpl" and found[1]["labels"] == "gpl,lgpl-3.0"
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (2, 0, 2)
    assert found[3]["n_base"] == 0 and found[3]["labels"] == "gpl-3.0" and found[3]["score"] == 1.0
    for i in (4, 5, 6, 7):
        assert (found[i]["n_base"], found[i]["labels"], found[i]["score"], found[i]["first_word"]) == (0, "", 0.0, None)
    assert found[5]["n_words"] == 0 and found[4]["n_words"] == 4


def test_official_names_get_their_own_label(docs):
    names = {
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
        "Creative Commons Attribution-Share Alike 3.0 Unported": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
        "Creative Commons Attribution-No Derivative Works 3.0": "cc-by-nd",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
        "Creative Commons Attribution-NoDerivs-NonCommercial 1.0": "cc-by-nc-nd",
        "Beerware license": "beerware",
        "THE BEER-WARE LICENSE (Revision 42)": "beerware",
    }
    found = {r["doc_id"]: r["labels"] for r in licenses.license_scan(docs(*names)).collect()}
    assert {name: found[i] for i, name in enumerate(names)} == names


def test_notices_are_known_by_their_wording(docs):
    bsd = """Redistribution and use in source and binary forms, with or without
        # modification, are permitted provided that the following conditions are met:
        # 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        # 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        # disclaimer in the documentation and/or other materials provided with the distribution.
        """
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License as published by the Free Software Foundation, either version %s of the License"
    notices = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files": "mit",
        bsd.split(":")[0]: "bsd",
        bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR": "bsd-2-clause",
        bsd + "3. Neither the name of the author nor": "bsd-3-clause",
        bsd + "3. All advertising materials mentioning features or use of this software": "bsd-4-clause",
        gnu % ("", "2"): "gpl,gpl-2.0",
        gnu % ("", "3"): "gpl,gpl-3.0",
        gnu % ("Lesser ", "2.1"): "lgpl-2.1",
        gnu % ("Affero ", "3"): "agpl-3.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    }
    found = {r["doc_id"]: r["labels"] for r in licenses.license_scan(docs(*notices)).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def test_every_rule_has_its_keyword_and_a_word_of_the_gate():
    for rule in rules():
        assert rule.keyword in re.findall(r"\w+", rule.pattern)
        assert re.search(licenses.GATE, rule.pattern.replace("[cs]", "c")), rule.label


def test_license_phrases_match_a_plain_scan(docs):
    rng = random.Random(8)
    bits = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "MIT", "é", "x1"]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", "-", "\n", ", ", "_"]) for _ in range(200)) for _ in range(20)]
    found = {r["doc_id"]: r for r in licenses.license_scan(docs(*texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = sorted(k for p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0], places[-1]) if places else (None, None))


def test_repeated_rows_and_rule_names(docs):
    text = "released under the MIT License"
    rows = licenses.license_scan(docs((1, text), (1, text), (None, text), (1, "none"))).collect()
    assert sorted((r["labels"], r["n_base"]) for r in rows) == [("", 0), ("mit", 1), ("mit", 1), ("mit", 1)]
    assert len(rules()) > 200 and all(re.compile(r.pattern) for r in rules())


# Search


def plain_search(texts, queries, k):
    counted = [Counter(re.findall(r"\w+", (t or "").lower())) for t in texts]
    mean = sum(c.total() for c in counted) / len(texts)
    df = Counter(t for c in counted for t in c)
    out = {}
    for q in queries:
        scores = []
        for i, c in enumerate(counted):
            score = sum(
                math.log(1 + (len(texts) - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                for t in counted[q]
                if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out[q] = sorted(scores)[:k]
    return out


def test_search_is_exact_over_several_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 900)
    monkeypatch.setattr(search, "QUERY_TERMS", 200)
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(300)] + [None, "", "unique"]
    rows = docs(*texts).select(F.col("doc_id").alias("id"), "text")
    found = {}
    for r in search.search(rows, rows.where("id % 20 = 0 or id > 299"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    expected = plain_search(texts, [*range(0, 300, 20), 300, 301, 302], 5)
    assert set(found) == {q for q, hits in expected.items() if hits}
    for q, hits in found.items():
        assert [i for i, _ in hits] == [i for _, i in expected[q]]
        assert np.allclose([s for _, s in hits], [-s for s, _ in expected[q]], atol=1e-8)
    assert search.search(rows.where("false"), rows).count() == 0
    asked = rows.where("id = 20")
    assert search.search(rows, asked.union(asked), k=3).count() == 3
    assert search.search(rows, rows.where("id = 301")).count() == 0


# Word pieces


def plain_pieces(word, pieces):
    total = at = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        total += 1 if size else len(word[at].encode())
        at += size or 1
    return total


def test_piece_counts_match_greedy_longest_match():
    rng = random.Random(2)
    alphabet = "abcd"
    for _ in range(40):
        pieces = {"".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(12)} | set(alphabet)
        counter = wordpiece.PieceCounter(sorted(pieces))
        for _ in range(60):
            word = "".join(rng.choices(alphabet + "é", k=rng.randrange(0, 15)))
            assert counter.count(word) == plain_pieces(word, pieces)


def test_token_counts_with_the_public_vocabulary(docs):
    pieces = set(wordpiece.usable_pieces(os.path.join(os.environ["TOKENIZER_DIR"], wordpiece.VOCABULARY_FILE)))
    texts = ["The quick brown fox, naïveté!", None, "", " \n ", "日本語 😀", "word " * 300_000]
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in wordpiece.token_counts(docs(*texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert found[i] == (len(words), sum(n * plain_pieces("▁" + w, pieces) for w, n in Counter(words).items()))


# Packing


def test_token_ids_equal_those_of_the_tokenizer(spark, tables_root):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [r["text"] for r in spark.read.parquet(f"{tables_root}/documents.parquet").select("text").limit(120).collect()]
    texts += ["", " ", "  a", "a  b", "a \n b", " lead", "trail ", "a b", "it's  <|endoftext|> x  y", "\n", "x" * 5000]
    fast = packing.chunk_tokens(folder)
    for text, expected in zip(texts, plain.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(fast.of_text(text), "<u4").tolist() == expected.ids


def test_packed_sequences_have_no_gap_and_few_bins(docs):
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([1, 20, 200, 900])) for _ in range(80)] + [None, "", prose(rng, 9000)]
    rows = packing.packed_sequences(docs(*texts, (0, texts[0])), capacity=2048).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_document.setdefault(r["doc_id"], []).append(r)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= math.ceil(sum(r["length"] for r in rows) / 2048) + 1
    ids = packing.chunk_tokens(None).of_text(texts[-1]) + bytes(4)
    long = sorted(by_document[len(texts) - 1], key=lambda r: r["piece"])
    assert [r["length"] for r in long[1:]] == [2048] * (len(long) - 1)
    for r in long:
        assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])])
    assert [r["length"] for r in by_document[80]] == [1] and len(by_document[0]) == 2
    assert packing.packed_sequences(docs(*texts).where("false")).count() == 0


def test_a_last_space_at_a_cut_keeps_its_token(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_CHARS", 8)
    tokens = packing.chunk_tokens(None)
    for text in ("aaaa aaaa ", "aaaa aaaa", "a b c d e f g h ", "a b c d e f g h i j"):
        assert np.frombuffer(tokens.of_text(text), np.uint32).tolist() == tokens.encode(text)


def test_packing_merges_bins_over_several_rounds(spark):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 101) for _ in range(3000)]
    items = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "item int, length int")
    rows = packing.pack(items, capacity=100, bins_per_task=300).collect()
    filled = Counter()
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
    assert sorted(r["item"] for r in rows) == list(range(3000))
    assert max(filled.values()) <= 100 and len(filled) < 1.03 * sum(sizes) / 100


# Shards


def test_shards_are_even_gapless_and_can_be_rebalanced(spark, docs, scratch):
    rng = random.Random(3)
    texts = ["copy"] * 300 + [prose(rng, rng.randrange(1, 200)) for _ in range(900)] + [None, "é"]
    rows = sharding.sharded(docs(*texts), shards=7, map_path=scratch).collect()
    total, places = Counter(), {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        total[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(texts) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(total.values()) < 1.02 * min(total.values())
    old = sharding.load_map(spark, scratch)
    sizes = sharding.slot_bytes(sharding.record_slots(docs(*texts)))
    new = sharding.rebalanced_map(old, sizes, 8)
    sharding.save_map(spark, new, scratch, 1)
    assert sharding.load_map(spark, scratch) == new and sharding.load_map(spark, scratch, 0) == old
    filled = Counter()
    for slot, shard in enumerate(new):
        filled[shard] += sizes.get(slot, 0)
    assert max(filled.values()) < 1.1 * min(filled.values())
    assert {b for a, b in zip(old, new, strict=True) if a != b} == {7}
    assert sharding.sharded(docs(*texts).where("false")).count() == 0


def test_the_job_places_documents_by_the_map_it_keeps(spark, tables_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda spark, name: f"{scratch}/{name}")
    rows = jobs.document_shards(spark, tables_root).select("virtual_slot", "shard").distinct().collect()
    kept = sharding.load_map(spark, f"{scratch}/shard-map")
    assert rows and all(kept[r["virtual_slot"]] == r["shard"] for r in rows)


# Languages


def all_segmentations(word, chances):
    """The summed chance of every way to cut a word into pieces."""
    if not word:
        return 1.0
    unknown = 0 if word[0] in chances else chances[None] * all_segmentations(word[1:], chances)
    return unknown + sum(chances[word[:n]] * all_segmentations(word[n:], chances) for n in range(1, len(word) + 1) if word[:n] in chances)


def test_word_chances_sum_all_segmentations():
    rng = random.Random(5)
    pieces = ["▁", "▁a", "a", "b", "c", "ab", "bc", "abc", "ca"]
    table = np.array([[rng.random() / 9, rng.random() / 9] for _ in range(len(pieces) + 1)])
    model = language.LanguageModel(["x", "y"], pieces, table)
    words = ["".join(rng.choices("abcd", k=rng.randrange(1, 9))) for _ in range(40)]
    words = list(dict.fromkeys(words))
    model._learn(words)
    for word in words:
        expected = [math.log(all_segmentations("▁" + word, dict(zip([*pieces, None], table[:, k], strict=True)))) for k in (0, 1)]
        assert np.allclose(model.scores[model.known[word]], expected) and np.allclose(model.long_word("▁" + word), expected)
    assert np.isfinite(model.long_word("▁" + "abc" * 5000)).all()


def test_few_texts_at_a_time_become_python_objects():
    class Counting:
        met = []

        def classify(self, texts):
            self.met.append(len(texts))
            return [t or "und" for t in texts], np.arange(len(texts)) / 2000

    texts = [None, *map(str, range(2499))]
    found = language.classified(Counting(), pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in found] == ["und", *texts[1:]] and found[1001]["score"] == 1 / 2000
    assert max(Counting.met) <= language.ROWS_AT_ONCE and language.classified(Counting(), pa.array([], pa.string())).to_pylist() == []


def test_languages_are_told_apart_on_unseen_documents(spark, tables_root, docs):
    table = spark.read.parquet(f"{tables_root}/documents.parquet")
    model = language.fit(table.where("doc_id % 2 = 0"), per_language=60)
    found = language.identified(table.where("doc_id % 2 = 1"), model)
    right, total = found.agg(F.sum((F.col("lang_pred") == F.col("doc.lang")).cast("int")), F.count("doc.lang")).first()
    assert right >= 0.98 * total > 100
    odd = language.identified(docs(None, "", "12 3.4 ½ _", "the"), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd[:3]] == [("und", 0.0)] * 3 and 0 < odd[3]["score"] <= 1


def test_without_labels_no_language_is_known(docs):
    given = docs("some text")
    assert language.identified(given, language.fit(given)).first()["lang_pred"] == "und"


def test_language_fit_segments_a_bounded_number_of_words_at_once(monkeypatch):
    words = [language.WORD_START + w for w in ("aab", "ba", "abab", "b", "xa", "bb", "aaa")]
    counts = np.array([5, 1, 2, 7, 1, 3, 2])
    segmenter = language.Segmenter([language.WORD_START, "a", "b", "ab", "ba", language.WORD_START + "a"])
    whole, sizes, spans = language.fit_pieces(words, counts, segmenter), [], segmenter.spans
    monkeypatch.setattr(language, "BATCHED_WORDS", 3)
    monkeypatch.setattr(segmenter, "spans", lambda some: sizes.append(len(some)) or spans(some))
    assert np.allclose(language.fit_pieces(words, counts, segmenter), whole, rtol=1e-12)
    assert sizes == [3, 3, 1]


def test_search_gives_back_memory_after_each_task(monkeypatch):
    class Rows:
        def mapInArrow(self, run, schema):
            return run

    given = []
    monkeypatch.setattr(search, "give_back_memory", lambda: given.append(1))
    batch = pa.RecordBatch.from_pydict({"id": pa.array([1]), "text": pa.array(["a b a"])})
    found = search.term_vectors(Rows())(iter([batch]))
    assert next(found)["n_terms"].to_pylist() == [3]
    before = len(given)
    assert not list(found) and len(given) == before + 1
