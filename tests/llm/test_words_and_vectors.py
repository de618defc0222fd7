"""Source divergence, spelling variants and near-duplicate vectors against plain versions, on rows made up here."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import divergence, lattice, spelling
from tidepool.llm.transducer import Transducer
from tidepool.llm.words import tallied, word_table, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_words_of_a_long_text_are_those_of_a_pattern():
    rng = random.Random(1)
    text = "".join(rng.choice("abZé 1.\n ") for _ in range(100_000)) + "Q" * 3_000_000 + " end"
    found = [w for part in words(text.encode(), word_table(range(128, 256))) for w in part]
    assert found == [w.translate(LOWER).encode() for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
    assert list(words(b"", word_table([]))) == []


def test_tallies_are_complete_however_often_they_are_passed_on():
    given = [(i % 3, [b"%d" % (i % 7)] * 2) for i in range(200)]
    total = defaultdict(Counter)
    for part in tallied(given, most=4):
        for group, counts in part.items():
            total[group] += counts
    assert total == {g: Counter(w for k, ws in given if k == g for w in ws) for g in range(3)}


@pytest.mark.parametrize("alphabet", [b"ab", b"abc\xc3\xa9", bytes(range(256))])
def test_transducer_numbers_terms_in_order(alphabet):
    rng = random.Random(len(alphabet))
    terms = sorted({bytes(rng.choice(alphabet) for _ in range(rng.randrange(8))) for _ in range(500)})
    machine = Transducer(terms)
    assert machine.size == len(terms)
    assert machine.ordinals(terms).tolist() == list(range(len(terms)))
    assert [machine.term(i) for i in range(len(terms))] == terms
    others = [t + b"a" for t in terms] + [t[:-1] for t in terms]
    assert machine.ordinals(others).tolist() == [terms.index(t) if t in terms else -1 for t in others]
    assert Transducer([]).ordinals([b"a", b""]).tolist() == [-1, -1]


def test_transducer_shares_endings():
    endings = [b"", b"e", b"ed", b"es", b"ing"]
    terms = sorted(stem + end for stem in (b"accept", b"claim", b"walk") for end in endings)
    assert len(Transducer(terms).final) < len(b"acceptclaimwalk") + 8


def plain_divergence(rows, least, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        found = [w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        documents[lang].update(set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    expected = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counter, kept=kept):
            total = sum(counter[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // total for t in kept}

        usual, own = shares(sum((counts[lang, s] for s in names), Counter())), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names if o != s)
            terms = sorted((-apart(own[s][t], usual[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t])
            for part, ranked in (("pair", pairs), ("term", terms[:top])):
                expected |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return expected


@pytest.mark.parametrize("block_terms", [3, 100_000])
def test_divergence_matches_a_plain_version(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "SENT_BYTES", 1 if block_terms < 9 else 1 << 20)
    rng = random.Random(4)
    pool = ["Baum", "baumé", "éa", "été", "x", "Haus", "haus-tür", "дом", "a1b", "zz"]
    rows = [(" ".join(rng.choices(pool, k=rng.randrange(12))), rng.choice(["de", "fr", None]), rng.choice(["s1", "s2", "é", None])) for _ in range(90)]
    rows += [rows[0]] * 3 + [(None, "de", "silent"), ("", "empty", "s1"), (None, "empty", None), ("baum " * 9, "de", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 ordinal", "2 n", "3 item")
    found = {tuple(row) for row in divergence.source_divergence(docs, min_documents=4, top_terms=3).collect()}
    assert found == plain_divergence(rows, 4, 3)
    assert ("empty", "s1", "pair", "", 0, 1) in found
    assert divergence.source_divergence(docs.where("false")).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_comparing_all_words(spark):
    rng = random.Random(8)
    counted = {"abcdef": 100, "abcdeg": 100, "abcdeh": 20, "abcdehh": 4, "abcdehhh": 1, "aaaaaa": 9, "aaaaaaa": 9, "éabcdef": 500, "zzzzzz": 1}
    for _ in range(250):
        word = "".join(rng.choices("abcé", k=rng.randrange(6, 9)))
        counted.setdefault(word, rng.choice([1, 2, 5, 10, 50, 250]))
    given = spark.createDataFrame([(w, n, "x") for w, n in counted.items()], "word string, n bigint, form string")
    found = {row["word"]: row for row in spelling.spelling_variants(given).collect()}
    assert found.keys() == counted.keys()
    forms, nears = {}, {w: [v for v in counted if near(w, v)] for w in counted}
    for word, others in nears.items():
        best = min(others, key=lambda v: (-counted[v], v), default=None)
        forms[word] = best if best and counted[best] >= 5 * counted[word] else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected = (forms[word], root, counted[word], len(nears[word]), forms[word] and counted[forms[word]])
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == expected
    assert spelling.spelling_variants(given.where("false")).count() == 0


def test_counted_words_are_long_common_runs_of_latin_letters(spark, docs):
    given = docs("Straße STRAßE straße2straße", "\u0130straße, ÉTÉétéx", None, "", "straßen " * 4, "short " * 9, "straße " * 300_000)
    found = {row["word"]: row["n"] for row in spelling.word_counts(given).collect()}
    assert found == {"straße": 300_005}
    every = {row["word"]: row["n"] for row in spelling.word_counts(given, min_count=1).collect()}
    assert every == {"straße": 300_005, "straßen": 4, "ÉtÉétéx": 1}


def linked(vectors, threshold):
    """Links and components by comparing all vectors; those that can't be compared have none."""
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in vectors]
    units = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None for (_, v), ok in zip(vectors, usable, strict=True)]
    links = [[j for j, v in enumerate(units) if j != i and u is not None and v is not None and len(u) == len(v) and u @ v >= threshold] for i, u in enumerate(units)]
    roots = [None] * len(vectors)
    for i in range(len(vectors)):
        if roots[i] is None:
            group, todo = {i}, [i]
            while todo:
                fresh = set(links[todo.pop()]) - group
                group |= fresh
                todo += fresh
            least = min((vectors[j][0] for j in group if vectors[j][0] is not None), default=None)
            for j in group:
                roots[j] = (least,)
    return sorted(((i or -1, len(near), root or -1, i == root) for (i, _), near, (root,) in zip(vectors, links, roots, strict=True)))


def test_linked_vectors_are_those_of_comparing_all(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 32)) / math.sqrt(32)
    sizes = [1, 1, 2, 3, 5, 8, 13, 21, 34, 60, 60, 1]
    rows = [c + rng.normal(size=32) * 0.1 / math.sqrt(32) for c, n in zip(centres, sizes, strict=True) for _ in range(n)]
    rows += [centres[8]] * 20 + [centres[8] * 3] + [centres[9] + rng.normal(size=32) * 0.2 / math.sqrt(32) for _ in range(12)]
    rows = [v.astype(np.float32).tolist() for v in rows]
    rows += [None, [], [0.0] * 32, [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [math.inf, *rows[0][1:]], rows[0][:16], rows[0][:16], [1.0], [2.0]]
    order = rng.permutation(len(rows)) + 1
    vectors = [(int(i), v) for i, v in zip(order, rows, strict=True)] + [(None, rows[0]), (int(order[0]), rows[0])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").selectExpr("*", "'x' ball", "1 row", "2 n")
    found = sorted((r[0] or -1, r[1], r[2] or -1, r[3]) for r in lattice.near_duplicates(table, tables=12, scale=2.5).collect())
    assert found == linked(vectors, 0.95)
    assert lattice.near_duplicates(table.where("false")).count() == 0


def test_links_found_at_any_cosine_above_the_threshold(spark):
    rng = np.random.default_rng(2)
    first = rng.normal(size=(3000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other = rng.normal(size=first.shape)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosines = np.linspace(0.93, 0.9999, 3000)[:, None]
    second = cosines * first + np.sqrt(1 - cosines**2) * other
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.vstack([first, second]))], "vec_id bigint, embedding array<double>")
    found = {r["vec_id"] for r in lattice.near_duplicates(table).where("n_links > 0").collect()}
    linked_pairs = np.flatnonzero(cosines[:, 0] >= 0.95)
    assert not {i for i in found if cosines[i % 3000] < 0.95}
    assert sum(int(i) in found for i in linked_pairs) >= 0.98 * len(linked_pairs)


def test_nearest_lattice_points():
    places = np.random.default_rng(3).normal(size=(300, 8)) * 3
    points = lattice.nearest_points(places)
    assert ((2 * points) % 1 == 0).all() and (points.sum(axis=1) % 2 == 0).all()
    apart = ((places - points) ** 2).sum(axis=1)
    assert len(lattice.shortest_moves()) == 240
    assert all((((places - points - move) ** 2).sum(axis=1) >= apart - 1e-9).all() for move in lattice.shortest_moves())
