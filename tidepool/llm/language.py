"""Language identification with unigram piece models, summed over all segmentations."""

from __future__ import annotations

import itertools
import os
import pickle
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import give_back_memory, give_back_unused, held
from tidepool.llm.wordpiece import VOCABULARY_FILE, WORD_START, usable_pieces

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 400
SAMPLE_WORDS = 50_000
ROUNDS = 3
UNSEEN = 1e-7
RESCALE_BELOW = 1e-150
BATCHED_CHARS = 24
BATCHED_WORDS = 5_000
KEPT_WORDS = 250_000
ROWS_AT_ONCE = 1000
BEGINS = -2
BLOCK_CHARS = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")


class Segmenter:
    """Finds vocabulary pieces in words, for many words at a time."""

    def __init__(self, pieces: list[str]):
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        #: Pieces by their id, and what only begins a piece by ``BEGINS``.
        self.begun = dict.fromkeys((piece[:n] for piece in pieces for n in range(1, len(piece))), BEGINS) | self.ids

    def spans(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Every place where a piece occurs: word, start, end and piece; -1 stands for an unknown character."""
        found = array("q")
        add, get, ids = found.extend, self.begun.get, self.ids
        for w, word in enumerate(words):
            n = len(word)
            for a in range(n):
                add((w, a, a + 1, ids.get(word[a], -1)))
                b = a + 2
                while b <= n and (piece := get(word[a:b])) is not None:
                    if piece >= 0:
                        add((w, a, b, piece))
                    b += 1
        return tuple(np.array(found).reshape(-1, 4).T)


def forward(spans: tuple[np.ndarray, ...], lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """``alpha[word, end, language]``: the summed chance of all segmentations of each word's first ``end`` characters.

    ``chances`` has a row for every piece and a last one for unknown characters.
    """
    word, start, end, piece = spans
    alpha = np.zeros((len(lengths), int(lengths.max(initial=0)) + 1, chances.shape[1]))
    alpha[:, 0] = 1
    order = np.lexsort((word, end))
    word, start, end, chance = word[order], start[order], end[order], chances[piece[order]]
    for a, b in itertools.pairwise([0, *np.flatnonzero(np.diff(end)) + 1, len(end)] if len(end) else []):
        first = np.flatnonzero(np.diff(word[a:b], prepend=-1))
        alpha[word[a:b][first], end[a]] = np.add.reduceat(alpha[word[a:b], start[a:b]] * chance[a:b], first)
    return alpha


def fit_pieces(words: list[str], counts: np.ndarray, segmenter: Segmenter, rounds: int = ROUNDS) -> np.ndarray:
    """A language's piece probabilities by expectation maximisation over all segmentations of its words.

    Segmentations are summed for ``BATCHED_WORDS`` words at a time, which bounds the memory.
    """
    size = len(segmenter.ids) + 1
    parts, chances = [], np.zeros(size)
    for k in range(0, len(words), BATCHED_WORDS):
        part, uses = words[k : k + BATCHED_WORDS], counts[k : k + BATCHED_WORDS]
        spans = tuple(x.astype(np.int32) for x in segmenter.spans(part))
        parts.append((spans, np.array([len(w) for w in part]), uses))
        np.add.at(chances, spans[3] % size, uses[spans[0]])
    chances += 0.1
    for _ in range(rounds):
        chances, found = np.maximum(chances / chances.sum(), UNSEEN), np.zeros(size)
        for spans, lengths, uses in parts:
            word, start, end, piece = spans
            reverse = (word, lengths[word] - end, lengths[word] - start, piece)
            ahead, back = (forward(s, lengths, chances[:, None])[..., 0] for s in (spans, reverse))
            whole = ahead[np.arange(len(lengths)), lengths]
            share = ahead[word, start] * chances[piece] * back[word, lengths[word] - end] / whole[word]
            np.add.at(found, piece % size, share * uses[word])
        chances = found
    return np.maximum(chances / chances.sum(), UNSEEN)


class LanguageModel:
    """Scores texts by the chance that every language gives to their words."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.segmenter, self.chances = languages, Segmenter(pieces), chances
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((KEPT_WORDS, len(self.languages)))

    def _learn(self, words: list[str]) -> None:
        """Keep the log chances of words not met before."""
        first = len(self.known)
        if first + len(words) > len(self.scores):
            self.scores = np.vstack([self.scores, np.zeros((len(words), len(self.languages)))])
        for k in range(0, len(words), BATCHED_WORDS):
            part = words[k : k + BATCHED_WORDS]
            texts = [WORD_START + w if len(w) < BATCHED_CHARS else "" for w in part]
            lengths = np.array([len(t) for t in texts])
            alpha = forward(self.segmenter.spans(texts), lengths, self.chances)
            rows = np.log(alpha[np.arange(len(part)), lengths])
            for i, word in enumerate(part):
                if len(word) >= BATCHED_CHARS:
                    rows[i] = self.long_word(WORD_START + word)
            self.scores[first + k : first + k + len(part)] = rows
        self.known.update(zip(words, range(first, first + len(words)), strict=True))

    def long_word(self, word: str) -> np.ndarray:
        """The same sum over all segmentations for a word of any length, rescaled on the way."""
        longest, get = self.segmenter.longest, self.segmenter.ids.get
        last, scale = [np.ones(len(self.languages))], np.zeros(len(self.languages))
        for end in range(1, len(word) + 1):
            total = np.zeros(len(self.languages))
            for size in range(1, min(len(last), longest) + 1):
                piece = get(word[end - size : end], -1 if size == 1 else None)
                if piece is not None:
                    total = total + last[-size] * self.chances[piece]
            last = [*last[-longest + 1 :], total]
            if total.min() < RESCALE_BELOW:
                top = np.max(last, axis=0)
                last, scale = [x / top for x in last], scale + np.log(top)
        return np.log(last[-1]) + scale

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the summed chances; ``und`` and 0 without any letter."""
        totals, lettered = np.zeros((len(texts), max(1, len(self.languages)))), np.zeros(len(texts), bool)
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            start = 0
            while self.languages and text and start < len(text):
                end = text.find(" ", start + BLOCK_CHARS)
                block = text[start : end if end > 0 else None].lower()
                held.append((i, _WORD.findall(block)))
                size += len(block)
                start = end if end > 0 else len(text)
                if size > BLOCK_CHARS:
                    self._add(held, totals, lettered)
                    held, size = [], 0
        self._add(held, totals, lettered)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        best = totals.argmax(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.where(lettered, share, 0.0)

    def _add(self, held: list[tuple[int, list[str]]], totals: np.ndarray, lettered: np.ndarray) -> None:
        """Add the words' log chances to their texts' totals."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        self._learn(list({w for _, words in held for w in words}.difference(self.known)))
        for i, words in held:
            if words:
                totals[i] += self.scores[list(map(self.known.__getitem__, words))].sum(axis=0)
                lettered[i] |= any(c.isalpha() for w in words for c in w)


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` rows of each value of ``lang``, chosen by a hash of doc_id."""
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.where("lang is not null").select("lang", "doc_id", turn.alias("turn")).where(F.col("turn") <= per_language)
    return labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, tokenizer_dir: str | None = None) -> tuple[list[str], list[str], np.ndarray]:
    """Languages, pieces and piece probabilities learnt from ``labelled (doc_id, text, lang)``.

    The fit uses a sample of ``per_language`` rows for each language, and of
    their words the ``SAMPLE_WORDS`` most frequent. Runs of more than 23 letters, as in scripts
    without spaces, are cut into parts of that length. One task fits one language.
    Without labelled rows there are no languages.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = [p for p in usable_pieces(os.path.join(folder, VOCABULARY_FILE)) if p == p.lower() and _WORD.fullmatch(p.removeprefix(WORD_START) or "a")]
    parts = rf"(\p{{L}}{{1,{BATCHED_CHARS - 1}}})"
    words = training_sample(labelled, per_language).select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(parts))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = counts.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_WORDS)

    def one_language(rows: pd.DataFrame) -> pd.DataFrame:
        give_back_memory()
        chances = fit_pieces([WORD_START + w for w in rows["word"]], rows["count"].to_numpy(), Segmenter(pieces))
        give_back_memory()
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "chances": [chances]})

    fitted = counts.groupBy("lang").applyInPandas(one_language, "lang string, chances array<double>").collect()
    fitted.sort(key=lambda row: row["lang"])
    chances = np.array([row["chances"] for row in fitted]).reshape(len(fitted), len(pieces) + 1)
    return [row["lang"] for row in fitted], pieces, chances.T.copy()


def _scorer(model: bytes) -> LanguageModel:
    return LanguageModel(*pickle.loads(model))


def classified(scorer: LanguageModel, texts: pa.Array) -> pa.Array:
    """Language and score of each text; only ``ROWS_AT_ONCE`` texts at a time become Python objects."""
    languages, scores = [], []
    for k in range(0, len(texts), ROWS_AT_ONCE):
        found = scorer.classify(texts.slice(k, ROWS_AT_ONCE).to_pylist())
        languages += found[0]
        scores.append(found[1])
    columns = [pa.array(languages, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identified(docs: DataFrame, model: tuple[list[str], list[str], np.ndarray]) -> DataFrame:
    """``docs`` as a struct ``doc``, with ``lang_pred`` and ``score`` (0 to 1) from the text alone.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language. The languages' chances of a text are
    compared as if each were equally common.
    """

    packed = pickle.dumps(model)

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = held(_scorer, packed)
        for batch in texts:
            yield classified(scorer, batch)
            give_back_unused()

    return docs.select(F.struct("*").alias("doc"), classify("text").alias("found")).select("doc", "found.*")
