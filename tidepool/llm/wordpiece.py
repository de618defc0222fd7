"""Word-piece token counts in linear time, without building the pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import held

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
KEPT_WORDS = 400_000
BLOCK_CHARS = 1 << 20


class PieceCounter(dict):
    """How many pieces greedy longest match cuts a word into.

    The vocabulary is a trie. Where a word leaves it, the state's failure link
    leads to the state of what remains after the pieces that are then certain,
    and the number of those pieces is kept with the link. Every character is
    thus read once. A character in no piece counts as its UTF-8 bytes. Counts of
    at most ``KEPT_WORDS`` words are remembered.
    """

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        final = [False]
        for piece in pieces:
            state = 0
            for char in piece:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    final.append(False)
                state = self.next[state][char]
            final[state] = state > 0
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            level = [self._set_link(state, char, child, final[child]) for state in level for char, child in self.next[state].items()]

    def _set_link(self, parent: int, char: str, state: int, final: bool) -> int:
        if final:
            self.link[state], self.popped[state] = 0, 1
            return state
        rest, popped = self.link[parent], self.popped[parent]
        while rest >= 0 and char not in self.next[rest]:
            popped += self.popped[rest]
            rest = self.link[rest]
        if rest >= 0:
            self.link[state], self.popped[state] = self.next[rest][char], popped
        return state

    def count(self, word: str) -> int:
        state = total = 0
        for char in word:
            while char not in self.next[state] and self.link[state] >= 0:
                total += self.popped[state]
                state = self.link[state]
            if char in self.next[state]:
                state = self.next[state][char]
            else:
                total += len(char.encode("utf-8", "replace"))
        while state > 0:
            total += self.popped[state]
            state = self.link[state]
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = total = self.count(WORD_START + word)
        return total

    def of_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a whole text."""
        words = pieces = start = 0
        while start < len(text):
            end = text.find(" ", start + BLOCK_CHARS)
            found = text[start : end if end > 0 else None].split()
            words, pieces = words + len(found), pieces + sum(map(self.__getitem__, found))
            start = end if end > 0 else len(text)
        return words, pieces


def usable_pieces(model_path: str) -> list[str]:
    """The vocabulary's ordinary pieces, with every character they use as a piece of its own."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in ordinary]
    return sorted({*pieces, *"".join(pieces)})


def _counter(model_path: str) -> PieceCounter:
    return PieceCounter(usable_pieces(model_path))


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs (doc_id, text)``.

    Words are what white space separates; each is cut greedily into the longest
    pieces of a public vocabulary. Null and blank texts have no tokens. Other
    columns are ignored.
    """

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = held(_counter, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        for batch in texts:
            yield pd.DataFrame([counter.of_text(text or "") for text in batch], columns=["n_words", "n_tokens"])

    return docs.select("doc_id", counts("text").alias("found")).select("doc_id", "found.*")
