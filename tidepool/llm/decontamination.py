"""Finding benchmark items inside documents, a bounded number of edits apart."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Enough for one replaced word in nearly every item.
EDIT_RATE = 0.1
#: Items with fewer plain characters are found only verbatim, as whole words.
MIN_LENGTH = 40
BLOCK_LENGTH = 8_000_000
TEXT_BYTES = 1 << 22
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Characters of scripts that put no space between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_HITS = "array<struct<item_id:bigint,edits:int>>"


def plain(text: str | None) -> str:
    """Lower case with single spaces in place of white space and ASCII punctuation; a character for each UTF-8 byte."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()).decode("latin-1")


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces and their places: ``edits`` changes leave at least one of them whole."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def whole_words(item: str) -> str:
    """A plain item with a space at each end where its script separates words."""
    text = item.encode("latin-1").decode("utf-8", "replace")
    return " " * (not _UNSPACED.match(text[0])) + item + " " * (not _UNSPACED.match(text[-1]))


class Pattern:
    """An item's bit masks for Myers' algorithm."""

    def __init__(self, item: str):
        self.size, self.masks = len(item), {}
        for place, char in enumerate(item):
            self.masks[char] = self.masks.get(char, 0) | 1 << place

    def distance(self, text: str) -> int:
        """The fewest edits between the item and any part of ``text``.

        The bits of ``up`` and ``down`` say where a column of the edit table rises
        and falls; one addition moves them on by a character of the text.
        """
        every, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, edits, best = every, 0, self.size, self.size
        for char in text:
            match = self.masks.get(char, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            rise, fall = down | (every & ~(diagonal | up)), up & diagonal
            edits += bool(rise & top) - bool(fall & top)
            best = min(best, edits)
            rise, fall = rise << 1, fall << 1
            up, down = (fall | ~(diagonal | rise)) & every, rise & diagonal & every
        return best


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        import ahocorasick

        self.budgets = [int(len(text) * edit_rate) if len(text) >= MIN_LENGTH else 0 for _, text in items]
        items = [(i, text if len(text) >= MIN_LENGTH else whole_words(text)) for i, text in items]
        self.ids, self.patterns = [i for i, _ in items], [Pattern(text) for _, text in items]
        self.texts = [text for _, text in items]
        places: dict[str, list[tuple[int, int, int, int, int]]] = {}
        for number, (_, text) in enumerate(items):
            parts = pieces(text, self.budgets[number])
            cuts, last = [*(place for place, _ in parts), len(text)], max(0, len(parts) - 2 - len(parts) % 2)
            for k, (place, piece) in enumerate(parts):
                first = min(k - k % 2, last)
                stop = len(parts) if first == last else first + 2
                places.setdefault(piece, []).append((number, place, cuts[first], cuts[stop], stop - first - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, of in places.items():
            self.automaton.add_word(piece, (len(piece), of))
        if places:
            self.automaton.make_automaton()
        self.margin = max((2 * len(text) for _, text in items), default=0)

    def hits(self, text: str | None) -> list[dict]:
        """The items within their budget of some part of the text, with the fewest edits found."""
        best: dict[int, int] = {}
        if len(self.automaton):
            whole = f" {plain(text)} "
            for start in range(0, max(1, len(whole)), TEXT_BYTES):
                self._search(whole[max(0, start - self.margin) : start + TEXT_BYTES], best)
        return [{"item_id": self.ids[n], "edits": edits} for n, edits in sorted(best.items())]

    def _search(self, text: str, best: dict[int, int]) -> None:
        """Check the places that a piece points at, first for the piece with its neighbour.

        Pieces are grouped by two, or three at the end. Within an item's budget, some
        group has fewer edits than pieces, and so a whole piece; other hits are chance.
        """
        checked: dict[int, int] = {}
        for end, (size, of) in self.automaton.iter(text):
            for number, place, a, b, few in of:
                pattern, budget = self.patterns[number], self.budgets[number]
                start = end + 1 - size - place
                if best.get(number) == 0 or checked.get(number) == start:
                    continue
                if few and Pattern(self.texts[number][a:b]).distance(text[max(0, start + a - few) : start + b + few]) > few:
                    continue
                checked[number] = start
                edits = pattern.distance(text[max(0, start - budget) : start + pattern.size + budget])
                if edits <= budget:
                    best[number] = min(edits, best.get(number, edits))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, so that each can be sent to every task.

    Items without any plain character are left out; equal rows count once.
    """
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").distinct().toLocalIterator():
        if text := plain(row["text"]):
            block.append((row["item_id"], text))
            size += len(text)
        if size > BLOCK_LENGTH:
            yield block
            block, size = [], 0
    yield block


def item_hits(text: Column, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> Column:
    """An array of the items found in ``text``, each with its number of edits."""

    @F.pandas_udf(_HITS)
    def hits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items, edit_rate)
        for batch in texts:
            yield pd.Series([finder.hits(text) for text in batch])

    return hits(text)


def leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each benchmark item found in a document.

    An item is found where some part of the text is at most ``edit_rate`` times
    its length in edits away. Case, punctuation and white space don't count. Items
    with fewer than ``MIN_LENGTH`` plain characters (UTF-8 bytes) must occur
    without any edit and as whole words. The
    item is split into one piece more than it may have edits; exact hits of a piece
    point at the places to check by Myers' algorithm. Null and empty texts
    have no hits; repeated rows give repeated hits; other columns are ignored. The
    documents are read once for every block of items.
    """
    found = None
    for items in item_blocks(benchmark):
        hits = docs.select("doc_id", F.inline(item_hits(F.col("text"), items, edit_rate)))
        found = hits if found is None else found.union(hits)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(item_hits(F.col("text"), items, edit_rate)) == 0)
    return docs
