"""Splitting encoded texts into words, and counting them in bounded memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator

BLOCK_BYTES = 1 << 20
#: Distinct words that one task counts before it passes them on.
COUNTED_WORDS = 500_000


def word_table(more: Iterable[int]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z, keeps a-z and the bytes ``more``, and blanks the rest."""
    table = bytearray(b" " * 256)
    for byte in [*b"abcdefghijklmnopqrstuvwxyz", *more]:
        table[byte] = byte
    table[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    return bytes(table)


def words(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` under a :func:`word_table`, in lists of bounded size."""
    rest = b""
    for start in range(0, len(text), BLOCK_BYTES):
        part = rest + text[start : start + BLOCK_BYTES].translate(table)
        cut = part.rfind(b" ") + 1
        yield part[:cut].split()
        rest = part[cut:]
    if rest:
        yield [rest]


def tallied(found: Iterable[tuple[Hashable, Iterable[bytes]]], most: int = COUNTED_WORDS) -> Iterator[dict[Hashable, Counter]]:
    """Counts of the words found in each group, passed on whenever they have grown past ``most`` distinct words."""
    counts: dict[Hashable, Counter] = {}
    size = 0
    for group, more in found:
        counter = counts.setdefault(group, Counter())
        size -= len(counter)
        counter.update(more)
        size += len(counter)
        if size > most:
            yield counts
            counts, size = {}, 0
    yield counts
