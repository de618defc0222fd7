"""A minimal acyclic transducer: sorted terms in little memory, each with its place in their order."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Maps every term it was built from to its ordinal, and back.

    States share their endings, so the terms of a language take a few bytes each.
    A transition's output is the number of terms that it skips in sorted order; the
    outputs on a term's path add up to its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        """Build from distinct terms in ascending order."""
        states: dict[tuple, int] = {}
        path: list[tuple[list[int], list]] = [([0], [])]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                (final,), steps = path.pop()
                path[-1][1][-1][1] = states.setdefault((final, *map(tuple, steps)), len(states))

        last = b""
        for term in terms:
            shared = len(os.path.commonprefix([last, term]))
            close(shared)
            for byte in term[shared:]:
                path[-1][1].append([byte, -1])
                path.append(([0], []))
            path[-1][0][0] = 1
            last = term
        close(0)
        self.root = len(states)
        held, keys, targets, skipped = [], [], [], []
        for state, (final, *steps) in enumerate([*states, (path[0][0][0], *map(tuple, path[0][1]))]):
            below = final
            for byte, target in steps:
                keys.append(state << 8 | byte)
                targets.append(target)
                skipped.append(below)
                below += held[target]
            held.append(below)
        self.size = held[-1]
        self.final = np.array([key[0] for key in states] + [path[0][0][0]], bool)
        self.keys, self.targets, self.skipped = np.array(keys, np.int64), np.array(targets, np.int32), np.array(skipped, np.int32)

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The ordinal of every word, -1 for those that aren't terms; all words take each step together."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        found = np.full(len(words), -1, np.int64)
        going = np.arange(len(words))
        at, total = np.append(0, ends)[:-1], np.zeros(len(words), np.int64)
        state = np.full(len(words), self.root, np.int64)
        while len(going):
            over = at == ends[going]
            done = over & self.final[state]
            found[going[done]] = total[done]
            going, at, total, state = (x[~over] for x in (going, at, total, state))
            if not len(going) or not len(self.keys):
                break
            key = state << 8 | text[at]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[step] == key
            going, at, total, step = going[on], at[on] + 1, total[on], step[on]
            total, state = total + self.skipped[step], self.targets[step].astype(np.int64)
        return found

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, found = self.root, bytearray()
        while ordinal or not self.final[state]:
            first, end = np.searchsorted(self.keys, [state << 8, (state + 1) << 8])
            step = first + int(np.searchsorted(self.skipped[first:end], ordinal, side="right")) - 1
            found.append(int(self.keys[step]) & 255)
            ordinal -= int(self.skipped[step])
            state = int(self.targets[step])
        return bytes(found)
