"""A word lexicon as a minimal acyclic transducer in one flat array.

Words that end alike share states, and every arc carries the number of words
that come before its branch.  The outputs along a word add up to its place in
the sorted lexicon, where its ids are found.  The array is written as it lies in
memory, so any number of processes can map one file.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of words and their ids, as 64-bit integers with the sections' sizes in front."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    below: list[int] = []
    path: list[tuple[list[bool], list]] = [([False], [])]  # the last word's states: does a word end here, arcs

    def close(depth: int) -> None:
        """Finish the last word's states below ``depth``; one that equals an earlier state is replaced by it."""
        while len(path) > depth:
            (ends,), arcs = path.pop()
            state = states.setdefault((ends, *arcs), len(states))
            if state == len(below):
                below.append(ends + sum(below[target] for _, target in arcs))
            if path:
                path[-1][1][-1] = (path[-1][1][-1], state)

    last = b""
    for word in words:
        same = next((k for k, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(same + 1)
        for byte in word[same:]:
            path[-1][1].append(byte)
            path.append(([False], []))
        path[-1][0][0] = True
        last = word
    close(0)

    keys, targets, before = [], [], []
    for state, (ends, *arcs) in enumerate(states):
        passed = int(ends)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(passed)
            passed += below[target]
    first = np.cumsum([0, *(len(entries[word]) for word in words)])
    sections = [keys, targets, before, [ends for ends, *_ in states], first, [i for word in words for i in entries[word]]]
    return np.concatenate([[len(s) for s in sections], *sections]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        ends = 6 + np.cumsum(data[:6])
        self._keys, self._targets, self._before, self._final, self.first, self.ids = (
            data[b - n:b] for b, n in zip(ends, data[:6], strict=True))

    def find(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The place of each word in the lexicon, or -1; words lie one after another in ``data``.

        All words take a step of one byte together.
        """
        size = np.diff(bounds)
        state = np.full(len(size), len(self._final) - 1)
        place = np.zeros(len(size), np.int64)
        going = np.arange(len(size)) if len(self._keys) else np.zeros(0, np.int64)
        if not len(self._keys):
            state[:] = -1
        step = 0
        while len(going := going[size[going] > step]):
            key = state[going] << 8 | data[bounds[going] + step]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[at] == key
            state[going[~known]] = -1
            going, at = going[known], at[known]
            state[going] = self._targets[at]
            place[going] += self._before[at]
            step += 1
        found = state >= 0
        found[found] = self._final[state[found]] == 1
        return np.where(found, place, -1)
