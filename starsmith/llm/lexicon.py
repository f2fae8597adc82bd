"""A lexicon trie matched within an edit distance, as an automaton built on demand.

The Levenshtein automata of all terms run together: a state is the set of (trie
node, edits so far) that a word's letters allow.  States are numbered and their
transitions kept once seen, so a word costs one table look-up per letter and
most words end after a few.
"""

from __future__ import annotations

STATE_LIMIT = 200_000
FUZZY_TO = 40  # letters; longer words are looked up whole


class Lexicon:
    """Terms to find in words.  A term ending in ``*`` is a stem: it matches a word's beginning.

    Words may differ from a term of ``fuzzy_from`` letters or more by one edit
    (a letter changed, added, left out, or two neighbours swapped); shorter terms
    match exactly, and so do whole words of ``FUZZY_TO`` letters or more.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 6):
        self.terms = sorted({t for t in terms if t.rstrip("*")})
        self._long = {t: number for number, t in enumerate(self.terms) if len(t) >= FUZZY_TO and not t.endswith("*")}
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[tuple[int, bool] | None] = [None]
        self._depth = [0]  # letters of the longest term through a node
        for number, term in enumerate(self.terms):
            if term in self._long:
                continue
            stem = term.rstrip("*")
            node = 0
            for letter in stem:
                self._depth[node] = max(self._depth[node], len(stem))
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._ends.append(None)
                    self._depth.append(0)
                node = self._next[node][letter]
            self._depth[node] = max(self._depth[node], len(stem))
            if self._ends[node] is None or term != stem:
                self._ends[node] = (number, term != stem)
        self._fuzzy_from = fuzzy_from
        self._reset()

    def _reset(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._start = self._number(self._closure({(0, 0, "")}))

    def _closure(self, items: set[tuple[int, int, str]]) -> frozenset:
        """With what leaving out a letter of the term reaches; exact places hide inexact ones."""
        items |= {(to, 1, "") for node, edits, held in list(items) if not edits and not held
                  for to in self._next[node].values() if self._depth[to] >= self._fuzzy_from}
        return frozenset(x for x in items if x[1] == 0 or (x[0], 0, x[2]) not in items)

    def _number(self, state: frozenset) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
        return self._numbers[state]

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter; -1 when no term can match any more."""
        out: set[tuple[int, int, str]] = set()
        for node, edits, held in self._states[state]:
            if held:  # the second of two swapped letters
                if letter == held:
                    out.add((node, 1, ""))
                continue
            if letter in self._next[node]:
                out.add((self._next[node][letter], edits, ""))
            if not edits and self._depth[node] >= self._fuzzy_from:
                out.add((node, 1, ""))
                for other, to in self._next[node].items():
                    if self._depth[to] >= self._fuzzy_from:
                        out.add((to, 1, ""))
                        if letter in self._next[to]:
                            out.add((self._next[to][letter], 1, other))
        return self._number(self._closure(out)) if out else -1

    def _found(self, state: int, at_end: bool) -> tuple[int, int] | None:
        """(edits, term) of the best match in a state."""
        best = None
        for node, edits, held in self._states[state]:
            end = self._ends[node]
            if end and not held and (at_end or end[1]) and (not edits or len(self.terms[end[0]].rstrip("*")) >= self._fuzzy_from):
                best = min(best or (edits, end[0]), (edits, end[0]))
        return best

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, index of the term) of the closest term, or None."""
        if word in self._long:
            return 0, self._long[word]
        if len(self._states) > STATE_LIMIT:
            self._reset()
        state, best = self._start, None
        for letter in word:
            moves = self._moves[state]
            to = moves.get(letter)
            if to is None:
                to = moves[letter] = self._step(state, letter)
            if to < 0:
                return best
            state = to
            found = self._found(state, False)
            if found and (best is None or found < best):
                best = found
        found = self._found(state, True)
        return min(x for x in (best, found) if x) if best or found else None
