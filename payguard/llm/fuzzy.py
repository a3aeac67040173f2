"""A lexicon that also matches misspelled words.

The lexicon is a trie. A Levenshtein automaton run over all of its branches at
once has states that are sets of (trie node, edits so far); each state and the
step out of it by a byte is worked out when it is first met and kept in a table.
Words of a whole batch then walk that table together, and most of them are dead
after a few bytes. Edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_DEAD, _UNKNOWN = 0, -1


class FuzzyLexicon:
    """Finds terms within ``edits`` of a word; terms shorter than ``fuzzy_from`` bytes must match exactly.

    A term that ends with ``*`` is a stem: it matches exactly, and any word that
    goes on from it.
    """

    def __init__(self, terms: Sequence[str], edits: int = 1, fuzzy_from: int = 5) -> None:
        self.terms = list(terms)
        self._edits = edits
        self._children: list[dict[int, int]] = [{}]
        self._depth_limit: list[int] = [0]
        self._end: dict[int, int] = {}
        self._stem: dict[int, int] = {}
        for number, term in enumerate(self.terms):
            letters = term.removesuffix("*").encode()
            allowed = edits if len(letters) >= fuzzy_from and not term.endswith("*") else 0
            node = 0
            for byte in letters:
                self._depth_limit[node] = max(self._depth_limit[node], allowed)
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._depth_limit.append(0)
                node = self._children[node][byte]
            self._depth_limit[node] = max(self._depth_limit[node], allowed)
            (self._stem if term.endswith("*") else self._end)[node] = number
        self._allowed = [
            edits if len(t.removesuffix("*").encode()) >= fuzzy_from and not t.endswith("*") else 0 for t in self.terms
        ]
        self._steps = np.full((64, 256), _UNKNOWN, np.int32)
        self._term = np.full(64, -1, np.int32)
        self._distance = np.zeros(64, np.int8)
        self._sets: list[tuple | None] = []
        self._numbers: dict[tuple, int] = {}
        self._state(())
        self._steps[_DEAD] = _DEAD
        self._start = self._state(self._closed({0: 0}))

    def _closed(self, found: dict[int, int]) -> tuple:
        """Adds the nodes reached by leaving out bytes of a term."""
        queue = list(found)
        while queue:
            node = queue.pop()
            edits = found[node] + 1
            for child in self._children[node].values():
                if edits <= self._depth_limit[child] and edits < found.get(child, self._edits + 1):
                    found[child] = edits
                    queue.append(child)
        return tuple(sorted(found.items()))

    def _state(self, nodes: tuple) -> int:
        if nodes in self._numbers:
            return self._numbers[nodes]
        number = self._numbers[nodes] = len(self._sets)
        self._sets.append(nodes)
        if number == len(self._steps):
            self._steps = np.concatenate([self._steps, np.full_like(self._steps, _UNKNOWN)])
            self._term = np.concatenate([self._term, np.full_like(self._term, -1)])
            self._distance = np.concatenate([self._distance, np.zeros_like(self._distance)])
        if nodes and nodes[0][0] < 0:  # a stem was reached: whatever follows, it stays matched
            self._term[number] = -1 - nodes[0][0]
            self._steps[number] = number
            return number
        ends = [(e, self._end[n]) for n, e in nodes if n in self._end and e <= self._allowed[self._end[n]]]
        if ends:
            self._distance[number], self._term[number] = min(ends)
        return number

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte, worked out from the trie."""
        found: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._depth_limit[node] and edits < found.get(node, self._edits + 1):
                found[node] = edits

        for node, edits in self._sets[state]:
            for letter, child in self._children[node].items():
                if letter == byte:
                    if edits == 0 and child in self._stem:
                        return self._state(((-1 - self._stem[child], 0),))
                    if edits < found.get(child, self._edits + 1):
                        found[child] = edits
                else:
                    reach(child, edits + 1)
            reach(node, edits + 1)
        return self._state(self._closed(found))

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words ``data[start:end]``, the closest term's number (-1: none) and its distance."""
        state = np.full(len(start), self._start, np.int32)
        alive, at = np.arange(len(start)), 0
        while len(alive):
            alive = alive[start[alive] + at < end[alive]]
            now, byte = state[alive], data[start[alive] + at]
            then = self._steps[now, byte]
            missing = np.flatnonzero(then == _UNKNOWN)
            if len(missing):
                for key in np.unique(now[missing].astype(np.int64) * 256 + byte[missing]).tolist():
                    after = self._step(key >> 8, key & 255)
                    self._steps[key >> 8, key & 255] = after
                then = self._steps[now, byte]
            state[alive] = then
            alive, at = alive[then != _DEAD], at + 1
        return self._term[state], self._distance[state]
