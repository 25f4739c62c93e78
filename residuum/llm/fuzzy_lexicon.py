"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from residuum.llm.arrays import code_points

# Digits and symbols commonly substituted for letters. These substitutions do not count as edits.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A term allows one edit per this many characters, excluding its first character.
CHARACTERS_PER_EDIT = 4

# Above this many transitions, the cached states are cleared and rebuilt lazily.
_MAX_TRANSITIONS = 2**23

# Radix for packing a trie node and its edit count into one integer. Edit counts must be below it.
_EDIT_CODES = 8

_DEAD, _START, _UNBUILT = 0, 1, -1


class FuzzyLexicon:
    """The intersection of a Levenshtein automaton with the trie of all terms.

    A word prefix maps to a set of trie nodes, each with its minimum edit count. Each such set is
    lazily converted to a state of a deterministic finite automaton (DFA). Matching is vectorized
    across an array of words, with one transition table lookup per character.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1) -> None:
        if not 0 <= max_edits < _EDIT_CODES:
            raise ValueError(f"max_edits must be from 0 to {_EDIT_CODES - 1}")
        normalized = [term.translate(str.maketrans(LEETSPEAK_MAP)) for term in terms]
        symbols = {
            letter: i
            for i, letter in enumerate(sorted(set("".join(normalized))), start=1)
        }
        self._symbols = np.zeros(0x110000, np.int32)
        for character in [*symbols, *LEETSPEAK_MAP]:
            self._symbols[ord(character)] = symbols.get(
                LEETSPEAK_MAP.get(character, character), 0
            )

        self._children: list[dict[int, int]] = [{}]
        self._most_edits = [0]
        self._endings: dict[int, tuple[int, int]] = {}
        for number, term in enumerate(normalized):
            edit_limit = min(max_edits, (len(term) - 1) // CHARACTERS_PER_EDIT)
            self._insert([symbols[letter] for letter in term], number, edit_limit)
        self._width = len(symbols) + 1
        self._forget()

    def _insert(self, symbols: list[int], number: int, edit_limit: int) -> None:
        path = [0]
        for symbol in symbols:
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._most_edits.append(0)
        for node in path:
            self._most_edits[node] = max(self._most_edits[node], edit_limit)
        self._endings.setdefault(path[-1], (number, edit_limit))

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._states: list[bytes] = []
        self._table = np.full((256, self._width), _UNBUILT, np.int32)
        self._accepted = np.full((256, 2), -1, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _state(self, reachable: list[tuple[int, int]]) -> int:
        """Get or create the DFA state for these (node, edits) pairs and their deletion closure."""
        min_edits: dict[int, int] = {}
        for node, edits in reachable:
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    reachable.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        nodes = sorted(min_edits)
        state = array(
            "I", [node * _EDIT_CODES + min_edits[node] for node in nodes]
        ).tobytes()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNBUILT)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            terminals = [
                (min_edits[n], *self._endings[n]) for n in nodes if n in self._endings
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, limit in terminals
                if edits <= limit
            ]
            self._accepted[state_id] = min(matches, default=(-1, -1))
        return state_id

    def _build(self, state_id: int, symbol: int) -> None:
        reachable = []
        for packed in array("I", self._states[state_id]):
            node, edits = divmod(packed, _EDIT_CODES)
            children = self._children[node]
            if symbol in children:
                reachable.append((children[symbol], edits))
            if edits < self._most_edits[node]:
                reachable.extend(
                    (next_node, edits + 1) for next_node in (node, *children.values())
                )
        next_state_id = self._state(reachable)
        self._table[state_id, symbol] = next_state_id

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index and edit distance per word, both -1 if none matches.

        Ties are broken by the lowest term index.
        """
        if self._table.size > _MAX_TRANSITIONS:
            self._forget()
        characters, offsets = code_points(words)
        states = np.full(len(words), _START, np.int64)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            cells = (
                states[active] * self._width
                + self._symbols[characters[positions[active]]]
            )
            for cell in np.unique(cells[self._table.take(cells) == _UNBUILT]).tolist():
                self._build(*divmod(cell, self._width))
            states[active] = self._table.take(cells)
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        distances, term_ids = self._accepted[states].T
        return term_ids, distances
