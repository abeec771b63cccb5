"""Weighted acyclic automata over words: sequences of words with a count each.

States that lead to the same endings with the same counts are one state. A state is a pair
of its own count and its arcs (word, number of the next state) in word order; the root is the
last state of the list.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

Words = tuple[str, ...]


@dataclass(frozen=True)
class CountAutomaton:
    states: list[tuple[int, tuple[tuple[str, int], ...]]]

    @staticmethod
    def build(counts: Iterable[tuple[Words, int]]) -> CountAutomaton:
        """From sequences in sorted order; the counts of equal ones are added.

        Only the states of the last sequence are open. Those that the next one leaves are
        closed, and merged with an equal state if there is one.
        """
        states: list[tuple[int, tuple[tuple[str, int], ...]]] = []
        known: dict[tuple[int, tuple[tuple[str, int], ...]], int] = {}
        last: Words = ()
        path: list[tuple[list[int], list[tuple[str, int]]]] = [([0], [])]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                own, arcs = path.pop()
                state = (own[0], tuple(arcs))
                number = known.setdefault(state, len(states))
                if number == len(states):
                    states.append(state)
                path[-1][1].append((last[len(path) - 1], number))

        for words, count in counts:
            if words != last:
                same = 0
                while same < min(len(words), len(last)) and words[same] == last[same]:
                    same += 1
                close(same)
                path.extend(([0], []) for _ in words[same:])
                last = words
            path[-1][0][0] += count
        close(0)
        states.append((path[0][0][0], tuple(path[0][1])))
        return CountAutomaton(states)

    @staticmethod
    def union(parts: Iterable[CountAutomaton]) -> CountAutomaton:
        """One automaton with the sums of all counts."""
        return CountAutomaton.build(heapq.merge(*[part.items() for part in parts]))

    def items(self) -> Iterator[tuple[Words, int]]:
        """All sequences with a count, sorted."""
        return self._walk([own for own, _ in self.states], 1)

    def prefixes(self, least: int) -> Iterator[tuple[Words, int]]:
        """All beginnings of sequences whose counts add up to `least` or more, sorted."""
        totals: list[int] = []
        for own, arcs in self.states:
            totals.append(own + sum(totals[target] for _, target in arcs))
        return self._walk(totals, least, prune=True)

    def _walk(self, counts: list[int], least: int, prune: bool = False) -> Iterator[tuple[Words, int]]:
        open_states: list[tuple[Words, int]] = [((), len(self.states) - 1)]
        while open_states:
            words, state = open_states.pop()
            if counts[state] >= least:
                yield words, counts[state]
            elif prune:
                continue
            for word, target in reversed(self.states[state][1]):
                open_states.append(((*words, word), target))

    def compose(self, wanted: CountAutomaton) -> Iterator[tuple[Words, int]]:
        """The sequences that both hold, with the counts of this one.

        Both are walked at once, so what `wanted` doesn't begin with is never visited.
        """
        pairs: list[tuple[Words, int, int]] = [((), len(self.states) - 1, len(wanted.states) - 1)]
        while pairs:
            words, own, other = pairs.pop()
            if self.states[own][0] and wanted.states[other][0]:
                yield words, self.states[own][0]
            arcs = dict(self.states[own][1])
            for word, target in wanted.states[other][1]:
                if word in arcs:
                    pairs.append(((*words, word), arcs[word], target))

    def columns(self) -> dict[str, object]:
        """The automaton as flat lists, to be one row of a table."""
        names = sorted({word for _, arcs in self.states for word, _ in arcs})
        number = {word: i for i, word in enumerate(names)}
        arcs = [(number[word], target) for _, arcs in self.states for word, target in arcs]
        return {
            "names": names,
            "counts": np.array([own for own, _ in self.states], np.int64),
            "sizes": np.array([len(arcs) for _, arcs in self.states], np.int32),
            "labels": np.array([a for a, _ in arcs], np.int32),
            "targets": np.array([b for _, b in arcs], np.int32),
        }

    @staticmethod
    def from_columns(row: dict[str, list]) -> CountAutomaton:
        arcs = zip([row["names"][i] for i in row["labels"]], row["targets"], strict=True)
        return CountAutomaton([
            (own, tuple(next(arcs) for _ in range(size)))
            for own, size in zip(row["counts"], row["sizes"], strict=True)
        ])


COLUMNS = "names array<string>, counts array<long>, sizes array<int>, labels array<int>, targets array<int>"
