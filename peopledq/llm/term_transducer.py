"""A minimal acyclic transducer that numbers the terms of a sorted list.

States with the same terms ahead are one state, so common beginnings and common ends are
stored once.  Each edge counts the terms that its state reaches before it.  The sum of
these counts along a term's path is its place in the list.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """``target`` and ``before`` have a row for each state and a column for each class of bytes; state 0 leads nowhere."""

    classes: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray


def build(terms: Iterable[bytes]) -> Transducer:
    """``terms`` come sorted and without repeats.

    Only the path of the last term is open.  What the next term does not share of it can't
    grow any more, and is replaced by an equal state if there is one.
    """
    known: dict[tuple, int] = {}
    sizes, states = [0], [(False, ())]

    def closed(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in known:
            known[key] = len(states)
            states.append((final, edges))
            sizes.append(final + sum(sizes[to] for _, to in edges))
        return known[key]

    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        for i in range(len(path) - 1, depth, -1):
            final, edges = path.pop()
            path[-1][1].append((last[i - 1], closed(final, edges)))

    for term in terms:
        shared = 0
        while shared < min(len(last), len(term)) and last[shared] == term[shared]:
            shared += 1
        close(shared)
        path += [[False, []] for _ in range(len(term) - shared)]
        path[-1][0] = True
        last = term
    close(0)
    root = closed(*path[0])

    used = np.unique(np.array([byte for _, edges in states for byte, _ in edges], np.uint8))
    classes = np.zeros(256, np.uint8)
    classes[used] = np.arange(1, len(used) + 1)
    target = np.zeros((len(states) + 1, len(used) + 1), np.int32)
    before = np.zeros_like(target)
    for state, (final, edges) in enumerate(states):
        so_far = int(final)
        for byte, to in edges:
            target[state, classes[byte]], before[state, classes[byte]] = to, so_far
            so_far += sizes[to]
    # The root comes last, where ``places`` finds it.
    target[-1], before[-1] = target[root], before[root]
    final = np.array([f for f, _ in states] + [states[root][0]])
    return Transducer(classes, target, before, final)


def places(transducer: Transducer, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of every string ``data[start:end]`` in the list, or -1; all strings take a step at a time."""
    state, place, at = np.full(len(start), len(transducer.target) - 1), np.zeros(len(start), np.int64), start.copy()
    going = np.flatnonzero(at < end)
    while len(going):
        column = transducer.classes[data[at[going]]]
        place[going] += transducer.before[state[going], column]
        state[going] = transducer.target[state[going], column]
        at[going] += 1
        going = going[(at[going] < end[going]) & (state[going] > 0)]
    return np.where(transducer.final[state] & (at == end), place, -1)
