"""A minimal acyclic automaton that numbers its words, and the outputs of those words.

Words that end alike share states. Each transition knows how many words come before it, so the sum along a
path is the word's place in sorted order, which finds its output. The whole lexicon is one array of 32-bit
numbers that readers map from a file instead of loading it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NONE = -1


def compile_lexicon(words: Sequence[bytes], outputs: Sequence[Sequence[int]]) -> np.ndarray:
    """The automaton of distinct sorted ``words`` and their ``outputs`` as one array.

    Layout: numbers of edges and words; edge keys (state * 256 + byte, sorted), edge targets, words before each
    edge; whether each state ends a word; where each output starts; the outputs.
    """
    register: dict[tuple, int] = {}
    edges: list[tuple[tuple[int, int], ...]] = []
    final: list[bool] = []
    size: list[int] = []

    def settle(node: list) -> int:
        """The number of a finished state; equal states are one."""
        ends, out = node
        key = (ends, tuple(out))
        if key not in register:
            register[key] = len(edges)
            edges.append(key[1])
            final.append(ends)
            size.append(ends + sum(size[to] for _, to in out))
        return register[key]

    path = [[False, []]]
    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], settle(node)))
    root = settle(path[0])

    # The root gets number 0, so a walk starts there.
    number = lambda state: 0 if state == root else state + (state < root)
    rows = []
    for state, out in enumerate(edges):
        before = int(final[state])
        for byte, to in out:
            rows.append((number(state) * 256 + byte, number(to), before))
            before += size[to]
    table = np.array(sorted(rows), np.int32).reshape(-1, 3)
    ends = np.zeros(len(edges), np.int32)
    ends[[number(s) for s, f in enumerate(final) if f]] = 1
    starts = np.concatenate([[0], np.cumsum([len(o) for o in outputs])])
    return np.concatenate([[len(table), len(words), len(ends)], table.T.ravel(), ends, starts,
                           [i for o in outputs for i in o]]).astype(np.int32)


class Lexicon:
    """Looks up many words at once in a compiled lexicon, which may be a memory-mapped file."""

    def __init__(self, table: np.ndarray):
        edges, words, states = table[:3].tolist()
        cuts = np.cumsum([3, edges, edges, edges, states, words + 1])
        self.keys, self.targets, self.before, self.final, self.starts = (
            table[a:b] for a, b in zip(cuts, cuts[1:]))
        self.outputs = table[cuts[-1]:]

    def find(self, words: Sequence[bytes]) -> list[bytes | None]:
        """The output of each word as little-endian 32-bit numbers, or None for a word that isn't there."""
        if not len(words):
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        state, place = np.zeros((2, len(words)), np.int64)
        live = np.arange(len(words)) if len(self.keys) else np.empty(0, np.int64)
        state[sizes > 0 if not len(live) else slice(0, 0)] = NONE
        step = 0
        while len(live := live[sizes[live] > step]):
            key = state[live] * 256 + data[at[live] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            state[live[~there]] = NONE
            live, edge = live[there], edge[there]
            place[live] += self.before[edge]
            state[live] = self.targets[edge]
            step += 1
        known = (state != NONE) & (self.final[np.maximum(state, 0)] == 1)
        place[~known] = 0
        first, last = self.starts[place].tolist(), self.starts[np.minimum(place + 1, len(self.starts) - 1)].tolist()
        flat = self.outputs.tobytes() if len(words) > 10_000 else memoryview(np.ascontiguousarray(self.outputs)).cast("B")
        return [bytes(flat[4 * a:4 * b]) if k else None for a, b, k in zip(first, last, known.tolist())]
