"""A lexicon of words with token ids: a minimal acyclic transducer in one block of bytes.

Words with equal endings share states. Every arc carries an output, and the outputs along a
word's path add up to the word's number, which points at its ids. The block is read in
place, so a worker can map the file into memory instead of loading it.
"""

from array import array

import numpy as np

#: Numbers at the beginning of a block: the first state, and how many states, arcs and words follow.
HEADER = 4


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Compile words and their ids (packed as 32-bit integers) into one block.

    States are built along the sorted words. When a word leaves the path of the one before,
    the states that it leaves behind are final and are replaced by equal ones, if there are any.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    words_below: list[int] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            words_below.append(node[0] + sum(words_below[child] for _, child in node[1]))
        return known[key]

    path, labels, before = [[False, []]], [], b""
    for word in sorted(entries):
        shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        while len(path) > shared + 1:
            child = settle(path.pop())
            path[-1][1].append((labels.pop(), child))
        for byte in word[shared:]:
            labels.append(byte)
            path.append([False, []])
        path[-1][0], before = True, word
    while len(path) > 1:
        child = settle(path.pop())
        path[-1][1].append((labels.pop(), child))
    root = settle(path[0])

    arcs, target, output = array("i"), array("i"), array("i")
    for state, (is_final, moves) in enumerate(states):
        number = int(is_final)
        for byte, child in moves:
            arcs.append(state << 8 | byte)
            target.append(child)
            output.append(number)
            number += words_below[child]
    ids, start = bytearray(), array("i", [0])
    for word in sorted(entries):
        ids += entries[word]
        start.append(len(ids))
    head = array("i", [root, len(states), len(arcs), len(entries)])
    final = bytes(is_final for is_final, _ in states)
    return b"".join(map(bytes, (head, arcs, target, output, start, final, ids)))


class Lexicon:
    """Lookup in a compiled block, which may be bytes or a memory-mapped file."""

    def __init__(self, block):
        self.root, states, arcs, words = np.frombuffer(block, np.int32, HEADER).tolist()
        at, columns = 4 * HEADER, []
        for length in (arcs, arcs, arcs, words + 1):
            columns.append(np.frombuffer(block, np.int32, length, at))
            at += 4 * length
        self.arcs, self.target, self.output, self.start = columns
        self.final = np.frombuffer(block, np.uint8, states, at)
        self.ids, self.block = at + states, block

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The packed ids of each word, or None if the lexicon lacks it. All words are read side by side."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        reading, at = np.flatnonzero(sizes > 0), 0
        while len(reading):
            wanted = state[reading] << 8 | letters[begins[reading] + at]
            arc = np.searchsorted(self.arcs, wanted.astype(np.int32))
            known = arc < len(self.arcs)
            known[known] = self.arcs[arc[known]] == wanted[known]
            state[reading[~known]] = -1
            reading, arc, at = reading[known], arc[known], at + 1
            state[reading] = self.target[arc]
            number[reading] += self.output[arc]
            reading = reading[sizes[reading] > at]
        held = (state >= 0) & (self.final[state] > 0)
        first, last = self.start[np.where(held, number, 0)], self.start[np.where(held, number + 1, 0)]
        spans = zip(held.tolist(), (first + self.ids).tolist(), (last + self.ids).tolist())
        return [self.block[a:b] if here else None for here, a, b in spans]
