"""Deep-shallow sorting of fixed-length windows of byte strings.

Windows are first ordered by a few leading bytes, eight at a time. Those that still
agree share a long prefix, where comparing them byte by byte would be slow; they go
into a blind trie, which looks only at the places where its members part.
"""

from __future__ import annotations

import numpy as np

#: Leading bytes that the shallow sort looks at, in steps of eight.
SHALLOW = 16


class BlindTrie:
    """Orders equally long strings by where they differ.

    A node is [depth, {next byte: child}]; a leaf is the list of members that are equal.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list = [0]
        for member in range(1, len(strings)):
            self._insert(member)

    def _insert(self, member: int) -> None:
        string, node = self.strings[member], self.root
        # Go down by the bytes at which members part, skipping all others.
        while isinstance(node[-1], dict):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        differ = int.from_bytes(string, "big") ^ int.from_bytes(other, "big")
        if not differ:
            node.append(member)
            return
        depth = len(string) - (differ.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node[-1], dict) and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node[-1], dict) and node[0] == depth:
            node[1][string[depth]] = [member]
            return
        parted = [depth, {other[depth]: node, string[depth]: [member]}]
        if above is None:
            self.root = parted
        else:
            above[1][string[above[0]]] = parted

    def order(self) -> list[int]:
        found, open_ = [], [self.root]
        while open_:
            node = open_.pop()
            if isinstance(node[-1], dict):
                open_ += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found += node
        return found


def sort_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows data[s:s + length], and which equal the one before them in it."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray((len(data) + 1,), dtype=">u8", buffer=padded, strides=(1,))
    order, tied = np.arange(len(starts)), np.ones(len(starts), dtype=bool)
    if not len(starts):
        return order, tied
    tied[0] = False
    for depth in range(0, SHALLOW, 8):
        # Only windows that agree so far are looked at again; the others keep their places.
        open_ = tied.copy()
        open_[:-1] |= tied[1:]
        places = np.flatnonzero(open_)
        group = np.cumsum(~tied)[places]
        key = eights[starts[order[places]] + depth].astype(np.uint64)
        sorted_ = np.lexsort((key, group))
        order[places], key = order[places[sorted_]], key[sorted_]
        tied[places[1:]] &= key[1:] == key[:-1]

    ends = [*range(SHALLOW, length - 7, 8), length - 8]
    same = tied.copy()
    for depth in ends:
        at = np.flatnonzero(same)
        same[at] = eights[starts[order[at]] + depth] == eights[starts[order[at - 1]] + depth]
    first = np.flatnonzero(~tied)
    mixed = np.flatnonzero(np.add.reduceat((tied & ~same).astype(np.int64), first))
    last = np.append(first[1:], len(order))
    for a, b in zip(first[mixed], last[mixed]):
        members = order[a:b]
        strings = [data[s : s + length].tobytes() for s in starts[members]]
        placed = BlindTrie(strings).order()
        order[a:b] = members[placed]
        same[a + 1 : b] = [strings[x] == strings[y] for x, y in zip(placed[1:], placed[:-1])]
    return order, same
