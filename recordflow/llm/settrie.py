"""Links between similar sets, found in a prefix tree.

The sets of a group are written as paths in one global order, most widely
shared members first, and stored in a tree whose nodes hold runs of members.
Similar sets share long first runs, so one walk compares a set with all others
while it counts each shared run once, and leaves a subtree as soon as the
members that remain on either side cannot reach the required overlap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Node:
    run: np.ndarray  # members on the way from the parent
    depth: int  # members from the root to the end of the run
    parent: int
    leaves: list[int] = field(default_factory=list)  # sets that end here
    children: list[int] = field(default_factory=list)
    waiting: int = 0  # sets below that have no component yet
    smallest: int = 1 << 62
    largest: int = 0


class SetTrie:
    """Prefix tree of distinct non-empty sets of 64-bit members."""

    def __init__(self, sets: list[np.ndarray], numerator: int, denominator: int):
        self.need = (numerator, numerator + denominator)  # linked: overlap * need[1] >= need[0] * both sizes
        members, place, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(members), np.int64)
        rank[np.argsort(-shared, kind="stable")] = np.arange(len(members))
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        self.paths = [np.sort(p) for p in np.split(rank[place], cuts)]
        self.members = len(members)
        self.nodes = [_Node(np.zeros(0, np.int64), 0, -1)]
        self.home = [0] * len(sets)
        self._build()

    def _build(self) -> None:
        order = sorted(range(len(self.paths)), key=lambda i: self.paths[i].astype(">u8").tobytes())
        last, tip = np.zeros(0, np.int64), 0
        for i in order:
            path = self.paths[i]
            n = min(len(path), len(last))
            differ = np.flatnonzero(path[:n] != last[:n])
            common = int(differ[0]) if len(differ) else n
            below = -1
            while self.nodes[tip].depth > common:
                below, tip = tip, self.nodes[tip].parent
            if self.nodes[tip].depth < common:
                tip = self._split(below, common)
            if len(path) > common:
                self.nodes.append(_Node(path[common:], len(path), tip))
                self.nodes[tip].children.append(len(self.nodes) - 1)
                tip = len(self.nodes) - 1
            self.nodes[tip].leaves.append(i)
            self.home[i] = tip
            last = path
        for i, path in enumerate(self.paths):
            at = self.home[i]
            while at >= 0:
                node = self.nodes[at]
                node.waiting += 1
                node.smallest, node.largest = min(node.smallest, len(path)), max(node.largest, len(path))
                at = node.parent

    def _split(self, at: int, depth: int) -> int:
        """Cut a node's run at a depth; returns the new upper node."""
        node = self.nodes[at]
        upper = len(node.run) - (node.depth - depth)
        self.nodes.append(_Node(node.run[:upper], depth, node.parent, children=[at]))
        above = self.nodes[node.parent].children
        above[above.index(at)] = len(self.nodes) - 1
        node.run, node.parent = node.run[upper:], len(self.nodes) - 1
        return node.parent

    def _take(self, i: int) -> None:
        at = self.home[i]
        while at >= 0:
            self.nodes[at].waiting -= 1
            at = self.nodes[at].parent
        self.nodes[self.home[i]].leaves.remove(i)

    def _partners(self, i: int) -> list[int]:
        """Waiting sets that link with set i."""
        path, (top, bottom) = self.paths[i], self.need
        size, found = len(path), []
        own = np.zeros(self.members, bool)
        own[path] = True
        stack = [(0, 0)]
        while stack:
            at, overlap = stack.pop()
            node = self.nodes[at]
            for j in node.leaves:
                if overlap * bottom >= top * (size + node.depth):
                    found.append(j)
            for c in node.children:
                child = self.nodes[c]
                if child.waiting:
                    shared = overlap + int(np.count_nonzero(own[child.run]))
                    left = size - int(np.searchsorted(path, child.run[-1], "right"))
                    best = min(max(child.depth + left, child.smallest), child.largest)  # size of the likeliest partner below
                    if (shared + min(left, best - child.depth)) * bottom >= top * (size + best):
                        stack.append((c, shared))
        return found

    def components(self) -> list[int]:
        """For each set the first set of its component."""
        root = [-1] * len(self.paths)
        for first in range(len(self.paths)):
            if root[first] < 0:
                root[first] = first
                self._take(first)
                reached = [first]
                while reached and self.nodes[0].waiting:
                    for j in self._partners(reached.pop()):
                        root[j] = first
                        self._take(j)
                        reached.append(j)
        return root
