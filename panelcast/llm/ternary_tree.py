"""Bentley-Sedgewick ternary search tree over the turn id sequences of a single task."""

from collections.abc import Iterator, Sequence

ROOT = 0
# No link points to the root, so its index doubles as the null sentinel.
_NULL_NODE = ROOT


class TernaryTree:
    """Stores one node per distinct prefix. A node's children form a binary search tree under its ``equal`` link."""

    def __init__(self):
        self.symbols = [-1]
        self.lower = [_NULL_NODE]
        self.equal = [_NULL_NODE]
        self.higher = [_NULL_NODE]

    def __len__(self) -> int:
        return len(self.symbols)

    def insert(self, sequence: Sequence[int]) -> int:
        """Insert a sequence if it is not already present, and return its terminal node."""
        node = ROOT
        for symbol in sequence:
            links, prev_node = self.equal, node
            while (node := links[prev_node]) != _NULL_NODE and symbol != self.symbols[
                node
            ]:
                links = self.lower if symbol < self.symbols[node] else self.higher
                prev_node = node
            if node == _NULL_NODE:
                node = links[prev_node] = len(self.symbols)
                self.symbols.append(symbol)
                self.lower.append(_NULL_NODE)
                self.equal.append(_NULL_NODE)
                self.higher.append(_NULL_NODE)
        return node

    def insert_sorted(self, sequences: Sequence[Sequence[int]]) -> list[int]:
        """Insert ascending sequences, medians first to keep the tree balanced, and return their terminal nodes."""
        terminal_nodes = [ROOT] * len(sequences)
        stack = [(0, len(sequences))]
        while stack:
            start, stop = stack.pop()
            if start < stop:
                median = (start + stop) // 2
                terminal_nodes[median] = self.insert(sequences[median])
                stack += [(start, median), (median + 1, stop)]
        return terminal_nodes

    def edges(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for non-root nodes, parents first. The parent is the prefix one symbol shorter."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            while node != _NULL_NODE:
                yield node, parent
                stack += [
                    (links[node], parent)
                    for links in (self.lower, self.higher)
                    if links[node] != _NULL_NODE
                ]
                node, parent = self.equal[node], node
