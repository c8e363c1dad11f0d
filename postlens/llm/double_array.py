"""A double-array trie (Aoe, 1989), where each transition costs one addition and one comparison."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NOT_FOUND = -1
_ROOT = 0
# Free slots kept after the last used one, so that transitions never index out of bounds.
_HEADROOM = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte transitions from ``node`` to ``child = base[node] + byte`` if ``check[child] == node``.

    ``value[node]`` is the value of the key that ends at the node, or ``NOT_FOUND``.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie, allocating slots for each node's children by first fit."""
        base = {}
        check = {}
        value = {}
        occupied = bytearray(_HEADROOM)
        # Slots rejected for one node are not retried for nodes with the same number of children.
        search_start = {}
        stack = [(_ROOT, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.index(0, max(search_start.get(len(children), 1), min_byte))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            occupied.extend(bytes(max(0, slot + _HEADROOM - len(occupied))))
            search_start[len(children)], base[node] = slot, slot - min_byte
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            return np.array(
                [sparse.get(slot, default) for slot in range(len(occupied))]
            )

        return cls(
            to_dense(base, 0), to_dense(check, NOT_FOUND), to_dense(value, NOT_FOUND)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, stop_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Run a vectorised prefix search in ``data`` from all ``starts``.

        Matches never cross a position set in ``stop_mask``. For each key length, yields the
        length, the start offsets of the matching keys and their values.
        """
        nodes, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            valid = np.flatnonzero(self.check[children] == nodes)
            starts = starts[valid]
            nodes = children[valid]
            length = length + 1
            matched = np.flatnonzero(self.value[nodes] != NOT_FOUND)
            yield length, starts[matched], self.value[nodes[matched]]
            active = np.flatnonzero(~stop_mask[starts + length])
            starts, nodes = starts[active], nodes[active]
