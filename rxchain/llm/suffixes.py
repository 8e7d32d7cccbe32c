"""Sorting strings that share long prefixes, by the deep-shallow method.

A multikey quicksort looks only at the first bytes. Strings that still agree there
are ordered by a blind trie, which stores where strings part and compares each new
string in full with a single one.
"""

from __future__ import annotations

SHALLOW = 32
STEP = 8
END = -1  # sorts before every byte


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else END


def blind_trie_order(strings: list[bytes], items: list[int]) -> list[tuple[int, int]]:
    """(item, length of the prefix it shares with the item before it), in order of the strings.

    A leaf of the trie is an item, an inner node a pair (depth, children by the byte at that depth).
    """
    root: tuple | int = items[0]
    twins: dict[int, list[int]] = {}
    for item in items[1:]:
        text, leaf = strings[item], root
        while isinstance(leaf, tuple):
            depth, children = leaf
            leaf = children.get(_byte(text, depth))
            if leaf is None:  # any string below shares as much with this one
                leaf = next(iter(children.values()))
        shared = common_prefix(text, strings[leaf])
        if shared == len(text) == len(strings[leaf]):
            twins.setdefault(leaf, []).append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][_byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][_byte(text, shared)] = item
            continue
        parting = shared, {_byte(strings[leaf], shared): node, _byte(text, shared): item}
        if above is None:
            root = parting
        else:
            above[1][_byte(text, above[0])] = parting

    out: list[tuple[int, int]] = []
    stack = [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, tuple):
            depth, children = node
            first, *others = [children[byte] for byte in sorted(children)]
            stack += [(child, depth) for child in reversed(others)] + [(first, shared)]
        else:
            out.append((node, shared))
            out += [(twin, len(strings[node])) for twin in twins.get(node, ())]
    return out


def deep_shallow_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Positions of ``strings`` in sorted order, and the prefix each shares with the one before (0 for the first)."""
    order: list[int] = []
    shared: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        items, depth = stack.pop()
        if not items:
            continue
        if len(items) > 1 and depth < SHALLOW:
            keys = [strings[i][depth : depth + STEP] for i in items]
            pivot = keys[len(keys) // 2]
            less = [i for i, key in zip(items, keys) if key < pivot]
            more = [i for i, key in zip(items, keys) if key > pivot]
            same = [i for i, key in zip(items, keys) if key == pivot] if less or more else items
            stack += [(more, depth), (same, depth + STEP), (less, depth)]
            continue
        run = blind_trie_order(strings, items) if len(items) > 1 else [(items[0], 0)]
        before = common_prefix(strings[order[-1]], strings[run[0][0]]) if order else 0
        order += [item for item, _ in run]
        shared += [before, *(length for _, length in run[1:])]
    return order, shared
