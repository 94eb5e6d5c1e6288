"""A compressed radix trie over byte strings."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    value: Any = None


class PatriciaTrie:
    """Maps byte strings to values, storing each common prefix once."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.label_bytes = 0

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for ``key``, inserting ``value`` if the key is absent."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.label_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                child = _split_edge(child, memoryview(key)[depth:])
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
        return node.value

    def drain(self) -> Iterator[tuple[bytes, Any]]:
        """Empty the trie, yielding its key-value pairs depth-first."""
        stack = [(b"", self._root)]
        self._root, self.label_bytes = _Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((key, child) for child in node.children.values())


def _split_edge(node: _Node, suffix: memoryview) -> _Node:
    """Split the edge into ``node`` where ``suffix`` diverges, and return the new parent node."""
    mismatches = (i for i, (a, b) in enumerate(zip(node.label, suffix)) if a != b)
    prefix_length = next(mismatches, len(suffix))
    prefix, node.label = node.label[:prefix_length], node.label[prefix_length:]
    return _Node(prefix, {node.label[0]: node})
