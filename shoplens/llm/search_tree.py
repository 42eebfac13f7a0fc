"""A balanced binary search tree for best-fit bin packing."""

from __future__ import annotations

import random
from dataclasses import dataclass
from typing import Generic, TypeVar

Key = TypeVar("Key")


@dataclass(slots=True)
class _Node(Generic[Key]):
    key: Key
    priority: float
    left: _Node[Key] | None = None
    right: _Node[Key] | None = None


class SearchTree(Generic[Key]):
    """A treap of ordered keys (Seidel and Aragon, 1996). Random priorities give it logarithmic expected depth."""

    def __init__(self) -> None:
        self._root: _Node[Key] | None = None
        self._priorities = random.Random(0)

    def add(self, key: Key) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._priorities.random())), right)

    def pop_at_least(self, key: Key) -> Key | None:
        """Remove and return the smallest key greater than or equal to ``key``, or ``None`` if there is none."""
        left, right = _split(self._root, key)
        min_key, right = _pop_min(right) if right else (None, None)
        self._root = _merge(left, right)
        return min_key


def _split(
    node: _Node[Key] | None, key: Key
) -> tuple[_Node[Key] | None, _Node[Key] | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node[Key] | None, right: _Node[Key] | None) -> _Node[Key] | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _pop_min(node: _Node[Key]) -> tuple[Key, _Node[Key] | None]:
    if node.left is None:
        return node.key, node.right
    min_key, node.left = _pop_min(node.left)
    return min_key, node
