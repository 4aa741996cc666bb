"""Synthetic test data and reference implementations of the text operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import numpy as np

CLASHING_COLUMNS = (
    "row document node rank place key count line lines dropped part tie range prediction bucket with.dot"
).split()

EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "?! ...", "one", "😀 中文 é x y", "z" * 3000]


class TextGenerator:
    """Seeded generator of random words and sentences."""

    def __init__(
        self,
        seed: int = 0,
        syllables: str = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé",
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.random.choices(self._syllables, k=self.random.randint(2, 5)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def changed(self, text: str, positions: Iterable[int]) -> str:
        """Return ``text`` with the words at the given positions replaced by random words."""
        words = text.split(" ")
        for pos in positions:
            words[pos] = f"x{self.text(1)}"
        return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def edit_distance(left: Sequence, right: Sequence) -> int:
    columns = np.arange(len(right) + 1)
    row = columns
    right = np.array(list(right), object)
    for item in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def is_similar(left: Sequence, right: Sequence) -> bool:
    """Return whether the edit distance is at most 20% of the longer sequence's length."""
    max_len = max(len(left), len(right))
    return (
        5 * len(set(left) - set(right)) <= max_len
        and 5 * edit_distance(left, right) <= max_len
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
