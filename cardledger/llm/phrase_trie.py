"""A HAT-trie that counts phrases in bounded memory: a shallow trie over words with hash tables as leaves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class Table(dict):
    """A leaf: what follows the words above it, with counts."""


class Branch(dict):
    """An inner node: a subtree for each next word."""


def _entries(node: Table | Branch, above: str) -> Iterator[tuple[str, int]]:
    if type(node) is Table:
        yield from ((f"{above} {rest}".strip(" "), n) for rest, n in node.items())
    else:
        for word, child in node.items():
            yield from _entries(child, f"{above} {word}")


def _size(node: Table | Branch) -> int:
    return len(node) if type(node) is Table else sum(map(_size, node.values()))


class PhraseTrie:
    """Counts of phrases (words joined by single spaces), kept apart by language.

    A table of more than ``burst`` entries becomes a branch with one table for
    each next word. Beyond ``room`` entries in all, ``add`` gives back whole
    subtrees, the largest first, as sorted runs and forgets them.
    """

    def __init__(self, burst: int = 20_000, room: int = 400_000):
        self.burst, self.room, self.held = burst, room, 0
        self.roots: dict[str, Table | Branch] = {}

    def add(self, language: str, phrases: Iterable[str], counts: Iterable[int]) -> Iterator[tuple[str, list[tuple[str, int]]]]:
        """Count phrases; yields the runs that no longer have room."""
        for phrase, n in zip(phrases, counts):
            parent, word, rest = self.roots, language, phrase
            node = parent.get(word)
            while type(node) is Branch:
                parent = node
                word, _, rest = rest.partition(" ")
                node = parent.get(word)
            if node is None:
                node = parent[word] = Table()
            known = node.get(rest)
            if known is None:
                node[rest] = n
                self.held += 1
                if len(node) > self.burst and " " in rest:
                    parent[word] = self._split(node)
            else:
                node[rest] = known + n
        if self.held > self.room:
            yield from self.spill(self.room // 2)

    @staticmethod
    def _split(table: Table) -> Branch:
        branch = Branch()
        for phrase, n in table.items():
            word, _, rest = phrase.partition(" ")
            branch.setdefault(word, Table())[rest] = n
        return branch

    def spill(self, keep: int = 0) -> Iterator[tuple[str, list[tuple[str, int]]]]:
        """Give back and forget subtrees, the largest first, until at most ``keep`` entries are left."""
        subtrees = [
            (_size(node), parent, word, language)
            for language, root in self.roots.items()
            for parent, word, node in (
                [(self.roots, language, root)] if type(root) is Table else [(root, word, child) for word, child in root.items()]
            )
        ]
        for size, parent, word, language in sorted(subtrees, key=lambda s: -s[0]):
            if self.held <= keep:
                break
            above = "" if parent is self.roots else word
            yield language, sorted(_entries(parent.pop(word), above))
            self.held -= size
