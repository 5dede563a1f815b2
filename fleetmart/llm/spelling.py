"""Lexicon terms within a few edits of a word, by a Levenshtein automaton walked along the lexicon's trie."""

from __future__ import annotations


#: Marks in the trie where a term ends.
WHOLE, STEM = "", "*"


class Lexicon(dict):
    """Word -> (term, edits) of the nearest term, or None; worked out once per word.

    ``ordinary`` words are never taken for misspelled terms. Terms under five
    letters allow no edit, under nine letters one, longer ones two. A term
    written with a final ``*`` is a stem: it stands for all words that begin so,
    and allows one edit from nine letters on. A term allowing k edits is cut into
    k + 1 pieces, one of which any such misspelling leaves whole; words without
    a piece are not walked.
    """

    KEPT = 600_000

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset()):
        super().__init__()
        self.ordinary = ordinary
        self.trie: dict = {}
        heads, tails, middles = set(), set(), set()
        for term in sorted(set(terms)):
            node, stem = self.trie, term.removesuffix("*")
            for letter in stem:
                node = node.setdefault(letter, {})
            node[STEM if stem != term else WHOLE] = term
            parts = self.edits(term) + 1
            pieces = [stem[len(stem) * k // parts:len(stem) * (k + 1) // parts] for k in range(parts)]
            heads.add(pieces[0])
            (middles if stem != term else tails).update(pieces[-1:] if parts > 1 else ())
            middles.update(pieces[1:-1])
        self.heads, self.tails, self.middles = tuple(heads), tuple(tails), sorted(middles)

    @staticmethod
    def edits(term: str) -> int:
        if term.endswith("*"):
            return int(len(term) > 9)
        return 0 if len(term) < 5 else 1 if len(term) < 9 else 2

    def nearest(self, word: str) -> tuple[str, int] | None:
        """Walk the trie and the word's automaton together; a state is the edits spent at each place of the word."""
        best = None
        start = {0: 0, 1: 1, 2: 2}
        todo = [(self.trie, {k: v for k, v in start.items() if k <= len(word)})]
        while todo:
            node, state = todo.pop()
            for letter, below in node.items():
                if letter in (WHOLE, STEM):
                    spent = state.get(len(word)) if letter == WHOLE else min(state.values())
                    if spent is not None and spent <= self.edits(below) and (best is None or (spent, below) < best[::-1]):
                        best = (below, spent)
                    continue
                after: dict[int, int] = {}
                for place, spent in state.items():
                    if place < len(word) and word[place] == letter:
                        after[place + 1] = min(after.get(place + 1, 9), spent)
                    elif spent < 2:
                        after[place + 1] = min(after.get(place + 1, 9), spent + 1)
                    if spent < 2:
                        after[place] = min(after.get(place, 9), spent + 1)
                for place in sorted(after):
                    if after[place] < 2 and place < len(word):
                        after[place + 1] = min(after.get(place + 1, 9), after[place] + 1)
                after = {place: spent for place, spent in after.items() if place <= len(word)}
                if after:
                    todo.append((below, after))
        return best

    def __missing__(self, word: str) -> tuple[str, int] | None:
        near = word.startswith(self.heads) or word.endswith(self.tails) or any(m in word for m in self.middles)
        found = self.nearest(word) if near else None
        if found and found[1] and word in self.ordinary:
            found = None
        if len(self) >= self.KEPT:
            self.clear()
        self[word] = found
        return found
