"""Applying ranked byte-pair merges to a sequence of token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

# White space as tokenizers see it, for use inside a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    bytes stand for themselves, the others take the letters from U+0100 on, in order."""
    letters = {b: chr(b) for b in PRINTABLE}
    rest = (b for b in range(256) if b not in letters)
    letters |= {b: chr(0x100 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


def merge_rules(model: dict) -> dict[tuple[int, int], tuple[int, int]]:
    """``{(left id, right id): (rank, merged id)}`` of a BPE model in tokenizer JSON."""
    vocab, rules = model["vocab"], {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        rules[vocab[left], vocab[right]] = rank, vocab[left + right]
    return rules


def merge(ids: list[int], rules: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the merge of lowest rank, leftmost first, until none applies.

    A heap of mergeable positions over a linked list keeps n symbols without a boundary at
    O(n log n).
    """
    ids, n = list(ids), len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rules[pair][0], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rules]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        found = rules.get((ids[i], ids[j])) if j < n else None
        if found is None or found[0] != rank:
            continue  # one side was merged into another token meanwhile
        ids[i], ids[j] = found[1], -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (ids[i], ids[k]) in rules:
                heappush(heap, (rules[ids[i], ids[k]][0], i))
        if before[i] >= 0 and (ids[before[i]], ids[i]) in rules:
            heappush(heap, (rules[ids[before[i]], ids[i]][0], before[i]))
    return [t for t in ids if t >= 0]


class Merges:
    """Merge rules as sorted arrays, to merge very many short words at once."""

    NONE = 1 << 30

    def __init__(self, rules: dict[tuple[int, int], tuple[int, int]]):
        rows = np.array([(a << 32 | b, *rule) for (a, b), rule in rules.items()] + [(1 << 62, self.NONE, -1)], np.int64)
        self.pairs, self.ranks, self.merged = rows[np.argsort(rows[:, 0])].T

    def places(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of the rule for each symbol and its successor; the last one, if there is none."""
        pairs = symbols[at] << 32 | symbols[at + 1]
        place = np.searchsorted(self.pairs, pairs)
        return np.where((self.pairs[place] == pairs) & (word[at] == word[at + 1]), place, len(self.pairs) - 1)

    def apply(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids that remain of the symbols of all words (numbered in order), and where each
        begins. Every step merges the leftmost pair of lowest rank in each word."""
        symbols, word, start = np.append(symbols, 0).astype(np.int64), np.append(word, -1), np.arange(len(symbols))
        rule = self.places(symbols, word, start)
        done = []
        while len(rule):
            firsts = np.flatnonzero(np.diff(word[:-1], prepend=-1))
            lowest = np.minimum.reduceat(self.ranks[rule] << 32 | np.arange(len(rule)), firsts)
            open_ = lowest >> 32 < self.NONE
            # Finished words leave, so that later steps only see those with merges to come.
            going = np.repeat(open_, np.diff(firsts, append=len(rule)))
            done.append((start[~going], symbols[:-1][~going]))
            at = lowest[open_] & 0xFFFFFFFF
            symbols[at] = self.merged[rule[at]]
            going[at + 1] = False
            at = np.cumsum(going)[at] - 1
            symbols, word = (np.append(c[:-1][going], c[-1]) for c in (symbols, word))
            start, rule = start[going], rule[going]
            for changed in (at, at[at > 0] - 1):
                rule[changed] = self.places(symbols, word, changed)
        start, symbols = (np.concatenate([*c, np.empty(0, np.int64)]) for c in (zip(*done) if done else ((), ())))
        order = np.argsort(start)
        return symbols[order], start[order]
