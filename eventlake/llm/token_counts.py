"""Counting tokens without producing them: a BPE vocabulary compiled into a transducer.

The vocabulary's merges become a deterministic automaton over the bytes of words; its transitions
carry the number of tokens they add (or take back, when a longer token replaces shorter ones).
Texts are cut into chunks of equal length that advance together, one byte a step. A chunk that
holds the end of a word leads from every start state to the same end state, so a second pass only
has to carry end states into the first word of the following chunks.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.llm.merges import SPACE, byte_letters, merge, merge_rules

# Words as lower-casing vocabularies with word ends split them.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
END = ord(" ")
# Bytes of text that advance together, bytes per chunk, and compiled states kept per worker.
BLOCK, CHUNK, MAX_STATES = 1 << 19, 128, 250_000


class Transducer:
    """Token counts under the vocabulary of a tokenizer JSON with an end-of-word suffix.

    A state holds all that the rest of a word can depend on: for each position from which a token
    may still grow, its node in the vocabulary's trie, the token before it and the tokens up to
    it (relative to the newest position), and the last byte, whose symbol depends on whether the
    word ends there. States and transitions are compiled when a text first needs them.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, letters = parts["model"]["vocab"], byte_letters()
        suffix = parts["model"]["end_of_word_suffix"]
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.rules = merge_rules(parts["model"])
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.trie, self.token, self.symbols, self.fits = [{}], [None], {}, {}
        byte_of = {c: b for b, c in enumerate(letters)}
        for text, token in vocab.items():
            ends = text.endswith(suffix)
            body = [byte_of[c] for c in text.removesuffix(suffix)]
            self.symbols[token] = [self.inner[b] for b in body[:-1]] + [(self.final if ends else self.inner)[body[-1]]]
            node = 0
            for symbol in self.symbols[token]:
                if symbol not in self.trie[node]:
                    self.trie[node][symbol] = len(self.trie)
                    self.trie.append({})
                    self.token.append(None)
                node = self.trie[node][symbol]
            self.token[node] = token
        self.forget()

    def forget(self) -> None:
        """Start with no compiled state but the one between words, numbered 0."""
        self.states = [(((0, None, 0),), None)]
        self.known = {self.states[0]: 0}
        self.columns, self.byte_at = np.zeros(256, np.int16), [END]
        self.target, self.adds = np.full((1024, 32), -1, np.int32), np.zeros((1024, 32), np.int8)

    def follows(self, before: int | None, token: int) -> bool:
        """Whether merging both tokens' symbols gives just these two tokens again; a sequence is
        the text's encoding exactly if this holds for all its neighbours."""
        if (before, token) not in self.fits:
            pair = [t for t in (before, token) if t is not None]
            self.fits[before, token] = merge([s for t in pair for s in self.symbols[t]], self.rules) == pair
        return self.fits[before, token]

    def grow(self, open_tokens: tuple, symbol: int) -> tuple[tuple, int]:
        """Positions still open after one more symbol, and the tokens that it adds."""
        grown, last, added = [], None, 0
        for node, before, count in open_tokens:
            child = self.trie[node].get(symbol)
            if child is None:
                continue
            token = self.token[child]
            if last is None and token is not None and self.follows(before, token):
                last, added = token, count + 1
            if self.trie[child]:
                grown.append((child, before, count))
        return (*((node, before, count - added) for node, before, count in grown), (0, last, 0)), added

    def compile(self, state: int, column: int) -> None:
        """Add the transition from a state by a byte."""
        (open_tokens, pending), byte, added = self.states[state], self.byte_at[column], 0
        if pending is not None:
            symbols = self.final if byte == END else self.inner
            open_tokens, added = self.grow(open_tokens, symbols[pending])
        reached = self.states[0] if byte == END else (open_tokens, byte)
        if reached not in self.known:
            self.known[reached] = len(self.states)
            self.states.append(reached)
            if len(self.states) > len(self.target):
                self.target = np.pad(self.target, ((0, len(self.target)), (0, 0)), constant_values=-1)
                self.adds = np.pad(self.adds, ((0, len(self.adds)), (0, 0)))
        self.target[state, column], self.adds[state, column] = self.known[reached], added

    def step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and added tokens of many chunks by one byte each."""
        reached = self.target[state, column]
        if (new := np.flatnonzero(reached < 0)).size:
            for pair in set(zip(state[new].tolist(), column[new].tolist())):
                self.compile(*pair)
            reached = self.target[state, column]
        return reached, self.adds[state, column]

    def added_tokens(self, data: np.ndarray) -> np.ndarray:
        """Tokens added at each byte of words that are separated and ended by single spaces."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
            if byte != END and not self.columns[byte]:
                self.columns[byte] = len(self.byte_at)
                self.byte_at.append(byte)
        if len(self.byte_at) > self.target.shape[1]:
            wider = ((0, 0), (0, -(-len(self.byte_at) // 32) * 32 - self.target.shape[1]))
            self.target, self.adds = np.pad(self.target, wider, constant_values=-1), np.pad(self.adds, wider)
        padded = np.pad(self.columns[data], (0, -len(data) % CHUNK))  # column 0: a space
        chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
        added = np.zeros(chunks.shape, np.int8)
        ends = np.zeros(chunks.shape[1], np.int32)
        for i in range(CHUNK):
            ends, added[i] = self.step(ends, chunks[i])
        carried = np.flatnonzero(ends[:-1]) + 1
        while carried.size:  # chunks that begin within a word: redo its rest from the true state
            at, state = carried, ends[carried - 1]
            for i in range(CHUNK):
                state, added[i, at] = self.step(state, chunks[i, at])
                within = chunks[i, at] != 0
                at, state = at[within], state[within]
                if not at.size:
                    break
            changed = at[ends[at] != state]  # no word ended in these chunks
            ends[at] = state
            carried = changed[changed + 1 < len(ends)] + 1
        return added.T.reshape(-1)[:len(data)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        special = [len(self.added.findall(t)) for t in texts]
        words = []
        for text in texts:
            plain = unicodedata.normalize("NFC", self.added.sub(" ", text)).replace("Σ", "σ").lower()
            words.append((" ".join([*WORDS.findall(plain), ""])).encode("utf-8", "surrogatepass"))
        added = self.added_tokens(np.frombuffer(b"".join(words), np.uint8))
        total = np.concatenate([[0], np.cumsum(added, dtype=np.int64)])
        ends = np.cumsum([0, *map(len, words)])
        if len(self.states) > MAX_STATES:
            self.forget()
        return (np.diff(total[ends]) + special).tolist()


@lru_cache(maxsize=2)
def transducer(definition: str) -> Transducer:
    """One automaton per Python worker, kept for all tasks it runs."""
    return Transducer(definition)


def blocks(texts: list[str], size: int):
    """Runs of texts of about `size` characters; a longer text is a run of its own."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text) > size:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def count_tokens(text: Column | str, definition: str) -> Column:
    """Number of tokens (bigint) of a text column under a tokenizer JSON whose BPE marks word
    ends; null and empty texts have 0. Begin and end tokens are not added; strings of special
    tokens inside a text count as one token each, as the vocabulary's own library has it."""
    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        own = transducer(definition)
        return pa.array([n for run in blocks([t or "" for t in texts.to_pylist()], BLOCK) for n in own.count(run)], pa.int64())

    return tokens(text)
