"""Byte-level BPE encoding and decoding of text columns.

Two neighbouring bytes that no vocabulary token contains side by side always belong to
different tokens. Such pairs cut a text into short pieces whose encodings do not depend on each
other: each piece is encoded once, remembered, and the texts' ids are the pieces' ids in a row.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.llm.merges import SPACE, Merges, byte_letters, merge, merge_rules

# Words as byte-level vocabularies split them before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Pieces that a Python worker remembers before it starts afresh, bytes of text it cuts at a time,
# and the length up to which pieces are merged together with others.
MAX_PIECES, GROUP, SHORT = 200_000, 1 << 20, 100


def token_bytes(parts: dict) -> dict[int, bytes]:
    """The bytes of every token of a byte-level tokenizer JSON."""
    as_byte = {c: b for b, c in enumerate(byte_letters())}
    found = {i: bytes(as_byte[c] for c in token) for token, i in parts["model"]["vocab"].items()}
    return found | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}


class Encoder:
    """Encodes texts with a byte-level BPE vocabulary given as tokenizer JSON (not a path)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, bytes_of = parts["model"]["vocab"], token_bytes(parts)
        self.letters = np.array([vocab[c] for c in byte_letters()])
        self.rules = merge_rules(parts["model"])
        self.merges = Merges(self.rules)
        self.certain = certain_cuts(bytes_of[i] for i in vocab.values())
        # Special tokens are pieces of their own, marked by a byte that UTF-8 never uses.
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marked = {content: b"\xff" + content.encode() for content in added}
        self.fixed = {self.marked[content]: (i,) for content, i in added.items()}
        self.special = re.compile("(" + "|".join(
            map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces = dict(self.fixed)

    def encode(self, texts: Iterable[str]) -> Iterator[Iterable[int]]:
        """Token ids of each text."""
        held, size = [], 0
        for text in texts:
            held.append(self.cut(text))
            size += len(text)
            if size >= GROUP:
                yield from self.look_up(held)
                held, size = [], 0
        yield from self.look_up(held)

    def cut(self, text: str) -> list[bytes]:
        """The pieces of a text between certain cuts."""
        if self.special and self.special.search(text):
            return [p for part in self.special.split(text) if part
                    for p in ([self.marked[part]] if part in self.marked else self.cut_plain(part))]
        return self.cut_plain(text)

    def cut_plain(self, text: str) -> list[bytes]:
        codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        cuts = np.flatnonzero(self.certain[pairs]) + 1
        return np.insert(codes, cuts, 0xFF).tobytes().split(b"\xff")

    def look_up(self, texts: list[list[bytes]]) -> Iterator[Iterable[int]]:
        asked = set().union(*texts)
        new = asked.difference(self.pieces)
        if len(self.pieces) + len(new) > MAX_PIECES:
            self.pieces = dict(self.fixed)
            new = asked.difference(self.pieces)
        self.learn(list(new))
        return (chain.from_iterable(map(self.pieces.__getitem__, text)) for text in texts)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces and remember their ids."""
        def words(piece: bytes) -> list[bytes]:
            return [w.encode("utf-8", "surrogatepass") for w in WORDS.findall(piece.decode("utf-8", "surrogatepass"))]

        short = [p for p in pieces if len(p) <= SHORT]
        for piece in pieces:
            if len(piece) > SHORT:
                self.pieces[piece] = tuple(t for w in words(piece) for t in merge(self.letters[list(w)].tolist(), self.rules))
        lengths = [len(w) for p in short for w in words(p)]
        codes = np.frombuffer(b"".join(short), np.uint8)
        ids, start = self.merges.apply(self.letters[codes], np.repeat(np.arange(len(lengths)), lengths))
        ends = np.searchsorted(start, np.cumsum([len(p) for p in short])).tolist()
        ids = ids.tolist()
        for piece, first, end in zip(short, [0, *ends], ends):
            self.pieces[piece] = tuple(ids[first:end])


def certain_cuts(tokens) -> np.ndarray:
    """Which byte pairs (first * 256 + second) mark a cut that both sides can rely on.

    No token holds such a pair. Pairs are left out where the split into words looks across the
    cut: white space before another character, an apostrophe, and the inside of a character.
    """
    cut = np.ones((256, 256), bool)
    for token in tokens:
        for a, b in zip(token, token[1:]):
            cut[a, b] = False
    cut[:, 0x80:0xC0] = False
    cut[:, ord("'")] = False
    last_bytes = {c.encode()[-1] for c in map(chr, range(0x3001)) if regex.match(f"[{SPACE}]", c)}
    cut[sorted(last_bytes)] = False
    return cut.reshape(-1)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, with its remembered pieces, for all tasks it runs."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def decoder(definition: str) -> dict[int, bytes]:
    return token_bytes(json.loads(definition))


def encoded(texts: pa.Array, definition: str) -> pa.ListArray:
    own, flat, ends = encoder(definition), array("i"), [0]
    for ids in own.encode(t.as_py() or "" for t in texts):
        flat.extend(ids)
        ends.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))


def decoded(rows: pa.ListArray, definition: str) -> pa.Array:
    bytes_of = decoder(definition).get
    return pa.array((b"".join(map(bytes_of, r.values.to_numpy(zero_copy_only=False).tolist(), repeat(b""))).decode("utf-8", "replace") if r.is_valid else None
                     for r in rows), pa.string())


def encode(text: Column | str, definition: str) -> Column:
    """Token ids of a text column (array<int>); a null or empty text has none.

    The ids equal those of the vocabulary's own library without added begin or end tokens;
    strings of special tokens inside a text become those tokens.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoded(texts, definition)

    # Declared nondeterministic so that Spark encodes once where the ids are used twice.
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text of a column of token ids; null stays null, unknown ids give nothing, and bytes
    that are no valid UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return decoded(rows, definition)

    return texts(ids)


def round_trip(text: Column | str, definition: str) -> Column:
    """Both at once, as a struct: the `ids` of a text and the text `decoded` from them. One Python
    worker does both, so the ids are not sent back to a second one."""
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, definition)
        return pa.StructArray.from_arrays([ids, decoded(ids, definition)], ["ids", "decoded"])

    return both.asNondeterministic()(text)
