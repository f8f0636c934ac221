"""Byte-pair encoding by automaton, and decoding.

The merges of a tokenizer file are compiled into a deterministic automaton over
tokens.  Its states are tokens: from state ``a`` there is an arc labelled ``b``
exactly if byte-pair encoding leaves the pair as it is.  Each merge (u, v) -> w adds
one gadget: the arc w, and the ban of v after u.  The ban binds every token that
ended in u, and every token that began with v, when the merge ran; that is what the
gadget tables keep: each token's halves and its place in the order of merges.  A
word has exactly one path through the automaton, and its labels are the encoding.

Words are encoded together: position by position, the state of each word is the
one token whose arc leads there from an earlier state.  Decoding emits the arc
labels' bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import PrefixHashes, arrow_type, blocks, mixed, spark_schema

#: Words whose encodings a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000

#: Bytes beyond which a word is encoded by itself.
LONG_WORD = 100

#: The pre-tokenizer's pattern, with white space as Unicode defines it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class HashTable:
    """64-bit keys to int32 values, read by whole arrays; open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.values = np.full(int(self.mask) + 1, -1, np.int32)
        left = np.arange(len(keys))
        at = (mixed(keys) & self.mask).astype(np.int64)
        while len(left):
            free = self.values[at[left]] < 0
            place, first = np.unique(at[left][free], return_index=True)
            chosen = left[free][first]
            self.keys[place], self.values[place] = keys[chosen], values[chosen]
            left = np.setdiff1d(left, chosen, assume_unique=True)
            at[left] = (at[left] + 1) & int(self.mask)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; -1 for those that are not there."""
        at = (mixed(keys) & self.mask).astype(np.int64)
        out = np.where(self.keys[at] == keys, self.values[at], -1)
        left = np.flatnonzero((self.values[at] >= 0) & (self.keys[at] != keys))
        while len(left):
            at[left] = (at[left] + 1) & int(self.mask)
            here = at[left]
            same = (self.keys[here] == keys[left]) & (self.values[here] >= 0)
            out[left[same]] = self.values[here[same]]
            left = left[~same & (self.values[here] >= 0)]
        return out


class Automaton:
    """The compiled merges of one tokenizer file."""

    def __init__(self, spec: dict):
        model, letters = spec["model"], byte_letters()
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        # Gadget tables: halves and place of each merge; bytes have none and are there from the start.
        self.left, self.right = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.place = np.full(size, -1, np.int32)
        pairs, made = [], []
        for k, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            token = vocab[a + b]
            if self.place[token] < 0 and len(a + b) > 1:
                self.left[token], self.right[token], self.place[token] = vocab[a], vocab[b], k
            pairs.append(vocab[a] << 32 | vocab[b])
            made.append(k)
        self.merges = HashTable(np.array(pairs, np.uint64), np.array(made, np.int32))
        # A token is an arc only if encoding its own bytes gives the token back.
        merged = np.flatnonzero(self.place >= 0)
        whole = self._apart(self.left[merged], self.right[merged], self.place[merged])
        arcs = np.array([len(token) == 1 for token in self.bytes])
        arcs[merged] = whole
        for token in merged[np.argsort(self.place[merged])].tolist():
            arcs[token] &= arcs[self.left[token]] and arcs[self.right[token]]
        arcs[list(self.special.values())] = False
        tokens = np.flatnonzero(arcs)
        self.longest = max(len(self.bytes[i]) for i in tokens)
        self.arcs = HashTable(self._hashes([self.bytes[i] for i in tokens]), tokens.astype(np.int32))

    @staticmethod
    def _hashes(found: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(w) for w in found])
        return PrefixHashes(np.frombuffer(b"".join(found), np.uint8)).hashes(np.concatenate([[0], ends[:-1]]), ends)

    def _apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins a and b where they meet, among those ``before`` a place.

        Goes back in time through the two tokens: their last parts, and the merges that made them.  A
        merge of the two parts that meet bans the arc if it runs while both exist: after
        both are made, and before the next merge takes one of them away.  Of two equal
        merges side by side the left one runs first.
        """
        a, b = a.astype(np.int32), b.astype(np.int32)
        limit = np.full(len(a), np.iinfo(np.int32).max, np.int64) if before is None else before.astype(np.int64)
        good = np.ones(len(a), bool)
        left = np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            found = self.merges.get(x.astype(np.uint64) << np.uint64(32) | y.astype(np.uint64))
            born = np.maximum(self.place[x], self.place[y])
            banned = (found >= 0) & (found < limit[left]) & (found > born)
            good[left[banned]] = False
            left = left[~banned & (born >= 0)]
            x, y = a[left], b[left]
            back = self.place[x] >= self.place[y]
            limit[left] = np.minimum(limit[left], np.where(back, self.place[x], self.place[y].astype(np.int64) + 1))
            a[left] = np.where(back, self.right[x], x)
            b[left] = np.where(back, y, self.left[y])
        return good

    def encode(self, found: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        short = [w for w in found if len(w) <= LONG_WORD]
        paths = self._paths(short) if short else iter(())
        return [next(paths) if len(w) <= LONG_WORD else self._long_path(w) for w in found]

    def _paths(self, found: list[bytes]) -> Iterator[bytes]:
        """Paths of many words at once: all take their n-th byte together, and ``state`` has the token that ends there."""
        lengths = np.array([len(w) for w in found])
        flat = np.frombuffer(b"".join(found), np.uint8)
        ends = np.cumsum(lengths)
        first = ends - lengths
        prefix = PrefixHashes(flat)
        state = np.full(len(flat) + 1, -1, np.int32)
        order = np.argsort(-lengths, kind="stable")
        for n in range(1, int(lengths.max()) + 1):
            left = order = order[: np.searchsorted(-lengths[order], -n, "right")]
            for size in range(min(n, self.longest), 0, -1):
                stop = first[left] + n
                token = self.arcs.get(prefix.hashes(stop - size, stop))
                good = token >= 0
                if size < n:
                    at = np.flatnonzero(good)
                    good[at] = self._apart(state[stop[at] - size], token[at])
                state[stop[good]] = token[good]
                left = left[~good]
                if not len(left):
                    break
        for start, stop in zip(first.tolist(), ends.tolist(), strict=True):
            ids = []
            while stop > start:
                ids.append(int(state[stop]))
                stop -= len(self.bytes[ids[-1]])
            yield np.array(ids[::-1], "<u4").tobytes()

    def _long_path(self, word: bytes) -> bytes:
        """Path of one word: all arcs that its bytes allow are found first, then the pairs of arcs that may follow each other."""
        prefix = PrefixHashes(np.frombuffer(word, np.uint8))
        found = []
        for size in range(1, min(len(word), self.longest) + 1):
            begin = np.arange(len(word) - size + 1)
            token = self.arcs.get(prefix.hashes(begin, begin + size))
            begin = begin[token >= 0]
            found.append((begin, begin + size, token[token >= 0]))
        begin, end, token = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        begin, end, token = begin[order], end[order], token[order]
        low, high = np.searchsorted(end, begin, "left"), np.searchsorted(end, begin, "right")
        after = np.repeat(np.arange(len(end)), high - low)
        before = np.arange(len(after)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[after]
        apart = self._apart(token[before], token[after])
        allowed: dict[int, list[int]] = {}
        for i, j in zip(before[apart].tolist(), after[apart].tolist(), strict=True):
            allowed.setdefault(j, []).append(i)
        state = {}  # by position: the arc that ends there
        begins, ends = begin.tolist(), end.tolist()
        for j, start in enumerate(begins):
            if start == 0 or state.get(start) in allowed.get(j, ()):
                state[ends[j]] = j
        ids, stop = [], len(word)
        while stop:
            ids.append(int(token[state[stop]]))
            stop = begins[state[stop]]
        return np.array(ids[::-1], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def compiled(spec: str) -> Automaton:
    return Automaton(json.loads(spec))


class Encoder:
    """Texts to ids and back, with a memory of the words seen."""

    def __init__(self, automaton: Automaton):
        self.automaton, self.known = automaton, {}
        self.split = regex.compile(SPLIT)
        special = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self._words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list({w for own in cut for w in own}.difference(self.known))
        self.known.update(zip(new, self.automaton.encode([w.encode() for w in new]), strict=True))
        if self.special:
            self.known.update((token, np.array([i], "<u4").tobytes()) for token, i in self.automaton.special.items())
        return [b"".join(map(self.known.__getitem__, own)) for own in cut]

    def _words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self.split.findall(text)
        own: list[str] = []
        for i, part in enumerate(self.special.split(text)):
            own += [part] if i % 2 else self.split.findall(part)
        return own


def encode(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, ids (binary: little-endian unsigned 32-bit integers), n_tokens, decoded.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file.  Special
    tokens in a text get their own ids, none are added.  A null text is empty and
    has no tokens.  ``decoded`` is the text that the ids give back.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = pa.schema([("doc_id", arrow_type(own, "doc_id")), ("ids", pa.binary()), ("n_tokens", pa.int64()), ("decoded", pa.string())])
    spec = own.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(compiled(spec.value))
        for batch in blocks(batches, "text"):
            ids = encoder([t or "" for t in batch.column(1).to_pylist()])
            texts = [encoder.automaton.decode(np.frombuffer(i, "<u4")).decode("utf-8", "replace") for i in ids]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(texts, pa.string())], schema=schema)

    return own.mapInArrow(run, spark_schema(schema))


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of encoded documents."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
