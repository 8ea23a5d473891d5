"""Byte-pair encoding of distinct words, many at a time.

Each word keeps a segment tree over its adjacent symbol pairs. A leaf holds
``merge rank * leaves + position`` (or a value beyond all ranks), an inner node
the smaller of its children, so the root names the leftmost pair of the lowest
rank. A merge changes three leaves, which costs a logarithmic number of nodes.
The trees of words of similar length are rows of one numpy array and advance
together, one merge each per step, until no root names a pair; a very long word
has a tree of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

NOTHING = np.iinfo(np.int64).max
# Cells of the trees that are built at once.
TREE_CELLS = 1 << 20
# Longer words are merged one by one, in plain lists.
LONG_WORD = 1024
# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Texts of these characters only are split here; the others go through the
# tokenizer file's own normalizer and splitter. Letters with marks of their
# own, controls and anything that Unicode normalization may change are left out.
PLAIN = re.compile(r"[\t-\r\x20-\x7E\xA0-\xAC\xAE-įı-ſ‐-―‘-„•…€]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes as the ``tokenizers`` library does with a word-end BPE file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or not end or spec["pre_tokenizer"]["type"] != "Sequence":
            raise ValueError("only BPE files with word ends and a split pattern are handled")
        symbols = byte_symbols()
        self.first_ids = np.array([vocabulary[s] for s in symbols])
        self.last_ids = np.array([vocabulary[s + end] for s in symbols])
        self.width = max(vocabulary.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs])
        self.pair_ranks = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: s for s, i in vocabulary.items()} | {i: s for s, i in self.special.items()}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.as_bytes = {s: b for b, s in enumerate(symbols)}
        self.known: dict[str | bytes | int, bytes] = {}
        self.ranks: dict[int, int] = {}

    def words(self, text: str) -> list[str | bytes | int]:
        """What a text is encoded from, in order.

        A string is a lower-case run without white space, still to be split;
        bytes are one pre-token in UTF-8; a number is the id of a special token.
        """
        if not any(s in text for s in self.special):
            return self._split(text)
        out: list[str | bytes | int] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            out.extend([self.special[part]] if i % 2 else self._split(part))
        return out

    def _split(self, text: str) -> list[str | bytes]:
        if PLAIN.fullmatch(text):
            return text.lower().split()
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        pieces = (bytes(map(self.as_bytes.__getitem__, p)) for p, _ in pieces)
        # A plain pre-token splits into itself, so it can share what is known of it.
        return [s if PLAIN.fullmatch(s := p.decode()) else p for p in pieces]

    def pre_tokens(self, word: str | bytes | int) -> list[bytes]:
        """The pre-tokens of one of the ``words``; a special token has none."""
        if isinstance(word, str):
            return list(map(str.encode, self.split.findall(word)))
        return [word] if isinstance(word, bytes) else []

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed little-endian ids of each pre-token. Words of similar length are merged together."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        leaves = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for size in np.unique(leaves).tolist():
            rows = np.flatnonzero(leaves == size)
            if size > LONG_WORD:
                for i in rows.tolist():
                    out[i] = self._merge_long(words[i], size)
                continue
            step = TREE_CELLS // size
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                symbols = self._merge([words[i] for i in part.tolist()], lengths[part], size)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                end = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for i, start, stop in zip(part.tolist(), [0, *end], end, strict=False):
                    out[i] = ids[start:stop]
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """What the leaf at position ``at`` holds for the pair (left, right); right is -1 past the end."""
        key = left * self.width + right
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == key) & (right >= 0) & (left >= 0)
        return np.where(known, self.pair_ranks[found] * leaves + at, NOTHING)

    def _merge(self, words: list[bytes], lengths: np.ndarray, leaves: int) -> np.ndarray:
        """The symbols of each word after all merges, -1 where a position holds none."""
        n = len(words)
        # One spare column: the place "after the end" and "before the start".
        symbol = np.full((n, leaves + 1), -1, np.int64)
        present = np.arange(leaves + 1) < lengths[:, None]
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbol[present] = self.first_ids[raw]
        filled = np.flatnonzero(lengths)
        symbol[filled, lengths[filled] - 1] = self.last_ids[raw[np.cumsum(lengths[filled]) - 1]]
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        before[:, 0] = leaves
        tree = np.full((n, 2 * leaves), NOTHING)
        tree[:, leaves:] = self._ranks(symbol[:, :-1], symbol[:, 1:], np.arange(leaves), leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NOTHING)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, at]
            beyond, ahead = after[rows, gone], before[rows, at]
            symbol[rows, at], symbol[rows, gone] = self.merged[rank], -1
            after[rows, at] = beyond
            inside = beyond < leaves
            before[rows[inside], beyond[inside]] = at[inside]
            tree[rows, leaves + at] = self._ranks(symbol[rows, at], symbol[rows, beyond], at, leaves)
            tree[rows, leaves + gone] = NOTHING
            led = ahead < leaves
            tree[rows[led], leaves + ahead[led]] = self._ranks(symbol[rows[led], ahead[led]], symbol[rows[led], at[led]], ahead[led], leaves)
            # The path of a word's first symbol stands in where nothing is ahead.
            nodes = (leaves + at, leaves + gone, leaves + np.where(led, ahead, at))
            while nodes[0][0] > 1:
                nodes = tuple(node // 2 for node in nodes)
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != NOTHING]
        return symbol[:, :-1]

    def _merge_long(self, word: bytes, leaves: int) -> bytes:
        """As ``_merge``, for a single word."""
        first = np.frombuffer(word, np.uint8)
        ids = np.append(self.first_ids[first[:-1]], self.last_ids[first[-1]])
        self.ranks = self.ranks or dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))
        ranks, merged, width, past = self.ranks, self.merged, self.width, len(word)
        tree = np.full(2 * leaves, NOTHING)
        tree[leaves : leaves + past - 1] = self._ranks(ids[:-1], ids[1:], np.arange(past - 1), leaves)
        level = leaves
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        tree, symbol = tree.tolist(), ids.tolist()
        after, before = list(range(1, past + 1)), list(range(-1, past - 1))

        def put(at: int, value: int) -> None:
            node = leaves + at
            tree[node] = value
            while node > 1:
                node //= 2
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def pair(at: int) -> int:
            end = after[at]
            rank = ranks.get(symbol[at] * width + symbol[end]) if end < past else None
            return NOTHING if rank is None else rank * leaves + at

        while tree[1] != NOTHING:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            symbol[at], symbol[gone] = int(merged[rank]), -1
            after[at] = after[gone]
            if after[at] < past:
                before[after[at]] = at
            put(gone, NOTHING)
            put(at, pair(at))
            if before[at] >= 0:
                put(before[at], pair(before[at]))
        return np.array([s for s in symbol if s >= 0], "<u4").tobytes()

    def remember(self, words: Iterable[str | bytes | int]) -> dict[str | bytes | int, bytes]:
        """Packed little-endian ids of each word; every word not yet known is encoded once."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list(set(words).difference(self.known))
        parts = [self.pre_tokens(w) for w in new]
        distinct = list({p for one in parts for p in one})
        ids = dict(zip(distinct, self.encode_words(distinct), strict=True))
        for word, one in zip(new, parts, strict=True):
            self.known[word] = word.to_bytes(4, "little") if isinstance(word, int) else b"".join(map(ids.__getitem__, one))
        return self.known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        words = [self.words(t) for t in texts]
        known = self.remember(chain.from_iterable(words))
        return [b"".join(map(known.__getitem__, one)) for one in words]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: the tokens as the vocabulary writes them, with single spaces between."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a file's content, built once in each Python process."""
    return WordTokenizer(definition)
