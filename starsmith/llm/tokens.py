"""Token ids of whole texts, each distinct chunk of text encoded once.

A byte-level BPE of the GPT-2 kind never joins text across a space that a
non-space follows, so such spaces cut a text into chunks whose tokens don't
depend on each other.  Texts repeat most of their chunks; a text's ids are put
together from the chunks' with numpy.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, islice, pairwise

import numpy as np

_CHUNK = re.compile(r" (?=\S)")
REMEMBERED = 300_000
JOINED = 2_000


def check_tokenizer(path: str) -> None:
    """Raise if the chunks of a text can't be encoded on their own with this tokenizer file."""
    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    before = read.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or read.get("normalizer") or any(
            " " in token["content"] or token.get("lstrip") or token.get("rstrip") for token in read.get("added_tokens", [])):
        raise ValueError(f"{path} is not a byte-level BPE whose tokens stop at spaces")


class _Numbers(dict):
    """Numbers new chunks in order."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


class ChunkEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        from tokenizers import Tokenizer

        check_tokenizer(path)
        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self._tokenizer.get_vocab()
        #: Bytes of each id's text.  A vocabulary entry has one letter for each byte, an added token its own text.
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.encode()) if token in special else len(token)
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._first = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks, many in one text: those that follow a space stay apart there."""
        heads = [k for k, chunk in enumerate(chunks) if chunk[0] == " "]
        joined = []
        for lo, hi in pairwise(sorted({0, *heads, *range(0, len(chunks), JOINED), len(chunks)})):
            text = " ".join(chunks[lo:hi])
            joined.append(text[1:] if text[0] == " " else " " + text)
        found = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        letters = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
        letters[heads] -= 2
        data = np.frombuffer("".join(joined).encode(), np.uint8)
        ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[np.cumsum(letters)]
        last = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
        self._first = np.concatenate([self._first, len(self._ids) + last])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        if len(self._numbers) > REMEMBERED:
            self._clear()
        known = len(self._numbers)
        numbers = []
        for text in texts:
            # A chunk that follows a space is kept without it; a text's first one is marked by a space.
            chunks = _CHUNK.split(text)
            chunks[0] = " " + chunks[0]
            numbers.append(np.fromiter(map(self._numbers.__getitem__, chunks), np.int64, len(chunks)))
        if len(self._numbers) > known:
            self._learn(list(islice(self._numbers, known, None)))
        out = []
        for chosen in numbers:
            size = self._first[chosen + 1] - self._first[chosen]
            out.append(self._ids[np.arange(size.sum()) + np.repeat(self._first[chosen] - np.cumsum(size) + size, size)])
        return out


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer file; a worker's next tasks find its chunks again."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
