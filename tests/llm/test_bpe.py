"""Byte-level BPE against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from starsmith.llm.bpe import BLOCK, Codec, decode_texts, encode_texts, share_lexicon
from starsmith.llm.transducer import Lexicon, compile_lexicon

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "b", "'s", "'S", "'", "'re", "'ve", "x", " ", "  ", "\n", "\t", "1", "٣", "Ⅳ", "!", "?", "é", "漢", "　", "́", "\x1c", "\x85", "the", " the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    return ["", " ", "the", "'s", "words " * 400_000, "x" * 5_000, *("".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(3_000))]


def test_lexicon_gives_each_word_its_place():
    entries = {w.encode(): [k, k + 1][:1 + k % 2] for k, w in enumerate(["", "a", "nation", "station", "stations", "ration", "é"])}
    lexicon = Lexicon(compile_lexicon(entries))
    asked = [*sorted(entries), b"n", b"nations", b"z", "è".encode()]
    place = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0, *map(len, asked)]))
    assert place.tolist() == [*range(len(entries)), -1, -1, -1, -1]
    assert [lexicon.ids[lexicon.first[k]:lexicon.first[k + 1]].tolist() for k in range(len(entries))] == [entries[w] for w in sorted(entries)]
    assert len(lexicon._final) < len({w[:k] for w in entries for k in range(len(w) + 1)})  # ends are shared
    assert Lexicon(compile_lexicon({})).find(np.frombuffer(b"ab", np.uint8), np.array([0, 1, 2])).tolist() == [-1, -1]


@pytest.mark.parametrize("known", [[], [b"the", b" the", b"\n", b" ", b"a", b"  "]])
def test_ids_and_texts_equal_the_library(library, texts, known):
    plain = Codec(FILE)
    codec = Codec(FILE, compile_lexicon({word: plain.merge(word) for word in known}))
    for text, ids, wanted in zip(texts, codec.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids
        assert codec.decode(ids) == text


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(4)
    for _ in range(500):
        ids = [rng.randrange(library.get_vocab_size()) for _ in range(6)]
        assert Codec.decode(_plain(), np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def _plain(held=[]) -> Codec:  # one codec for all calls
    if not held:
        held.append(Codec(FILE))
    return held[0]


def test_documents_round_trip(spark, library, texts):
    """NULL, repeated and missing ids, a text of several blocks, and columns whose names clash."""
    assert len(texts[4]) > 2 * BLOCK
    rows = [(k, t, "x") for k, t in enumerate(texts[:200])] + [(7, texts[7], "x"), (None, "no id", "x"), (500, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_texts(encode_texts(docs, FILE, words=50), FILE).collect()
    found = sorted(((r.doc_id, r.text, r.n_tokens, bytes(r.ids)) for r in got), key=str)
    wanted = [(i, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert found == sorted(((i, t, len(ids), np.array(ids, "<u4").tobytes()) for i, t, ids in wanted), key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert share_lexicon(empty.select("text"), FILE)
    assert decode_texts(encode_texts(empty, FILE), FILE).collect() == []
