"""Byte-level BPE of whole texts and back, through a lexicon of the corpus's frequent words.

A byte-level BPE of the GPT-2 kind first cuts a text into words and then merges
each word on its own.  One pass counts the words of all texts; the most frequent
ones are merged once and compiled into a transducer (:mod:`.transducer`) that
every task maps into memory.  A second pass looks each word up there and merges
only those that it lacks, so the ids are the tokenizer's own for any text.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsmith.llm.tokens import check_tokenizer
from starsmith.llm.transducer import Lexicon, compile_lexicon
from starsmith.llm.words import text_slices
from starsmith.session import scratch_path

LEXICON_WORDS = 100_000
LONGEST = 64  # bytes of a word in the lexicon
BLOCK = 1 << 20
HELD_WORDS = 400_000
# A space between two other characters always starts a word, so a long text can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# What may follow an apostrophe as a word of its own.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
LETTER, NUMBER, SIGN, SPACE = 1, 2, 3, 4


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for their own byte, the rest follow from U+0100 on.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    other = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(other)}


class WordSplitter:
    """Cuts texts into a byte-level BPE's words, for many texts at once."""

    def __init__(self) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kind = np.zeros(0x110000, np.uint8)

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        """Letter, number, sign or white space; a new character is tried on the library's own rule."""
        kinds = self._kind[codes]
        for code in np.unique(codes[kinds == 0]):
            joins = [kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")) if len(self._pieces(other + chr(code))) == 1]
            self._kind[code] = joins[0] if joins else SPACE
        return self._kind[codes]

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All texts' words in order, and the index of each text's first word."""
        joined = "".join(texts)
        ends = np.cumsum([0, *map(len, texts)])
        data = joined.encode()
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = np.concatenate([self._kinds(codes), [0, 0, 0, 0]])
        first = np.zeros(len(codes) + 4, bool)  # does a word start here
        first[ends] = True
        edge = first.copy()
        first[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word is apart from the rest; a plain space joins the word.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:])
        first[last] = True
        first[last[codes[last] == 0x20] + 1] = False
        at = np.flatnonzero(codes == 0x27)
        for k in at[first[at] & ~edge[at + 1]]:
            for ending in _ENDINGS:
                after = k + 1 + len(ending)
                if joined.startswith(ending, k + 1) and not edge[k + 1:after].any():
                    first[k + 1:after] = False
                    first[after] = True
                    break
        starts = np.flatnonzero(first[:len(codes)])
        byte = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        offsets = np.append(byte[starts], len(data)).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words, np.searchsorted(starts, ends)


class Codec:
    """Encodes and decodes with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str, lexicon: np.ndarray | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        from tokenizers import Tokenizer

        check_tokenizer(path)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._special = {t.content: number for number, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._split_special = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")" if self._special else "(?!)()")
        self._words = WordSplitter()
        self._lexicon = Lexicon(compile_lexicon({}) if lexicon is None else lexicon)
        self._model = self._tokenizer.model
        self._letters = {b: letter for letter, b in byte_letters().items()}

    def merge(self, word: bytes) -> list[int]:
        """One word's ids by the tokenizer's own merges."""
        return [token.id for token in self._model.tokenize(word.decode("latin-1").translate(self._letters))]

    def parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Texts in parts that share no word, of about ``BLOCK`` characters at most, each with its text's index.

        A special token is a part of its own.
        """
        for k, text in enumerate(texts):
            for part in self._split_special.split(text):
                lo = 0
                while len(part) - lo > BLOCK and (cut := _CUT.search(part, lo + BLOCK)):
                    yield k, part[lo:cut.start()]
                    lo = cut.start()
                if lo < len(part):
                    yield k, part[lo:]

    def blocks(self, texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """The parts in lists that are worked on together."""
        of, held, size = [], [], 0
        for k, part in self.parts(texts):
            of.append(k)
            held.append(part)
            size += len(part)
            if size > BLOCK:
                yield of, held
                of, held, size = [], [], 0
        if held:
            yield of, held

    def split(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        return self._words.split(parts)

    def _encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        words, first = self.split(parts)
        coded = words.dictionary_encode()
        distinct, of = coded.dictionary, coded.indices.to_numpy()
        place = self._lexicon.find(np.frombuffer(distinct.buffers()[2] or b"", np.uint8),
                                   np.frombuffer(distinct.buffers()[1], np.int32)[:len(distinct) + 1].astype(np.int64))
        unseen = np.flatnonzero(place < 0)
        merged = [self.merge(word) for word in distinct.take(pa.array(unseen)).to_pylist()]
        # Ids of the lexicon's words lie in it, those of the others behind it.
        ids = np.concatenate([self._lexicon.ids, np.fromiter(chain.from_iterable(merged), np.int64)]).astype("<u4")
        start, size = self._lexicon.first[place], self._lexicon.first[place + 1 - (place < 0)] - self._lexicon.first[place]
        size[unseen] = [len(x) for x in merged]
        start[unseen] = len(self._lexicon.ids) + np.cumsum(size[unseen]) - size[unseen]
        start, size = start[of], size[of]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        return [np.array([self._special[part]], "<u4") if part in self._special else out[ends[a]:ends[b]]
                for part, a, b in zip(parts, first[:-1], first[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        for of, parts in self.blocks(texts):
            for k, ids in zip(of, self._encode_parts(parts), strict=True):
                out[k].append(ids.tobytes())
        return [b"".join(x) for x in out]

    @property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and where each id's start."""
        if not hasattr(self, "_spelled"):
            letters = byte_letters()
            spelled = [b""] * (max(self._tokenizer.get_vocab().values(), default=-1) + 1)
            for token, number in self._tokenizer.get_vocab().items():
                known = all(letter in letters for letter in token)
                spelled[number] = bytes(letters[letter] for letter in token) if known else token.encode()
            self._spelled = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])
        return self._spelled

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        data, first = self._spelling
        number = np.frombuffer(ids, "<u4")
        out = []
        for lo in range(0, len(number), BLOCK):
            part = number[lo:lo + BLOCK]
            size = first[part + 1] - first[part]
            out.append(data[np.arange(size.sum()) + np.repeat(first[part] - np.cumsum(size) + size, size)].tobytes())
        return b"".join(out).decode("utf-8", "replace")


_codecs: dict[tuple[str, str], Codec] = {}


def codec(path: str, lexicon: str = "") -> Codec:
    """This process's codec for a tokenizer file and a lexicon that was sent to all executors."""
    if (path, lexicon) not in _codecs:
        _codecs[path, lexicon] = Codec(path, np.memmap(SparkFiles.get(lexicon), np.int64, "r") if lexicon else None)
    return _codecs[path, lexicon]


def word_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(word, n) of every word in ``texts`` (text), as the tokenizer cuts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            total = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")])
            return pa.table({"word": total.column("word"), "n": total.column("n_sum")})

        for batch in batches:
            for rows in text_slices(batch, "text"):
                for _, parts in codec(tokenizer).blocks(rows.column("text").to_pylist()):
                    counts = codec(tokenizer).split(parts)[0].value_counts()
                    held.append(pa.table({"word": counts.field("values"), "n": counts.field("counts")}))
                if sum(map(len, held)) > HELD_WORDS:
                    held[:] = [merged()]
                    if len(held[0]) > HELD_WORDS // 2:
                        yield from held.pop().combine_chunks().to_batches()
        if held:
            yield from merged().combine_chunks().to_batches()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(texts: DataFrame, tokenizer: str, words: int = LEXICON_WORDS) -> str:
    """Compile the ``words`` most frequent words of ``texts`` and send the file to all executors; returns its name."""
    spark = texts.sparkSession
    often = word_counts(texts, tokenizer).where((F.octet_length("word") <= LONGEST) & (F.col("n") > 1))
    found = [bytes(row["word"]) for row in often.orderBy(F.desc("n"), "word").select("word").limit(words).collect()]
    data = compile_lexicon({word: codec(tokenizer).merge(word) for word in found})
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'bpe')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data.tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(docs: DataFrame, tokenizer: str, words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids, n_tokens) of every row of ``docs`` (doc_id, text).

    ``ids`` are those that the tokenizer file gives for the whole text, without
    added special tokens, as little-endian unsigned 32-bit integers.  The strings
    of special tokens in a text become their ids.  A NULL text is empty and has no
    ids; rows that repeat a doc_id, or have none, keep a row each.  ``words``
    bounds the lexicon, not the result: other words are merged when they occur.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lexicon = share_lexicon(texts.select("text"), tokenizer, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids = pa.array(codec(tokenizer, lexicon).encode(rows.column("text").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids, pc.divide(pc.binary_length(ids), 4).cast(pa.int64())], ["doc_id", "ids", "n_tokens"])

    return texts.mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (ids as :func:`encode_texts` gives them, and any other columns) with its texts as ``text``; NULL ids are empty."""
    plain = encoded.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "ids"):
                yield rows.append_column("text", pa.array(map(codec(tokenizer).decode, rows.column("ids").to_pylist()), pa.string()))

    return plain.mapInArrow(run, T.StructType([*plain.schema, T.StructField("text", T.StringType())]))
