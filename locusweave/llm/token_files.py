"""Token ids of documents in compressed files that allow reading single documents.

A file holds one independent zstandard frame for each document, with its ids as little-endian
unsigned 32-bit integers. Two skippable frames follow, so any zstandard tool can still unpack the
file: the documents' ids, and the seek table of the seekable zstandard format (sizes and XXH64
checksum of each frame, then a fixed footer), which readers find from the end.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusweave.llm.storage import file_system, stored

DOCUMENT_LIST_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEK_FOOTER_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
#: A null document id.
_NO_ID = -(1 << 63)


class _Letters(dict):
    """The tokenizer's own spelling of each Latin letter; every other character becomes a NUL."""

    def __missing__(self, character: int) -> str:
        return "\0"


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    Right for tokenizers that drop white space, never look across it and split words from
    punctuation. A new word is stripped of ASCII punctuation; if only Latin letters are left, they go
    straight to the tokenizer's model, and anything else takes its full route. The words seen so far
    are forgotten when they exceed ``cached_characters``.
    """

    #: Apostrophes begin contractions and angle brackets special tokens, so both stay with the word.
    PUNCTUATION = "".join(c for c in string.punctuation if c not in "'<>")

    def __init__(self, tokenizer_file: str, end_id: int, cached_characters: int = 4_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = struct.pack("<I", end_id)
        self.letters = _Letters()
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
            if len(pieces) == 1:
                self.letters[ord(letter)] = pieces[0][0]
        self.limit = cached_characters
        self.held, self.known, self.spelled = 0, {"": b""}, {}

    def _forget(self) -> None:
        self.held, self.known = 0, {"": b""}
        if len(self.spelled) > self.limit // 8:
            self.spelled = {}

    def _fully(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        core = word.strip(self.PUNCTUATION)
        spelled = core.translate(self.letters)
        if not core or "\0" in spelled:
            return self._fully(word)
        if (found := self.spelled.get(spelled)) is None:
            found = self.spelled[spelled] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if len(core) < len(word):
            at = word.index(core)
            for part, before in ((word[:at], True), (word[at + len(core) :], False)):
                if part:
                    if part not in self.known:
                        self.known[part] = self._fully(part)
                    found = self.known[part] + found if before else found + self.known[part]
        return found

    def encode(self, text: str | None) -> bytes:
        """The text's ids and the end id, 4 bytes each."""
        words = (text or "").replace("\n", " ").split(" ")
        if self.held > self.limit:
            self._forget()
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
            self.held += len(word)
        return b"".join(map(self.known.__getitem__, words)) + self.end


_encoders: dict[tuple, WordEncoder] = {}


def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    key = (tokenizer_file, end_id)
    if key not in _encoders:
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]


def write_file(location: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (id, unpacked bytes) pairs to one file; returns how many and their bytes."""
    files, path = file_system(location)
    files.create_dir(os.path.dirname(path), recursive=True)
    packer = zstandard.ZstdCompressor(level=3)
    ids, entries = [], []
    with files.open_output_stream(path, compression=None) as out:
        for doc_id, data in documents:
            frame = packer.compress(data)
            out.write(frame)
            ids.append(_NO_ID if doc_id is None else doc_id)
            entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        table = np.array(entries, _ENTRY)
        listed = np.array(ids, "<i8").tobytes()
        out.write(struct.pack("<II", DOCUMENT_LIST_MAGIC, len(listed)) + listed)
        seek = table.tobytes() + _FOOTER.pack(len(table), 0x80, SEEK_FOOTER_MAGIC)
        out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(seek)) + seek)
    return len(table), int(table["unpacked"].sum(dtype=np.int64))


def read_file(location: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(id, position of its first token in the file, token ids) of the documents in one file.

    With ``wanted``, only those documents are read and unpacked. A frame whose checksum differs
    raises ``ValueError``.
    """
    files, path = file_system(location)
    unpacker = zstandard.ZstdDecompressor()
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != SEEK_FOOTER_MAGIC:
            raise ValueError(f"{location} has no seek table")
        at = size - _FOOTER.size - count * _ENTRY.itemsize
        table = np.frombuffer(file.read_at(count * _ENTRY.itemsize, at), _ENTRY)
        ids = np.frombuffer(file.read_at(count * 8, at - 8 - count * 8), "<i8").tolist()
        begins = np.concatenate(([0], np.cumsum(table["packed"], dtype=np.int64))).tolist()
        tokens = np.concatenate(([0], np.cumsum(table["unpacked"], dtype=np.int64) // 4)).tolist()
        for i, doc_id in enumerate(ids):
            if wanted is None or doc_id in wanted:
                data = unpacker.decompress(file.read_at(begins[i + 1] - begins[i], begins[i]), int(table["unpacked"][i]) or 1)
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][i]:
                    raise ValueError(f"{location}: document {doc_id} is damaged")
                yield None if doc_id == _NO_ID else doc_id, tokens[i], np.frombuffer(data, "<u4")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and write the ids below ``folder`` in ascending order of the document ids.

    Returns (file, part, documents, tokens, start): the files in order, and how many tokens stand
    before each. Rows with a null id come first; rows that share an id stand together. A null or
    empty text has only the end id. A task that is run again writes a new file, and only files named
    in the result count.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        pairs = ((i.as_py(), encoder.encode(t.as_py())) for b in batches for i, t in zip(b.column(0), b.column(1)))
        first = next(pairs, None)
        if first is not None:
            part = TaskContext.get().partitionId()
            location = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens.zst"
            count, size = write_file(location, (x for group in ([first], pairs) for x in group))
            yield pa.record_batch([pa.array([x]) for x in (location, part, count, size // 4)], ["file", "part", "documents", "tokens"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    written = stored(ordered.mapInArrow(rows, "file string, part long, documents long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files.

    ``start`` counts the tokens of all documents before it, over all files.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(d, row["start"] + at, len(ids), zlib.crc32(ids)) for d, at, ids in read_file(row["file"])]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "part", "start").repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
