"""Packing of tokenised documents into training sequences.

Each partition packs its own documents while it reads them, with a fixed
number of open sequences.  A document fills whole sequences first; what is
left goes to the open sequence that it leaves least room in.  When it fits
nowhere, the fullest open sequence takes as much of it as it has room for and
is closed, and the rest is placed again.  A gap too small to be worth a cut
stays padding.  At the end of the partition the open sequences are merged into
full ones, so at most one sequence of a partition is short.

Nothing is shuffled, memory is bounded by the open sequences and a batch of
texts, and a lost task packs its partition again to the same result.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagloom.llm.words import Words, byte_hashes, slices, split_words

LENGTH = 2048
OPEN_SEQUENCES = 64
#: A sequence with fewer free places than this is closed as it is.
SMALL_GAP = 8
END_OF_DOCUMENT = 1
#: Distinct words whose tokens a task remembers.
REMEMBERED_WORDS = 800_000

_MARK = np.array([chr(c).isprintable() and not chr(c).isalnum() and c > 32 for c in range(128)] + [False] * 128)

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


class WordTokens:
    """Token ids of whole texts, from the remembered ids of their parts.

    The tokenizer drops white space and splits off punctuation before it looks
    for tokens, so a text's tokens are those of its parts in order.  Words with
    apostrophes, control characters, special tokens or characters beyond the western European
    letters may split in other places; they stay whole.
    """

    _LETTERS = re.compile("[a-zß-öø-ÿ]+")

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._known: dict[int, bytes] = {}
        self._encode, self._word = tokenizer.encode, tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {code: as_bytes(chr(code))[0][0] for code in range(ord("ß"), 256)}

    def _tokens(self, part: str) -> bytes:
        lower = part.lower()
        if self._LETTERS.fullmatch(lower):  # what the normaliser makes of it is known
            ids = [t.id for t in self._word(lower if part.isascii() else lower.translate(self._spelling))]
        else:
            ids = self._encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the parts of words start and end."""
        data, starts, ends = words.data, words.starts, words.ends
        if not len(starts):
            return starts, ends
        after_c3 = np.concatenate([[False], data[:-1] == 0xC3])
        letter = (data == 0xC3) | after_c3 & (data != 0x97) & (data != 0xB7)  # all but the signs for times and divided
        special = (data == ord("|")) & np.concatenate([[False], data[:-1] == ord("<")])
        whole = np.concatenate([[0], np.cumsum((data == ord("'")) | (data < 32) | (data == 127) | (data >= 0x80) & ~letter | special)])
        mark = _MARK[data]
        cuts = np.flatnonzero(mark[1:] != mark[:-1]) + 1
        of = np.searchsorted(starts, cuts, "right") - 1
        cuts = cuts[(of >= 0) & (cuts > starts[of]) & (cuts < ends[of]) & (whole[ends[of]] == whole[starts[of]])]
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    def texts(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's token ids as little-endian 32-bit numbers."""
        words = split_words(texts)
        starts, ends = self._parts(words)
        names, at, where = np.unique(byte_hashes(words.data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known, found = self._known, []
        for name, start, end in zip(names.tolist(), starts[at].tolist(), ends[at].tolist(), strict=True):
            tokens = known.get(name)
            if tokens is None:
                tokens = known[name] = self._tokens(words.data[start:end].tobytes().decode())
            found.append(tokens)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        vocabulary, first = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        size = sizes[where]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = vocabulary[np.repeat(first[where] - done[:-1], size) + np.arange(done[-1])]
        rows = done[np.searchsorted(starts, words.bounds)]
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            yield ids[a:b].tobytes()


class Packer:
    """Open sequences of one partition; `closed` collects (row, start, size, total, sequence, offset, ids)."""

    def __init__(self, length: int, open_sequences: int, small_gap: int, first_id: int) -> None:
        self.length, self.limit, self.small_gap, self.next_id = length, open_sequences, small_gap, first_id
        self.open: list[tuple[int, list]] = []  # (tokens, pieces)
        self.closed: list[tuple] = []

    def _close(self, pieces: list) -> None:
        at = 0
        for row, start, total, ids in pieces:
            size = len(ids) // 4
            self.closed.append((row, start, size, total, self.next_id, at, ids))
            at += size
        self.next_id += 1

    def add(self, row: tuple, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self._close([(row, start, total, ids[4 * start:4 * (start + self.length)])])
            start += self.length
        while start < total:
            rest = total - start
            fits = [k for k, (used, _) in enumerate(self.open) if used + rest <= self.length]
            if fits:
                best = max(fits, key=lambda k: self.open[k][0])
                used, pieces = self.open.pop(best)
                pieces.append((row, start, total, ids[4 * start:]))
                start = total
                if self.length - used - rest < self.small_gap:
                    self._close(pieces)
                else:
                    self.open.append((used + rest, pieces))
            elif len(self.open) < self.limit:
                self.open.append((rest, [(row, start, total, ids[4 * start:])]))
                start = total
            else:
                used, pieces = self.open.pop(max(range(len(self.open)), key=lambda k: self.open[k][0]))
                take = self.length - used
                pieces.append((row, start, total, ids[4 * start:4 * (start + take)]))
                self._close(pieces)
                start += take

    def merge(self) -> None:
        """Join the open sequences, cutting where one is full."""
        merged, used = [], 0
        for _, pieces in sorted(self.open, key=lambda x: -x[0]):
            for row, start, total, ids in pieces:
                while ids:
                    part = ids[:4 * (self.length - used)]
                    merged.append((row, start, total, part))
                    start, used, ids = start + len(part) // 4, used + len(part) // 4, ids[len(part):]
                    if used == self.length:
                        self._close(merged)
                        merged, used = [], 0
        if merged:
            self._close(merged)
        self.open = []


def pack_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id",
                   length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES, small_gap: int = SMALL_GAP) -> DataFrame:
    """The pieces of all documents, each with its sequence and its place there.

    A document is its text's token ids and END_OF_DOCUMENT; a null or empty
    text is that id alone.  Columns: id_col, start (the document's ids before
    the piece), length, doc_tokens, sequence_id, offset, and token_ids
    (little-endian 32-bit numbers).  Rows are packed one by one, whether their
    ids repeat, are null or not.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("id", docs.select(id_col).limit(0).toArrow().schema.field(0).type), *[(c, pa.int64()) for c in (
        "start", "length", "doc_tokens", "sequence_id", "offset")], ("token_ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(Tokenizer.from_str(vocabulary.value))
        packer = Packer(length, open_sequences, small_gap, TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

        def closed() -> pa.RecordBatch:
            columns = list(zip(*packer.closed, strict=True)) or [()] * len(schema)
            packer.closed = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for part in slices(batch, "text"):
                for name, tokens in zip(part.column("id").to_pylist(), words.texts(part.column("text")), strict=True):
                    packer.add(name, tokens + end)
                yield closed()
        packer.merge()
        yield closed()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark, sf_dir: str) -> DataFrame:
    """Each document's pieces, with a checksum in place of the token ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
