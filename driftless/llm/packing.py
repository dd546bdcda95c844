"""Pack tokenised documents into training sequences of one length with next to no padding.

Documents are placed one after the other as they are read (online). Every task keeps a level array:
how many of its open windows are filled to each level. A document goes to the level that makes the
sum of the squared counts smallest, which keeps windows from gathering at levels that nothing fits.
Only what is still open when a task ends is cut anew, so no window is left partly filled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

WINDOW = 4096
END_OF_DOCUMENT = 2
# Short words whose ids a task remembers (some 100 MB); beyond it, it starts anew.
REMEMBERED, SHORT_WORD = 500_000, 40
ID_BYTES = 4

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: bytes  # little-endian 32-bit ids
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        at = size * ID_BYTES
        return Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens), Piece(self.doc_id, self.start + size, self.ids[at:], self.doc_tokens)

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES


class Packer:
    """Places pieces into windows; ``place`` and ``finish`` yield each sequence once it is complete."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, size: int) -> int:
        """The fill level, 0 for a new window, where ``size`` more ids give the least sum of squares."""
        levels = np.flatnonzero(self.counts[: self.window - size + 1])
        change = 2 * (self.counts[levels + size] - self.counts[levels] + 1)  # a full window's count stays 0
        change -= levels + size == self.window
        best = int(np.argmin(change)) if len(levels) else -1
        return int(levels[best]) if len(levels) and change[best] <= 2 * self.counts[size] + 1 else 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        if size := len(piece):
            level = self.level_for(size)
            pieces = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            pieces.append(piece)
            if level + size == self.window:
                yield pieces
            else:
                self.open[level + size].append(pieces)
                self.counts[level + size] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Cut the contents of the open windows into full ones, and the rest of them into sequences
        whose lengths are powers of two, which need no padding either."""
        rest = [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]
        left = sum(map(len, rest))
        rest.reverse()
        while left:
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= size
            sequence: list[Piece] = []
            while size:
                piece = rest.pop()
                if len(piece) > size:
                    piece, more = piece.cut(size)
                    rest.append(more)
                size -= len(piece)
                sequence.append(piece)
            yield sequence


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write the 256 bytes: printable ones as themselves, the others,
    in order, as the letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts, remembering those of each word. The tokenizer lower-cases and never joins
    what white space separates, nor letters and punctuation marks, so a text's ids are its words'
    ids. Runs of Latin letters or marks go straight to the tokenizer's model; everything else takes
    the library's whole way."""

    PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {"": b""}

    def _run_ids(self, run: str) -> bytes:
        """The ids of one run of letters or marks."""
        if (ids := self.known.get(run)) is None:
            letters = run if run.isascii() else run.lower().encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            if len(run) <= SHORT_WORD:
                self.known[run] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._run_ids(word)
        if plain := self.PLAIN_WORD.fullmatch(word):
            return self._run_ids(plain[1]) + self._run_ids(plain[2])
        return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        words = text.encode().lower().decode().replace("\n", " ").split(" ")  # bytes lower-case A-Z alone
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        known = self.known
        new = set(words).difference(known)
        for word in new:
            known[word] = self._word_ids(word)
        found = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > SHORT_WORD:
                known.pop(word)
        return found


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: ``start`` and ``length`` within the document's ids,
    ``ids_crc32`` of those ids, the document's length ``doc_tokens``, and the piece's place:
    ``sequence_id`` and ``offset``.

    A document's ids are those of ``text`` under ``tokenizer`` (a JSON definition), then the end
    mark, so a null or empty text has one. Every id lies in exactly one piece, and every sequence
    has ``window`` ids or a power of two. Repeated rows are packed as often as they occur; other
    columns are ignored. Each task packs its own rows, without a shuffle; run again after the loss
    of an executor, it replaces its whole share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = WordTokenizer(tokenizer), Packer(window)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal next_id
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    yield p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, next_id, offset
                    offset += len(p)
                next_id += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * len(schema), schema=schema)

        for batch in batches:
            found: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.ids(text.as_py() or "") + end
                found += rows(packer.place(Piece(doc_id, 0, ids, len(ids) // ID_BYTES)))
            yield table(found)
        yield table(list(rows(packer.finish())))

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The word tokenizer's definition, from the folder given or that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 4096 ids."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
