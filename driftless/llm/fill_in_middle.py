"""Rearrange texts for fill-in-the-middle training: a model sees what comes before and after a gap,
then what fills it.

Cuts are chosen among the ends of lines, or of characters, and texts are cut as UTF-8. A sparse index
converts between the two ways of counting: it lists only the characters of more than one byte, each with
the bytes it has in excess, so a text of plain ASCII needs no entry and a conversion is a search among
the exceptions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Marks(NamedTuple):
    """What stands before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def separable(marks: Marks) -> bool:
    """Whether marks are found again between any texts that contain none of them."""
    firsts = {mark[:1] for mark in marks}
    begun = sum(a.startswith(b) for a in marks for b in marks)  # each begins itself
    return begun == len(marks) and not any(firsts & set(mark[1:]) for mark in marks)


class Characters:
    """Converts between character and byte counts of a UTF-8 text."""

    def __init__(self, text: bytes):
        content = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(content >= 0xC0)  # first bytes of longer characters
        lead = content[starts]
        self.ends = starts + 2 + (lead >= 0xE0) + (lead >= 0xF0)  # in bytes
        self.excess = np.concatenate(([0], np.cumsum(self.ends - starts - 1)))
        self.end_places = self.ends - self.excess[1:]  # the same ends in characters

    def to_places(self, ends: np.ndarray) -> np.ndarray:
        """Characters before each byte offset; offsets lie between characters."""
        return ends - self.excess[np.searchsorted(self.ends, ends, side="right")]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each character."""
        return places + self.excess[np.searchsorted(self.end_places, places, side="right")]


def draw(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, seed: int = 0, percent: int = 100, suffix_first_percent: int = 50, unit: str = "line", marks: Marks = Marks()) -> DataFrame:
    """For every row ``doc_id``, its number ``n`` of units, the ``form`` and the ``output`` text, and
    the characters in its prefix and middle (``prefix_chars``, ``middle_chars``).

    A ``unit`` is a "line" with its end, or a "character". Two ends drawn from the id and ``seed``
    bound the middle; each part can be empty. About ``percent`` of the texts are rearranged, and
    ``suffix_first_percent`` of those have the form ``spm`` (suffix, prefix, middle), the others
    ``psm``. The rest stay as they are, with form ``plain`` and null character counts, as do empty
    texts and those that contain a mark. A null text counts as empty. Rows with equal or null ids are
    cut by the same numbers. Other columns are ignored."""
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be line or character, not {unit}")
    if not separable(marks):
        raise ValueError("no mark may begin another one, nor contain a character that a mark starts with after its own first")
    before, after, between = (mark.encode() for mark in marks)

    def arrange(doc_id: int | None, text: bytes) -> tuple:
        characters = Characters(text)
        if unit == "line":
            ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
            ends = np.concatenate(([0], ends, [len(text)] if text and text[-1:] != b"\n" else [])).astype(np.int64)
            n = len(ends) - 1
        else:
            n = int(characters.to_places(np.array([len(text)]))[0])
        h1, h2, h3, h4 = draw(doc_id, seed)
        if not text or h3 % 100 >= percent or any(mark in text for mark in (before, after, between)):
            return doc_id, n, "plain", None, None, text
        chosen = np.array(sorted((h1 % (n + 1), h2 % (n + 1))))
        cuts = ends[chosen] if unit == "line" else characters.to_bytes(chosen)
        places = characters.to_places(cuts) if unit == "line" else chosen
        start, end = cuts.tolist()
        suffix_first = h4 % 100 < suffix_first_percent
        head = [before + text[:start], after + text[end:]]
        output = b"".join([*(reversed(head) if suffix_first else head), between, text[start:end]])
        return doc_id, n, "spm" if suffix_first else "psm", int(places[0]), int(places[1] - places[0]), output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = [column.split()[0] for column in FORMS.split(", ")]
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for start in range(0, batch.num_rows, 500):  # outputs leave in parts, as texts can be long
                found = [arrange(i, t.as_py() or b"") for i, t in zip(batch.column("doc_id").slice(start, 500).to_pylist(), texts.slice(start, 500))]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
                yield pa.record_batch([*columns[:-1], columns[-1].cast(pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(run, FORMS)


def restore(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fill_in_middle`` rearranged."""

    def part(mark: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    prefix_first = F.concat(part(marks.prefix, marks.suffix), part(marks.middle, None), part(marks.suffix, marks.middle))
    suffix_first = F.concat(part(marks.prefix, marks.middle), part(marks.middle, None), part(marks.suffix, marks.prefix))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` rearranged at line ends, with checksums of the output and of the
    text rebuilt from it, to prove that nothing was lost."""
    found = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"), seed=7)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
