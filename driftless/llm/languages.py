"""Label the languages within texts, learned from documents whose language is known.

The script of a word narrows the languages it can belong to. Character trigrams score it under each
of them, and a Viterbi search with a penalty for switching labels every word, so a text in several
languages falls into spans. The language with the most letters is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.sequences import Steps, in_parts, sums

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0  # in natural-log units, about the evidence of three words
UNKNOWN = "und"
# First code points of the blocks that tell scripts apart; a word's first letter decides.
SCRIPTS = {"latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "other": 0x1200, "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00, "rest": 0xD7B0}
# A script in which fewer than one in so many of a language's words are written is not one of its own.
RARE_SCRIPT = 1000
LINE = "lang string, bucket int, n double"


class Words(NamedTuple):
    distinct: pa.Array
    codes: np.ndarray  # each word's place in ``distinct``
    lengths: np.ndarray  # words of each text


def cut_words(texts: pa.Array) -> Words:
    """The lower-cased runs of letters, with their marks, of each text; null texts have none."""
    found = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+")
    flat = found.flatten().dictionary_encode()
    codes = flat.indices.to_numpy()
    kept = pc.match_substring_regex(flat.dictionary, r"\pL").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return Words(flat.dictionary, codes[kept], sums(kept, np.diff(found.offsets.to_numpy())).astype(np.int64))


def trigrams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram buckets of all words, blanks at their ends included; how many each word has; and
    the script of each word."""
    points = np.frombuffer((" " + " ".join(distinct.to_pylist()) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D)) & np.uint64(0xFFFFFFFF)
    buckets = ((mixed * np.uint64(0x27D4EB2F) >> np.uint64(16)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    lengths = pc.utf8_length(distinct).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    inside = np.ones(len(buckets), bool)
    inside[starts[1:] - 1] = False  # a trigram centred on the blank between two words
    script = np.searchsorted(list(SCRIPTS.values()), points[1:][np.minimum(starts, len(points) - 2)], side="right") - 1
    return buckets[inside], lengths, script


class LanguageModel(NamedTuple):
    languages: list[str]
    trigram_scores: np.ndarray  # (bucket, language)
    own_script: np.ndarray  # (script, language)

    def word_scores(self, distinct: pa.Array) -> np.ndarray:
        buckets, lengths, script = trigrams(distinct)
        scores = sums(self.trigram_scores[buckets], lengths)
        narrowed = self.own_script[script]
        # In a script that no language owns, all stay candidates.
        return np.where(narrowed | ~narrowed.any(axis=1, keepdims=True), scores, scores.min(initial=0.0) - 100)

    def label_words(self, words: Words) -> np.ndarray:
        """The language of every word: the best labelling of each text as a whole."""
        steps = Steps(words.lengths)
        total = self.word_scores(words.distinct)[words.codes[steps.order]]
        stays = np.ones(total.shape, bool)
        best = np.zeros(len(total), np.int64)
        for now, before in steps.pairs():
            earlier = total[before]
            best[before] = top = earlier.argmax(axis=1)
            switched = np.take_along_axis(earlier, top[:, None], 1) - SWITCH_PENALTY
            stays[now] = earlier >= switched
            total[now] += np.maximum(earlier, switched)
        labels = total.argmax(axis=1)
        for now, before in reversed(list(steps.pairs())):
            kept = labels[now]
            labels[before] = np.where(np.take_along_axis(stays[now], kept[:, None], 1)[:, 0], kept, best[before])
        return steps.restore(labels)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram and script statistics of all rows of ``text`` and ``lang``; rows where either is null
    teach nothing. The driver gets one number per language and bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                words = cut_words(part.column("text"))
                if not len(words.codes):
                    continue
                lang = part.column("lang").dictionary_encode()
                buckets, lengths, script = trigrams(words.distinct)
                of_word = np.repeat(lang.indices.to_numpy(), words.lengths)
                for i, name in enumerate(lang.dictionary.to_pylist()):
                    seen = np.bincount(words.codes[of_word == i], minlength=len(lengths))
                    n = np.concatenate((np.bincount(buckets, np.repeat(seen, lengths), BUCKETS), np.bincount(script, seen, len(SCRIPTS))))
                    at = np.flatnonzero(n)
                    yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.float64())], ["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, LINE).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    seen, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)), scripts * RARE_SCRIPT > scripts.sum(axis=0))


def label_texts(model: LanguageModel, texts: pa.Array) -> pa.RecordBatch:
    """``lang_pred``, ``score`` and ``spans`` of each text, as ``label_languages`` returns them."""
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    words = cut_words(texts)
    if not model.languages:
        words = Words(words.distinct, words.codes[:0], words.lengths * 0)
    labels = model.label_words(words) if len(words.codes) else words.codes
    letters = pc.utf8_length(words.distinct).to_numpy()[words.codes] if len(words.codes) else labels
    text = np.repeat(np.arange(len(texts)), words.lengths)
    by_language = np.bincount(text * len(names) + labels, letters, len(texts) * len(names)).reshape(-1, len(names))
    total = by_language.sum(axis=1)
    top = np.where(total > 0, by_language.argmax(axis=1), len(names) - 1)
    share = by_language[np.arange(len(texts)), top] / np.maximum(total, 1)
    changes = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    spans = pa.StructArray.from_arrays([names.take(pa.array(labels[changes])), pa.array(np.diff(changes, append=len(labels)), pa.int64())], ["lang", "words"])
    offsets = np.concatenate(([0], np.cumsum(np.bincount(text[changes], minlength=len(texts)))))
    return pa.record_batch([names.take(pa.array(top)), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["lang_pred", "score", "spans"])


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For every row ``doc_id``, ``lang_pred`` (the language with the most letters), ``score`` (its
    share of the letters) and ``spans`` (the languages in order, with their numbers of words).

    A text that is null or has no letters is ``und`` with score 0 and no spans, and so is every text
    if nothing was learned. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # at most BUCKETS numbers per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                found = label_texts(LanguageModel(*shared.value), part.column("text"))
                yield pa.record_batch([part.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: long>>")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents of which one learned language has at least ``least_share`` of the letters, with
    all their columns. The languages are learned from the documents' own labels."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(learn_languages(docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                found = label_texts(LanguageModel(*shared.value), part.column("text"))
                yield part.filter(pc.and_(pc.not_equal(found.column("lang_pred"), UNKNOWN), pc.greater_equal(found.column("score"), least_share)))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
