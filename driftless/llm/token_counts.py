"""Count the tokens of documents with a SentencePiece model, without building token ids per text.

The model's pieces never reach across the start of a word, so a text can be cut into *pre-tokens*,
each a word with the blanks before it, whose token counts add up. Every task counts a pre-token
once, keeps the number, and joins it to the frequencies of the pre-tokens in each document. Words
repeat so much that most of a text costs a lookup. Joining across tasks instead would shuffle a row
for every different word of every document, more bytes than the texts have.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Short pre-tokens whose counts a task remembers (some 100 MB); beyond it, it starts anew.
REMEMBERED, SHORT = 1_000_000, 40
# Texts whose new pre-tokens go to the library in one call.
TEXTS_AT_ONCE = 256
BLANK = "▁"  # how the model writes a blank


def pre_tokens(text: str) -> list[str]:
    """The text's words, each with the blanks before it less one (the model puts one before every
    text it gets)."""
    text = text.replace(BLANK, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [t[1:] for t in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ") if text else []


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row: the UTF-8 length of ``text``, its
    number of tokens under the SentencePiece ``model`` (a model file's content) without begin and
    end marks, and whether that exceeds ``limit``. A null text counts as empty: no tokens. Repeated
    rows are counted as often as they occur; other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        separable = not any(BLANK in library.id_to_piece(i).lstrip(BLANK) for i in range(len(library)))
        cut = pre_tokens if separable else lambda text: [text] if text else []
        known = {"": 1}
        for batch in batches:
            totals: list[int] = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist()
                frequencies = [Counter(cut(text or "")) for text in texts]
                if len(known) > REMEMBERED:
                    known = {"": 1}
                new = list({t for f in frequencies for t in f if t not in known})
                known.update(zip(new, map(len, library.encode(new, num_threads=1))))
                totals += [sum([n * known[t] for t, n in f.items()]) for f in frequencies]
                for t in new:
                    if len(t) > SHORT:
                        del known[t]
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            n_tokens = pa.array(totals, pa.int64())
            yield pa.record_batch([batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document of ``documents``; ``tokenizer_dir`` defaults to the folder
    that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), f.read())
