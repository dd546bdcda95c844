"""Embedding a text column on the executors with a pluggable encoder.

An encoder turns a list of strings into an ``n x dim`` float32 matrix. It is shipped to the
Python workers with the task and loads any model lazily, once per worker process. Rows travel
in Arrow record batches (``mapInArrow``): the vector column is built from the matrix without
per-row Python objects.

Two encoders are provided:

* ``HashingEncoder``: signed feature hashing of word tokens (Weinberger et al., 2009). It needs
  no weights and is exactly reproducible, so tests and small deployments can check the index
  bit for bit. It measures word overlap, not meaning.
* ``OnnxSentenceEncoder``: a sentence-embedding model exported to ONNX (for example a small
  384-dimension sentence transformer), with mean pooling and unit length, run with onnxruntime.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import regex

from driftless.session import spread

# A token is a maximal run of Unicode letters (category L) and digits (category N).
TOKEN = regex.compile(r"[\p{L}\p{N}]+")


# Per-worker memo of token -> (bucket, sign); vocabularies are small next to the text volume.
_SLOTS: dict[tuple[str, int], tuple[int, int]] = {}
_MAX_SLOTS = 1 << 20


def _token_slot(token: str, dim: int) -> tuple[int, int]:
    hit = _SLOTS.get((token, dim))
    if hit is None:
        digest = hashlib.md5(token.encode("utf-8")).hexdigest()
        hit = (int(digest[:8], 16) % dim, 1 if digest[8] in "01234567" else -1)
        if len(_SLOTS) >= _MAX_SLOTS:
            _SLOTS.clear()
        _SLOTS[(token, dim)] = hit
    return hit


def hashed_counts(text: str | None, dim: int) -> np.ndarray:
    """Signed token counts per bucket (integers, before scaling)."""
    out = np.zeros(dim, dtype=np.float64)
    if not text:
        return out
    tokens = TOKEN.findall(text.lower())
    if not tokens:
        return out
    slots = [_token_slot(t, dim) for t in tokens]
    buckets = np.fromiter((b for b, _ in slots), dtype=np.int64, count=len(slots))
    signs = np.fromiter((s for _, s in slots), dtype=np.float64, count=len(slots))
    return np.bincount(buckets, weights=signs, minlength=dim)


class HashingEncoder:
    """Lower-case the text, hash every token with MD5: the first 8 hex digits modulo ``dim``
    pick the bucket, the ninth digit the sign (+1 for 0-7). Sum per bucket and scale to unit
    length; a text without tokens gives the zero vector."""

    def __init__(self, dim: int = 384):
        self.dim = int(dim)
        self.name = f"hashing-md5-{self.dim}"

    def encode(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            counts = hashed_counts(text, self.dim)
            norm = np.sqrt(np.dot(counts, counts))
            if norm > 0:
                out[i] = (counts / norm).astype(np.float32)
        return out


class OnnxSentenceEncoder:
    """A sentence-embedding model in ONNX form, with its ``tokenizer.json``, loaded once per
    worker. Output rows are mean-pooled over the attention mask and scaled to unit length."""

    _cache: dict[str, tuple] = {}

    def __init__(self, model_dir: str, dim: int = 384, batch_size: int = 256, max_tokens: int = 256):
        self.model_dir = model_dir.rstrip("/")
        self.dim = int(dim)
        self.batch_size = batch_size
        self.max_tokens = max_tokens
        self.name = f"onnx:{self.model_dir.rsplit('/', 1)[-1]}-{self.dim}"

    def _load(self):
        if self.model_dir not in self._cache:
            import onnxruntime as ort
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
            tok.enable_truncation(self.max_tokens)
            tok.enable_padding()
            sess = ort.InferenceSession(f"{self.model_dir}/model.onnx", providers=["CPUExecutionProvider"])
            self._cache[self.model_dir] = (tok, sess)
        return self._cache[self.model_dir]

    def encode(self, texts: Sequence[str | None]) -> np.ndarray:
        tok, sess = self._load()
        names = {i.name for i in sess.get_inputs()}
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for start in range(0, len(texts), self.batch_size):
            chunk = [t or "" for t in texts[start : start + self.batch_size]]
            enc = tok.encode_batch(chunk)
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feed = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feed["token_type_ids"] = np.zeros_like(ids)
            hidden = sess.run(None, feed)[0]
            summed = (hidden * mask[..., None]).sum(axis=1)
            pooled = summed / np.maximum(mask.sum(axis=1, keepdims=True), 1)
            norms = np.linalg.norm(pooled, axis=1, keepdims=True)
            out[start : start + len(chunk)] = (pooled / np.where(norms == 0, 1, norms)).astype(np.float32)
        return out


def _vector_array(matrix: np.ndarray, valid: np.ndarray) -> pa.Array:
    n, dim = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    values = pa.array(matrix.reshape(-1), type=pa.float32())
    arr = pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))
    return arr


def embed(df: DataFrame, encoder, text_col: str = "description", out_col: str = "vector", in_place: bool = False) -> DataFrame:
    """Append ``out_col`` (array<float>) holding the encoding of ``text_col``; NULL text gives a
    NULL vector. Select and filter before calling: the scan cannot see through this step. Rows are
    spread over the cores first, unless they are to stay ``in_place`` for the write that follows."""
    schema = T.StructType([f for f in df.schema.fields if f.name != out_col] + [
        T.StructField(out_col, T.ArrayType(T.FloatType()))
    ])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            texts = rb.column(rb.schema.get_field_index(text_col)).to_pylist()
            valid = np.array([t is not None for t in texts], dtype=bool)
            mat = encoder.encode(texts) if len(texts) else np.zeros((0, encoder.dim), np.float32)
            cols = [rb.column(rb.schema.get_field_index(n)) for n in names[:-1]]
            yield pa.RecordBatch.from_arrays(cols + [_vector_array(mat, valid)], names=names)

    return (df if in_place else spread(df)).mapInArrow(run, schema)


def embed_distinct_texts(df: DataFrame, encoder, text_col: str = "description") -> DataFrame:
    """One row per distinct non-NULL text with its vector: each text is encoded once."""
    texts = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    return embed(texts, encoder, text_col)
