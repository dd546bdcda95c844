"""The hashing encoder: definition, invariances, and the Spark path."""

from __future__ import annotations

import hashlib

import numpy as np

from driftless.operators.embed import HashingEncoder, embed


def _by_hand(text: str, dim: int) -> np.ndarray:
    import regex

    counts = np.zeros(dim)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        counts[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    n = np.linalg.norm(counts)
    return (counts / n if n else counts).astype(np.float32)


def test_matches_definition():
    enc = HashingEncoder(64)
    texts = ["Crème brûlée, 2019!", "crisp white wine green apple lemon zest mineral", "a a a b", "…", "", None]
    mat = enc.encode(texts)
    for t, row in zip(texts, mat):
        assert np.array_equal(row, _by_hand(t or "", 64))
    assert not mat[3].any() and not mat[4].any() and not mat[5].any()


def test_case_and_spacing_do_not_matter():
    enc = HashingEncoder(384)
    a, b = enc.encode(["  Lemon ZEST, mineral "]), enc.encode(["lemon zest mineral"])
    assert np.array_equal(a, b)
    assert abs(np.linalg.norm(a) - 1) < 1e-6


def test_spark_path_equals_encoder(spark):
    # Made-up texts for the test, with a NULL and a text without tokens.
    texts = [(1, "Bold red, dark cherry"), (2, None), (3, "!!!"), (4, "Bold red, dark cherry")]
    df = spark.createDataFrame(texts, "id bigint, description string").repartition(2)
    got = {r["id"]: r["vector"] for r in embed(df, HashingEncoder(32)).collect()}
    assert got[2] is None
    assert got[3] == [0.0] * 32
    assert got[1] == got[4]
    assert np.allclose(got[1], HashingEncoder(32).encode(["Bold red, dark cherry"])[0])
