"""The whole corpus pipeline on a small corpus. All texts here are made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.test_corpus_filters import sentence


def test_clean_documents_come_through_all_stages(spark):
    rng = random.Random(23)
    good = lambda: "\n".join(sentence(rng, 12).capitalize() + "." for _ in range(6))
    bad = lambda: "\n".join(" | ".join(sentence(rng, 9).split()) + " $$$" for _ in range(6))
    item = sentence(rng, 30)
    clean = [(i, good(), "aa") for i in range(80)] + [(None, good(), None)]
    rejected = [(100 + i, bad(), "aa") for i in range(40)]
    rejected += [(200, "123 456", None), (201, None, None), (202, "", None), (300, clean[0][1], "aa")]
    rejected += [(doc_id, f"{good()}\n{item.capitalize()}.\n{good()}", "aa") for doc_id in (5, None)]  # leaks that share a clean document's id
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame(clean + rejected, "doc_id long, text string, lang string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in [*range(80), *range(100, 140)]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, clean))
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {doc_id for doc_id, _, _ in clean}
