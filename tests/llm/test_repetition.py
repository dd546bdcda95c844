"""Periodic runs, fill-in-the-middle texts and groups of similar documents against brute force.
All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftless.llm import fill_in_middle as fim
from driftless.llm import minhash
from driftless.llm.periodic_runs import find_runs, longest_run, periodic_runs

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, runs long, set_id string, share int, bucket int, label int"


def docs_of(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3, 4) for i, t in rows], DOCS)


# --- periodic runs


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            stretch = words[start:i]
            smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if smallest and len(stretch) >= max(6, 4 * q):
                found.append((start, i - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for case in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 20])), k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = (rng.choices(range(3), k=period) * 9)[: period * rng.randint(2, 6) + rng.randint(0, period)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == slow_runs(words), words


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n ", "a b a b a b a b", "x " * 6 + "y", "No no no no no no no", "a\x1cb\xa0 " * 7, "la " * 300_000]
    rows = docs_of(spark, [*enumerate(texts), (None, "k k k k k k"), (3, texts[3])])
    found = periodic_runs(rows).withColumn("best", longest_run(F.col("runs"))).collect()
    assert len(found) == len(texts) + 2
    by_id = {r.doc_id: r for r in found}
    for i, text in enumerate(texts[:-1]):
        assert [tuple(r) for r in by_id[i].runs] == slow_runs(re.findall(WORD, text or ""))
    assert [by_id[i].collapsed for i in range(8)] == ["", "", "", "a b", "x y", "No no", "a\x1cb\xa0", "la"]
    assert tuple(by_id[7].best) == (0, 300_000, 1) and by_id[0].best is None
    assert by_id[None].collapsed == "k"


def test_of_equally_long_runs_the_first_is_longest(spark):
    text = "a a a a a a a a b c b c b c b c"
    assert tuple(periodic_runs(docs_of(spark, [(1, text)])).select(longest_run(F.col("runs")).alias("r")).first().r) == (0, 8, 1)


def test_runs_of_no_documents(spark):
    assert periodic_runs(docs_of(spark, [])).count() == 0


# --- fill in the middle


def test_characters_convert_both_ways():
    for text in ["", "abc", "é", "aé€😀b\n€€", "😀" * 40 + "x"]:
        index = fim.Characters(text.encode())
        offsets = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
        assert index.to_places(offsets).tolist() == list(range(len(text) + 1))
        assert index.to_bytes(np.arange(len(text) + 1)).tolist() == offsets.tolist()


@pytest.mark.parametrize("unit", ["line", "character"])
def test_texts_are_cut_where_drawn_and_restored(spark, unit):
    rng = random.Random(9)
    texts = [None, "", "\n", "one line", "<P> inside", "end <", "\n\n\n", *("".join(rng.choices("ab é€😀\n<PSM>", k=rng.randint(1, 60))) for _ in range(200)), "é\n" * 100_000]
    rows = docs_of(spark, [*enumerate(texts), (None, "no id\nat all"), (5, texts[5])])
    marks = ("<P>", "<S>", "<M>")
    found = fim.fill_in_middle(rows, seed=4, percent=80, unit=unit).withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) + 2
    forms = set()
    for r in found:
        text = (texts[r.doc_id] if r.doc_id is not None else "no id\nat all") or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        h1, h2, h3, h4 = fim.draw(r.doc_id, 4)
        low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        form = "plain" if not text or any(m in text for m in marks) or h3 % 100 >= 80 else "spm" if h4 % 100 < 50 else "psm"
        expected = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        assert (r.n, r.form, r.output, r.back) == (len(units), form, expected, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(a), len(b)))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_marks_that_could_not_be_told_apart_are_refused(spark):
    for marks in [("a", "b", "ab"), ("<P", "<P>", "<M>"), ("<<P>", "<S>", "<M>"), ("", "<S>", "<M>")]:
        with pytest.raises(ValueError, match="mark"):
            fim.fill_in_middle(docs_of(spark, []), marks=fim.Marks(*marks))
    assert fim.fill_in_middle(docs_of(spark, []), marks=fim.Marks("<|pre|>", "<|suf|>", "<|mid|>")).count() == 0


# --- similar documents


def slow_set(text: str | None) -> frozenset:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:])) or frozenset([tuple(words)] if words else [])


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(11)
    texts: list[str | None] = [None, None, "", " \n", "One", "one", "one two", "ONE\ttwo", "one two one two", "É é", "é é"]
    for size in (6, 12, 40, 300):
        for _ in range(6):
            base = [f"w{rng.randrange(400)}" for _ in range(size)]
            texts += [" ".join(base)] * 2
            for _ in range(8):  # changed more and more, so that groups are chains, too
                base = list(base)
                for _ in range(max(1, size // 40)):
                    base[rng.randrange(size)] = f"n{rng.randrange(10**6)}"
                texts.append(" ".join(base))
    sets = [slow_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(12):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.group_similar(docs_of(spark, list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    assert len(set(group)) < len(texts) / 2


def test_similar_documents_with_odd_ids(spark):
    text = "the same few words in each of them"
    rows = docs_of(spark, [(None, text), (7, text), (7, text), (9, text), (None, None), (None, "alone here"), (3, None)])
    found = [tuple(r) for r in minhash.group_similar(rows).select("doc_id", "component_id", "kept").collect()]
    assert sorted(found, key=str) == sorted([(None, 7, False), (7, 7, True), (7, 7, True), (9, 7, False), (None, None, True), (None, None, True), (3, 3, True)], key=str)
    assert minhash.group_similar(docs_of(spark, [])).count() == 0
