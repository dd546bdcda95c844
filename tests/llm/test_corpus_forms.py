"""Page text, packing, token counts, exact search and preference pairs against exact round trips and
brute force. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from driftless.llm import bit_sliced, packing, page_text, preferences, token_counts

ODD_TEXTS = [
    None, "", " ", "  two  blanks ", "tab\tand\nlines\r\n", "It's 'tis don't, isn't!", "...!? --", "<|endoftext|> <s> </s>", "Ünï İI ß ǅ ﬁ ①½", "é ño",
    "漢字かな 한국어", "a▁b ▁▁ c▁", "😀👍🏽 ok", " nb sp em", "x" * 5000, "the end. " * 3000, "no\x1cspace\x85here",
]


def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length long")


# --- tokens


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        got = token_counts.count_tokens(docs_of(spark, ODD_TEXTS), f.read(), limit=100).collect()
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in enumerate(ODD_TEXTS)]
    assert sorted(map(tuple, got)) == expected


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer(tokenizer_dir())
    library = Tokenizer.from_str(definition)
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choices(["alpha", "Beta,", "gamma.", "delta"], k=rng.randint(1, 900))) for _ in range(80)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs_of(spark, texts).repartition(3), definition).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW and at & (at - 1) == 0


def test_level_is_the_least_sum_of_squares():
    rng = random.Random(4)
    packer = packing.Packer(window=32)
    for i in range(500):
        size = rng.randint(1, 31)
        squares = {}
        for level in [0, *np.flatnonzero(packer.counts[: 33 - size])]:
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 32
            squares[int(level)] = int((after**2).sum())
        assert squares[packer.level_for(size)] == min(squares.values())
        list(packer.place(packing.Piece(i, 0, b"\0\0\0\0" * size, size)))


# --- exact search


@pytest.mark.parametrize("rows", [3, 700])
def test_search_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 200)
    monkeypatch.setattr(bit_sliced, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (rows, 5)) / 8 + rng.choice([0, 1e-4], (rows, 5))  # many ties
    good = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [1.0, None, 0.0, 0.0, 0.0]), (9100, [float("nan")] * 5), (9150, [float("inf")] * 5), (9200, []), (None, [1.0] * 5)]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in bit_sliced.search(df, df.where("vec_id % 50 = 0")).collect()}
    values = np.floor(vectors * 256).astype(int)
    expected = {}
    for q in range(0, rows, 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(rows), -scores)) if i != q][:5]
        expected |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(best)}
    assert got == expected


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(4)] + [(i, [1.0, 1.0, float(i)]) for i in (10, 11)] + [(20, [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.query_id, r.vec_id) for r in bit_sliced.search(df, df, 2).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1), (0, 2), (1, 3), (1, 2), (2, 3), (2, 1), (3, 2), (3, 1), (10, 11), (11, 10)]


def test_search_takes_large_components_and_repeated_ids(spark):
    large = 2.0**40
    rows = [(1, [large, 1.0]), (1, [0.0, 3.0]), (2, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [large, 0.0]), (4, [-large, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = bit_sliced.search(df, df, 4).collect()
    expected = []
    for q, a in rows:
        scores = [(-int(sum(x * y for x, y in zip(a, b)) * 65536), v) for v, b in rows if v != q]
        fit = sorted(s for s in scores if -(2**63) <= -s[0] < 2**63)
        expected += [(q, n, v, -score) for n, (score, v) in enumerate(fit[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_search_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_sliced.search(df, df).count() == 0


# --- pages

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li><a href=x>{menu}</a></li></ul></nav><div>Shared line</div><div>Own {n}</div>
<article><header><h1>Head {n} &amp; more</h1></header><p>One <b>bold</b>\n text<br>next<p>Quoted everywhere<div class="share-bar">Share!</div>
<section id="comments"><p>First!</p></section><script>var a = "</p>";</script></article>
<aside>Side</aside><form>Mail <input></form><footer>&copy; {menu}</footer>"""


def test_page_text_keeps_the_article_and_unshared_lines(spark):
    html = [PAGE.format(n=n, menu=f"menu {n}") for n in range(3)]
    rows = [(n, f"http://a.com/p/{n}", h) for n, h in enumerate(html)] + [(7, "http://b.com/", "<p>Alone"), (8, None, None), (9, "http://c.com", "<<p>&bogus; <"), (10, None, "")]
    got = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    for n in range(3):
        assert got[n].text == f"Own {n}\n\nHead {n} & more\n\nOne bold text next\n\nQuoted everywhere"
        assert got[n].n_chars == len(got[n].text)
    assert got[7].text == "Alone" and got[8].text == got[10].text == "" and len(got) == 7


@pytest.mark.parametrize(
    "html",
    [
        '<html class="social"><body class="single-post right-sidebar"><p>Story</p><div class="sidebar">Side</div>',
        '<div class="layout no-sidebar"><div id="menu-page"><article class="post comments-open"><p>Story</article></div></div><div class="sidebar">Side</div>',
        '<div class="no-sidebar"><main id="social">Story</main></div>',
        '<main><article>Story</article><div id="comments"><article class="comment">First!</article></div></main>',
        '<article>Story<section class="comments"><article>First!</article></section></article>',
        '<article><div class="no-sidebar"><article>Story</article></div></article>',
        '<div class="promo"><p>Buy</p></div><div class="no-sidebar"><article>Story</article></div>',
    ],
)
def test_layout_words_do_not_hide_the_article(html):
    assert page_text.main_text(page_text.page_lines(html), []) == "Story"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(page_text.shared_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


# --- preference pairs


def test_preference_pairs(spark):
    start = [("system", "Be kind."), ("user", "Hi <|end|>")]
    rows = [
        (1, [*start, ("assistant", "Hello"), ("user", None)], [*start, ("assistant", "No")]),
        (2, start, start),
        (3, None, [("assistant", "x")]),
        (4, start, [*start, ("assistant", "more")]),
    ]
    turns = "array<struct<role: string, text: string>>"
    got = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert got[1].prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi < |end|><|end|>\n" and got[1].prompt_turns == 2
    assert got[1].chosen == "<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n" and got[1].rejected == "<|assistant|>\nNo<|end|>\n"
    learned, at = "", 0
    for run in got[1].chosen_mask:
        learned += got[1].chosen[at : at + run.length] if run.learn else ""
        at += run.length
    assert learned == "Hello<|end|>\n" and at == len(got[1].chosen)
    assert got[2].chosen == got[2].rejected == "" and got[2].prompt_turns == 2
    assert got[3].prompt == got[3].chosen == "" and got[4].chosen == "" and got[4].rejected.startswith("<|assistant|>\nmore")


def test_odd_markup_is_read_as_browsers_do():
    html = "<article><p>a<![foo]>b</p><p>Hello<!-->world</p><p>x<!--->y<!-- z --></p><![CDATA[q]]></article>"
    assert [line.text for line in page_text.page_lines(html)] == ["ab", "Helloworld", "xy"]


def test_long_pages_are_aligned_in_little_memory():
    import tracemalloc

    a = [random.Random(i).randrange(50) for i in range(20_000)]
    b = a[5:9000] + a[9100:]
    tracemalloc.start()
    shared = page_text.shared_lines(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shared) == len(b) and peak < 20e6
