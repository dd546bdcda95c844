"""Near copies, benchmark leaks, languages, quality and URL rules against brute force, planted cases
and held-out labels. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from driftless.llm import contamination, languages, line_quality, simhash, url_rules

DOCS = "doc_id long, text string, lang string, hash string, label long, bits long"


def docs_of(spark, texts, lang=None):
    """Documents with ids from 0, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang[i] if lang else None, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def sentence(rng: random.Random, n: int, syllables: str = "ka lo mi ter san dor vel pu") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


# --- near copies


def slow_fingerprint(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "İstanbul\x1cÉA b\xa0c d"]
    for _ in range(12):
        base = sentence(rng, 300).split()
        texts.append(" ".join(base))
        for _ in range(6):
            changed = list(base)
            changed[rng.randrange(300)] = "new"
            texts.append(" ".join(changed))
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.group_copies(docs_of(spark, texts)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts) - 20
    kept = simhash.keep_one_of_each(docs_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns[:2] == ["doc_id", "text"]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(19)
    a, b, c, d, e = (sentence(rng, 50) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (5, d), (6, e), (None, e)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_hash string")
    kept = simhash.keep_one_of_each(docs)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (None, b), (3, c), (4, d), (6, e)}
    assert kept.count() == 5 and kept.columns == docs.columns


def test_linked_fingerprints_share_a_grid_point(spark):
    rng = random.Random(7)
    pairs = []
    for base in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]:
        for n in (1, 2, 2):
            other = base
            for b in rng.sample(range(64), n):
                other ^= 1 << b
            pairs.append(tuple(x - 2**64 if x >> 63 else x for x in (base, other)))
    df = spark.createDataFrame(pairs, "a long, b long")
    shared = f"size(array_intersect({simhash.grid_points('a')}, {simhash.grid_points('b')})) > 0"
    assert df.where(shared).count() == len(pairs)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    labels = {r.node: r.label for r in simhash.label_components(links).collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_near_copies_of_an_empty_table(spark):
    assert simhash.group_copies(docs_of(spark, ["a"]).where("doc_id < 0")).count() == 0


# --- benchmark leaks


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(11)
    items = [sentence(rng, n) for n in (15, 30, 60)]
    texts: list[str | None] = [None, "", "short", sentence(rng, 400), " ".join(["ka"] * 500)]
    planted = set()
    for item_id, item in enumerate(items):
        for replaced in (0, 1, 2):
            words = item.upper().split()
            for at in rng.sample(range(13), replaced):
                words[at] = "other"
            planted.add((len(texts), item_id))
            texts.append(f"{sentence(rng, 50)}\n\"{', '.join(words)}\" {sentence(rng, 30)}")
    benchmark = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, "too short"), (None, items[1])], "item_id long, text string")
    docs = docs_of(spark, texts)
    found = contamination.find_leaks(docs, benchmark).collect()
    planted |= {(doc_id, 7) for doc_id, item_id in planted if item_id == 0}  # the same words
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert {r.doc_word for r in found} == {50}
    clean = contamination.drop_leaked(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 4] and clean.columns == docs.columns
    assert contamination.find_leaks(docs, benchmark.where("item_id < 0")).count() == 0


def test_leak_from_the_second_of_two_equal_phrases(spark):
    phrase = [f"p{i}" for i in range(10)]
    item = " ".join([*phrase, "a", "b", "c", "d", "e", *phrase, "f", "g", "h"])
    docs = docs_of(spark, [" ".join(["x", "y", *phrase, "new", "new", "h", "z"])])
    found = contamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.matched_words, r.doc_word) for r in found] == [(11, -13)]


def test_short_items_leak_when_quoted_whole(spark):
    lengths = (1, 2, 7, 8, 10, 12)
    items = [" ".join(f"w{n}x{i}" for i in range(n)) for n in lengths]
    texts = [f"so {item.upper()}, they said" for item in items] + [item.rsplit(" ", 1)[0] + " other" for item in items[1:]] + items
    benchmark = spark.createDataFrame([*enumerate(items), (50, ""), (51, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.matched_words, r.doc_word) for r in contamination.find_leaks(docs_of(spark, texts), benchmark).collect()}
    assert found == {(i + start, i, n, word) for i, n in enumerate(lengths) for start, word in ((0, 1), (11, 0))}


# --- languages


def test_languages_of_mixed_and_odd_texts(spark):
    rng = random.Random(13)
    make = {"aa": "ka lo mi ter san", "bb": "schu gef ötz wir ung", "ru": "при вет как дел она"}
    texts = [sentence(rng, 60, make[lang]) for lang in make for _ in range(20)]
    lang = [name for name in make for _ in range(20)]
    model = languages.learn_languages(docs_of(spark, texts, lang))
    odd = [sentence(rng, 40, make["aa"]) + " " + sentence(rng, 80, make["bb"]), "что", None, "", "123 !?", "漢字"]
    got = {r.doc_id: r for r in languages.label_languages(docs_of(spark, odd), model).collect()}
    assert [s.lang for s in got[0].spans] == ["aa", "bb"] and abs(got[0].spans[0].words - 40) <= 2
    assert got[0].lang_pred == "bb" and 0.5 < got[0].score < 1
    assert got[1].lang_pred == "ru" and got[5].lang_pred in make
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].spans for i in (2, 3, 4))
    kept = languages.keep_known_languages(docs_of(spark, [*texts, None, "77"], [*lang, "aa", None]))
    assert kept.count() == len(texts) and kept.columns[2] == "lang"
    nothing = languages.learn_languages(docs_of(spark, texts))
    assert {r.lang_pred for r in languages.label_languages(docs_of(spark, texts), nothing).collect()} == {"und"}


# --- quality


def test_quality_of_held_out_lines(spark):
    rng = random.Random(17)
    good = lambda: "\n".join(sentence(rng, 12).capitalize() + "." for _ in range(rng.randint(1, 8)))
    bad = lambda: "\n".join(" | ".join(sentence(rng, 9).split()) + " $$$" for _ in range(rng.randint(1, 8)))
    texts = [good() if i % 2 else bad() for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, 1), (150, None), (None, 1)], "doc_id long, quality int")
    model = line_quality.learn_quality(docs_of(spark, texts), labels)
    got = {r.doc_id: r for r in line_quality.score_quality(docs_of(spark, texts), model).collect()}
    assert sum(got[i].predicted == i % 2 for i in range(100, 200)) >= 97
    odd = line_quality.score_quality(docs_of(spark, [None, "", "\n\n", "a" * 100_000]), model).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)
    assert not line_quality.learn_quality(docs_of(spark, texts), labels.where("quality = 1")).weights.any()


# --- URL rules


@pytest.mark.parametrize("rules", [url_rules.CRAWL_RULES, [url_rules.Rule("block", "b.com", ""), url_rules.Rule("allow", "b.com", ""), url_rules.Rule("allow", "a.b.com", "/x")], []])
def test_url_rules_match_a_plain_search(spark, rules):
    hosts = ["com", "EXAMPLE.com", "www.example.com", "x.www.example.com", "notexample.com", "a.net", "net", "a.b.com", "b.com:80", ""]
    urls = [None, "", "no url", "mailto:a@b.com", *(f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?q=/fr/", "/fr/#x", "?u=http://a.com/", "/x/y"))]

    def expected(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host) :])[0], host.lower()
        fits = [(len(r.host + r.path), r.host, r.verdict == "block", r) for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, default=None, key=lambda f: f[:3])
        return host, path, best and best[3].host + best[3].path, best[3].verdict if best else "allow"

    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_rules.judge(pages, rules).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [expected(u) for u in urls]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    listed = universe.where("key % 97 = 0")
    levels = url_rules.build_cascade(listed, universe, 20_000)
    assert universe.where(url_rules.in_cascade(F.col("key"), levels) != (F.col("key") % 97 == 0)).count() == 0


# --- odd rows


def test_marks_without_letters_have_no_language(spark):
    docs = docs_of(spark, ["ka lo mi ter " * 9, "don vel sor " * 9, "❤️ 123", "́ ̂"], ["a", "b", None, None])
    found = languages.label_languages(docs, languages.learn_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("a", 1.0), ("b", 1.0), ("und", 0.0), ("und", 0.0)]


def test_only_leaking_rows_are_dropped(spark):
    rng = random.Random(8)
    item = sentence(rng, 30)
    leak, clean = f"{sentence(rng, 9)} {item} {sentence(rng, 9)}", sentence(rng, 50)
    rows = spark.createDataFrame([(1, leak, 5), (1, clean, 5), (None, leak, 5), (None, clean, 5), (2, None, 5), (3, leak, 5)], "doc_id long, text string, leaked_hash long")
    kept = contamination.drop_leaked(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, clean, 5), (None, clean, 5), (2, None, 5)], key=str)


def test_one_copy_stays_whatever_the_columns_are_called(spark):
    rows = spark.createDataFrame([(1, "a b c d", 1, 2), (1, "a b c d", 1, 2), (2, "a b c d", 1, 2)], "doc_id long, text string, listed_id long, listed_hash long")
    assert [tuple(r) for r in simhash.keep_one_of_each(rows).collect()] == [(1, "a b c d", 1, 2)]
