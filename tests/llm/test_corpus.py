"""Corpus operators against brute-force versions on small invented texts."""

import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import (html_text, licenses, near_duplicates, packing, quality_classifier, quality_rules,
                          sentence_pieces, suffix_dedup, toxicity, vector_search)
from footfall.llm.jobs import tokenizer_file

RANDOM = np.random.default_rng(3)
WORDS = ["".join(RANDOM.choice(list("abcdefghijklmnoprstuvé"), RANDOM.integers(2, 9))) for _ in range(600)]


def text(n):
    return " ".join(RANDOM.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, repeats, odd rows."""
    passage, base = text(40), text(200)
    near = base.split()
    near[20] = "changed"
    out = [base, " ".join(near), base, f"{text(80)}\n{passage}", f"{passage} {text(50)}", "", None, "one two", "one two",
           " \n\t ", "x" * 3000, "x" * 3000, "a b c " * 400, text(5000), "É!! " * 80, f"{text(60)}\n{text(3)}\n" * 2]
    return [(i, t, "en" if i % 3 else None, "s1", len(t or "")) for i, t in enumerate(out + [text(90) for _ in range(30)])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert len(found) == len(rows)
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.keep_usual(docs).columns == docs.columns
    assert quality_rules.keep_usual(docs.limit(0)).count() == 0


def test_junk_does_not_approve_itself(spark):
    # Invented sources: one large and one small are full of symbols, the others are clean.
    spam = lambda: text(60) + " #*$%" * 25
    rows = [("hot", spam()) for _ in range(300)] + [("tiny", spam()) for _ in range(3)] + [("tiny", text(80))]
    rows += [(f"s{i % 3}", text(80)) for i in range(360)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_usual(docs).select("doc_id").collect()}
    assert kept == {i for i, (_, t) in enumerate(rows) if "#" not in t}


def test_near_duplicates(docs, rows):
    def grams(t):
        w = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").lower()) or [t or ""]
        return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))

    sets = {i: grams(t) for i, t, *_ in rows}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    for i, s in sets.items():
        linked = [j for j, o in sets.items() if len(s & o) >= 0.8 * len(s | o)]
        assert found[i].class_id == min(linked)
        assert found[i].n_links == len({sets[j] for j in linked} - {s})
    assert found[1].class_id == 0 and found[1].copy_of == 1
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    base = text(300).split()
    near = [(i, " ".join(base[:i] + ["edit"] + base[i + 1:])) for i in range(40)]  # invented near copies
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    found = near_duplicates.near_duplicates(spark.createDataFrame(near, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


@pytest.mark.parametrize("block", [1 << 22, 4000])
def test_repeated_strings(docs, rows, block, monkeypatch):
    assert {(a - b) % suffix_dedup.PERIOD for a in suffix_dedup.COVER for b in suffix_dedup.COVER} == set(range(suffix_dedup.PERIOD))
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block)
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen: set = set()
    for i, t, *_ in rows:
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        assert bytes(found[i]["__kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert found[i]["__n_removed"] == gone.sum()
    assert suffix_dedup.without_repeats(docs).columns == docs.columns


def test_cuts_drop_only_split_characters(spark):
    # Invented texts. The letters é, è and ê share their first byte, é and ũ their second one, so the
    # cuts split letters. In text 2 the halves left on both sides would form a letter of their own.
    shared = "".join(RANDOM.choice(list("abcdefgh"), 60))
    rows = [(1, f"é{shared}é end", 66), (2, f"Avant ũ{shared}è après", 74), (3, f"Plus {shared}ê tard", 71), (4, None, 0), (5, "été", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in suffix_dedup.without_repeats(docs).collect()}
    assert found == {1: rows[0][1:], 2: ("Avant  après", 12), 3: ("Plus  tard", 10), 4: (None, 0), 5: ("été", 3)}


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(docs, path, partition_rows=10).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = found[found.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[:-1] == 2048).all()
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    packed = found.sort_values(["sequence_id", "offset"])
    assert (packed.offset == packed.groupby("sequence_id").length.cumsum() - packed.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert found.sequence_id.nunique() <= packing.lower_bound(found.length.to_numpy(), 2048) + 2


def test_control_characters_are_no_white_space():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    for t in ("a\u001cb", "a \u001db\u001e c", "\u001f", "One\u001c, two.\u0085three\u00a0four\u3000\u001ffive"):  # invented
        assert np.frombuffer(encoder.encode([t])[0], "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids


def test_lower_bound_sees_long_pieces():
    assert packing.lower_bound(np.array([1100] * 10), 2048) == 10


def test_classifiers_on_held_out_texts(spark):
    # Invented labels: texts with a marker word count as toxic, shouted ones as poor.
    data = [(i, " ".join([*text(60).split(), *(["vilewordx"] if i % 3 == 0 else [])])) for i in range(240)]
    data = [(i, t.upper() if i % 4 == 0 else t) for i, t in data]
    docs = spark.createDataFrame([*data, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(240)] + [(950, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    train = labels.filter("doc_id < 160")
    toxic = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, train), "score").collect()
    good = quality_classifier.with_quality(docs, quality_classifier.fit_quality(docs, train), column="score").collect()
    assert len(toxic) == len(good) == 242 and all(0 <= r.score <= 1 for r in toxic + good)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in toxic if 160 <= r.doc_id < 240]) > 0.95
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in good if 160 <= r.doc_id < 240]) > 0.95
    none = labels.limit(0)
    assert toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == 242
    assert quality_classifier.with_quality(docs, quality_classifier.fit_quality(docs, none)).count() == 242


def test_nearest_vectors(spark):
    points = RANDOM.normal(size=(400, 24)).astype(np.float32)
    points[50:80] = points[100]  # equal vectors
    data = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(500, None), (501, [0.0] * 24), (502, [float("nan")] * 24), (503, [None] + [1.0] * 23), (504, [1.0])]
    table = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).toPandas()
    exact = points.astype(float)
    hits = 0
    for q, part in found.groupby("query_id"):
        gaps = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((np.arange(400), gaps)) if j != q][:10]
        hits += len(set(order) & set(part.vec_id))
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.allclose(part.score, gaps[part.vec_id], atol=1e-12)
    assert hits >= 0.9 * 400 and found.query_id.nunique() == 40
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == list(range(50, 60))


def test_nearest_vectors_of_each_length_in_many_tasks(spark):
    points = {i: RANDOM.normal(size=(6, 9, 3)[i % 3 if i < 297 else 2]).astype(np.float32) for i in range(300)}
    points |= {300: np.ones(4, np.float32)}  # alone with its length
    table = spark.createDataFrame([(i, p.tolist()) for i, p in points.items()], "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 5 == 0, neighbours=4, sample_rows=200,
                                          probed_share=1.0, shard_rows=10, query_rows=7).toPandas()
    want = set()
    for q in range(0, 300, 5):
        own = [i for i, p in points.items() if len(p) == len(points[q]) and i != q]
        gaps = {i: np.sqrt(((points[i].astype(float) - points[q]) ** 2).sum()) for i in own}
        want |= {(q, rank + 1, i) for rank, i in enumerate(sorted(own, key=lambda i: (gaps[i], i))[:4])}
    got = set(found[["query_id", "rank", "vec_id"]].itertuples(index=False, name=None))
    assert len(found) == len(got) and len(got & want) >= 0.98 * len(want) and len(got) == len(want)


def test_pages(spark):
    # Invented pages with everything that is not part of an article.
    page = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'
            "<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<div class='comments'><p>Nice post</p></div>"
            "<p>Second &lt;p&gt;<br>line.</article><footer>Imprint</footer><script>var a='</p>';</script></body></html>")
    pages = spark.createDataFrame([(i, f"u{i}", page) for i in range(9)] + [(10, None, None), (11, "u", "")],
                                  "page_id bigint, url string, html string")
    found = html_text.with_main_text(pages, html_text.fit_tag_weights(pages)).orderBy("page_id").collect()
    assert found[0].text == "A & B\nFirst bold text.\nSecond <p> line."
    assert found[0].n_chars == len(found[0].text) and [r.text for r in found[9:]] == ["", ""]


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div id=with-sidebar"])
def test_wrapped_pages_keep_their_text(wrapper):
    # Invented page without an article element.
    body = "<p>" + "</p><p>".join(text(30) for _ in range(5)) + "</p>"
    page = (f"<html><body><nav>Home</nav><{wrapper}><div class=menu>Go there</div><div>{body}</div>"
            f"<div class='sidebar'>Buy now</div></{wrapper.split()[0]}><footer>Imprint</footer></body></html>")
    assert html_text.main_text(page, {"nav": -2.0, "footer": -2.0}) == body[3:-4].replace("</p><p>", "\n")


def test_head_without_end_tag():
    page = "<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>Some words.</p></body></html>"  # invented
    assert html_text.main_text(page, {}) == "Some words."


def test_pieces_round_trip(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    found = sentence_pieces.with_pieces(docs, path).collect()
    assert len(found) == len(rows) and all(r.restored for r in found)
    model = SentencePieceProcessor(model_file=path)
    assert all(r.ids == model.encode(rows[r.doc_id][1] or "") for r in found)
    encoder = sentence_pieces.PieceModel(path)
    for t in ("there  were them", " ", "x ", "a  ", "▁b", "there" * 2000, "a\tb\n c", "ﬁ\u3000é"):
        assert encoder.encode([t]) == [model.encode(t)]
    assert encoder.encode(["there"]) == [[model.piece_to_id("▁there")]]


def test_licenses(spark):
    rows = [(1, "a/b/LICENSE", "Released under the MIT License."), (2, "a/b/c/x", "plain words"),
            (3, "a/y", "code\nLicensed under the Apache License, Version 2.0.\n" + "more " * 50), (4, "a/z", None), (5, "a/b/d", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, p string, text string")
    found = {r.doc_id: (r.license, r.inherited_from) for r in licenses.scan_licenses(docs, F.col("p")).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", "a/b"), 3: ("Apache-2.0", None), 4: (None, None), 5: ("MIT", "a/b")}


def test_license_files_and_headers(spark):
    texts = dict(licenses.license_texts())
    code = "\n".join(text(9) for _ in range(40))
    # Invented holders and code around the usual wording.
    apache = ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in\n'
              "# compliance with the License.\n")
    mit = texts["MIT"].split("\n\n")[1].replace("\n", "\n * ")
    cases = {"SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
             "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "MIT License": "MIT", "GNU GENERAL PUBLIC LICENSE": "GPL",
             "Copyright (c) 2020 Jane Doe. All rights reserved.": "all-rights-reserved", apache: "Apache-2.0", f"/*\n * {mit}": "MIT",
             "A licence to print money, they said": None}
    rows = [(i, f"h{i}/f", f"{t}\n{code}") for i, t in enumerate(cases)]
    rows += [(100 + i, f"r{i}/LICENSE", f"Copyright (c) 2021 Jane Doe\n\n{t}") for i, t in enumerate(texts.values())]
    rows += [(200 + i, f"r{i}/src/x", code) for i in range(len(texts))] + [(300 + i, f"h{i}/g", code) for i in range(len(cases))]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id bigint, p string, text string"), F.col("p")).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert [found[100 + i] for i in range(len(texts))] == [found[200 + i] for i in range(len(texts))] == list(texts)
    assert not any(found[300 + i] for i in range(len(cases)))


@pytest.mark.parametrize("part, stays", [
    ('<h2 id="related-work">', True), ('<section id="social-effects">', True), ('<p class="notice-period">', True),
    ('<h2 class="share-price">', True), ('<h2 id="comments">', True), ('<div class="share-buttons">', False),
    ('<div id="comments">', False), ('<div class="post related_posts wide">', False), ('<div role=complementary>', False),
    ('<section class="site-footer-links">', False)])
def test_names_of_elements_inside_an_article(part, stays):
    # Invented page: only names that say nothing else than "aside" remove an element.
    tag = part[1:].split()[0]
    page = f"<article><p>First words.</p>{part}These words.</{tag}><p>Last words.</p></article>"
    assert html_text.main_text(page, {}) == "First words.\n" + "These words.\n" * stays + "Last words."


@pytest.mark.parametrize("tag", ['<p title="5" tall">', "<p data-x=it's>", '<p title="a > b">', "<p title='a > b' x=\"'\">", "<p a = \"x>y\">"])
def test_no_markup_reaches_the_text(tag):
    assert html_text.main_text(f"<article>{tag}Quote text.</p><p>More.</p></article>", {}) == "Quote text.\nMore."


@pytest.mark.parametrize("part", ["<a ", "<svg", "<svg>", "<button>x", "<!--", "<p title=\"", "<div>", "</p", "<textarea>", "< a"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    html_text.main_text("<p>Some words.</p>" + part * 100_000, {})
    assert time.process_time() - start < 5


def test_unclosed_elements_keep_the_text_behind_them():
    assert html_text.main_text("<p>One.</p><button><p>Two.</p><svg><p>Three.</p>", {}) == "One.\nTwo.\nThree."


def test_rare_tags_share_a_weight(spark):
    page = "<odd-one>a</odd-one><odd-two>b</odd-two><article><p>text</p><p>more</p></article>"
    pages = spark.createDataFrame([(page,)], "html string")
    weights = html_text.fit_tag_weights(pages, max_tags=2)
    assert set(weights) == {"", "/p", "p"} and weights[""] < 0
