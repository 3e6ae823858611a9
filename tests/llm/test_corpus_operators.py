"""Corpus operators against brute force, exact round trips and held-out rows, on made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import string
import time

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from airlake.llm import (
    decontaminate, html_extract, language_masks, license_rules, packing,
    quality_fences, simhash, url_cascade, wordpiece,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long, a long, node string, key int"
WORDS = ["".join(p) for p in itertools.product("bdk", "aeo", "lmn", ["", "i", "us"])]


def _docs(spark, texts, lang="xx"):
    return spark.createDataFrame(
        [(i, t, lang, "src", 0, i, "n", 1) for i, t in enumerate(texts)], DOC)


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def _edits(a: str, b: str) -> int:
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


ODD = [None, "", " \n\t", "word", "7 # 7", "é\U0001f600 x\x00y", "same line of text here\n" * 3,
       "same line of text here\n" * 3]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("x.com", "/en/", "block"), ("www.x.com", "/en/", "allow"),
             ("net", "/fr", "block"), ("net", "/fr", "block")]
    urls = [None, "x.com/en/1", "http://X.COM/en/1?q=/fr", "https://a.www.x.com/en/", "http://net/fr#t",
            "http://notx.com/en/", "http://a.net/FR/", "http://a.net/french", "http://a.org", "http:///en/"]
    urls += [f"http://{h}.{d}{p}{i}" for i in range(40) for h in ("a", "www.x", "x", "b.c")
             for d in ("com", "net", "org") for p in ("/en/", "/fr/", "/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = _rows(url_cascade.judge_urls(pages, spark.createDataFrame(
        rules, "host string, path string, verdict string")), "page_id")
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(got[i])[1:] == (host, path, rule, verdict), url
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_cascade.judge_urls(pages, no_rules).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).selectExpr("concat('k', id) AS key")
    cascade = url_cascade.FilterCascade.build(universe.where("hash(key) % 50 = 0"), universe, 5000)
    rows = universe.selectExpr("hash(key) % 50 = 0 AS listed", "array(key) AS k")
    rows = rows.select("listed", *cascade.hash_columns(rows["k"])).collect()
    hashes = [np.array([r[i + 1][0] for r in rows]) for i in range(len(cascade.levels))]
    assert cascade.has(hashes).tolist() == [r.listed for r in rows]


def test_quality_measures_and_limits(spark):
    assert quality_fences.measure("a b c a b c\n\na b c\n \na b c") == (12, 12, 0, 3, 1, 12)
    assert quality_fences.measure("#1 x|y") == (2, 5, 2, 1, 0, 0)
    clean = [_text(i, 80) for i in range(30)]
    noisy = " ".join(w + " ## $$" for w in _text(99, 60).split())
    got = _rows(quality_fences.judge_quality(_docs(spark, [*clean, noisy, "too short"])))
    assert [got[i].kept for i in range(32)] == [True] * 30 + [False] * 2
    assert not got[30].base_failed and got[31].base_failed


def test_quality_limits_follow_the_group_below_the_base_rule(spark):
    clean = ["\n".join(_text(100 * i + k, 10) for k in range(10)) for i in range(40)]
    repeats = "\n".join([_text(9000 + k, 10) for k in range(7)] + [_text(9000, 10)] * 3)
    got = _rows(quality_fences.judge_quality(_docs(spark, [*clean, repeats])))
    assert all(got[i].kept for i in range(40))
    assert not got[40].base_failed and not got[40].kept


def test_packing_round_trip(spark):
    texts = [_text(i, n) for i, n in enumerate([1, 3, 900, 40, 2500, 7])] + [
        None, "a  b\n\n c d <|endoftext|> it's 12"]
    rows = packing.pack(packing.token_pieces(_docs(spark, texts), sequence_tokens=64),
                        sequence_tokens=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
    total = 0
    for _, members in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)),
                                        key=lambda r: r.sequence_id):
        at = 0
        for r in members:
            assert r.offset == at
            at += r.length
        assert at <= 64
        total += 1
    assert total <= sum(r.length for r in rows) / 64 + 2


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class="top">Site</header><nav><a href=/a>Home</a></nav><div class="cookie-notice">Cookies</div>
<article><h1>Head &amp; more</h1><p>First <b>bold</b><br>text %s<p>Second.
<div class="comments"><p>A reader says that it is fine.</p></div></article>
<aside>Other</aside><form><label>Mail</label></form><footer>&copy; 2</footer></body></html>"""


def test_main_text_of_pages(spark):
    long = _text(1, 40)
    pages = spark.createDataFrame([(0, "u", PAGE % long), (1, "u", None), (2, None, "<nav>x</nav>"),
                                   *[(i, "u", PAGE % _text(i, 50)) for i in range(3, 9)]],
                                  "page_id long, url string, html string")
    got = _rows(html_extract.extract_main_text(pages), "page_id")
    assert got[0].text == f"Head & more\n\nFirst bold text {long}\n\nSecond."
    assert got[1].text == got[2].text == ""
    assert html_extract.extract_main_text(pages.limit(0)).collect() == []


def test_names_of_surroundings_do_not_hide_an_article(spark):
    texts = [_text(i, 30) for i in range(6)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    article = f"<nav><a href=/>Home</a></nav><article><h2 id='related-work'>Related</h2>{body}</article>"
    comments = "<ul class='comments'><li>" + _text(7, 30) + "<li>" + _text(8, 30) + "</ul>"
    odd = [f"<body class='has-sidebar'>{article}</body>", f"<form>{article}{comments}</form>",
           f"<form id=f><nav>Menu</nav><div>{body}</div>{comments}</form>",
           f"<div><p>{_text(9, 400)}</div><section id='related-work'>{body}</section>"]
    pages = spark.createDataFrame(
        [*[(i, "u", html) for i, html in enumerate(odd)],
         *[(i, "u", PAGE % _text(i, 50)) for i in range(10, 20)]],
        "page_id long, url string, html string")
    got = _rows(html_extract.extract_main_text(pages), "page_id")
    whole = "\n\n".join(texts)
    assert got[0].text == got[1].text == "Related\n\n" + whole
    assert got[2].text == whole
    assert got[3].text == _text(9, 400) + "\n\n" + whole


def test_held_out_languages(spark):
    def texts(letters, seed):
        rng = random.Random(seed)
        words = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(60)]
        return [" ".join(rng.choice(words) for _ in range(50)) for _ in range(40)]
    one, two = texts("abcdeo", 1), texts("abxyzu", 2)
    known = _docs(spark, one[:30], "one").union(_docs(spark, two[:30], "two"))
    got = _rows(language_masks.identify_languages(_docs(spark, one[30:] + two[30:] + ["12 !"]), known))
    assert [got[i].lang_pred for i in range(21)] == ["one"] * 10 + ["two"] * 10 + ["und"]
    assert got[20].score == 0 and all(0 < got[i].score <= 1 for i in range(20))


def test_a_hundred_languages(spark):
    rng = random.Random(8)
    letters = [chr(0x4E00 + i) for i in range(500)]
    texts = [" ".join("".join(rng.choice(letters[i * 5:i * 5 + 5]) for _ in range(6)) for _ in range(40))
             for i in range(100)]
    listed = {f"l{i:02}": np.unique(language_masks.grams(t)) for i, t in enumerate(texts)}
    model = language_masks.LanguageMasks(listed)
    assert [model.predict(t)[0] for t in texts] == sorted(listed)
    assert {model.predict(t) for t in ("\u00bd \u00b2 12", "_ _", "", None)} == {("und", 0.0)}


def test_learning_languages_shuffles_no_text(spark, capsys):
    docs = _docs(spark, [_text(i, 30) for i in range(20)])
    seen = []
    plans = type(docs).toPandas

    def keep(df):
        df.explain("formatted")
        seen.append(capsys.readouterr().out)
        return plans(df)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(docs), "toPandas", keep)
        language_masks.train(docs)
    exchanges = [part for part in seen[0].split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("text" in part for part in exchanges)


def test_simhash_groups_match_brute_force(spark):
    base = [_text(i, 60) for i in range(40)]
    texts = base + [t.replace(" ", "  ", 1).upper() for t in base[:9]] + [
        " ".join(t.split()[:-1]) for t in base[:20]] + ["", None, "a b"]
    got = _rows(simhash.near_duplicates(_docs(spark, texts)))
    codes = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42)
                  for i in range(max(1, len(words) - 2))] if words else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (codes[i] ^ codes[j]).bit_count() <= 3 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert [(int(got[i].fingerprint, 16), got[i].component_id) for i in range(len(texts))] == \
        list(zip(codes, group))


def test_large_shards_are_split_without_loss(spark):
    rng = random.Random(4)
    codes = {rng.getrandbits(20) for _ in range(300)}
    table = spark.createDataFrame([(c, i) for i, c in enumerate(sorted(codes))],
                                  "fingerprint long, member long")
    found = [simhash.connected_components(simhash.near_links(table, tree_size=size)).collect()
             for size in (7, 10_000)]
    assert sorted(found[0]) == sorted(found[1]) != []


def _brute_overlap(text, items):
    words, hit, found = decontaminate.words_of(text), set(), set()
    for item, passage in items:
        whole = decontaminate.words_of(passage)
        for k in range(max(1, len(whole) - 12) if whole else 0):
            part = whole[k:k + 13]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_match_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        items = [(i, " ".join(rng.choice("abc") for _ in range(rng.choice([0, 3, 13, 15, 20]))))
                 for i in range(4)]
        texts = [" ".join([rng.choice("abcz") for _ in range(rng.randint(0, 6))]
                          + [rng.choice(items)[1]] * rng.randint(0, 2)
                          + [rng.choice("ABC") for _ in range(rng.randint(0, 9))]) for _ in range(5)]
        found = decontaminate.search_shard(texts, decontaminate.Phrases(items))
        assert [_brute_overlap(t, items) for t in texts] == [
            (r.n_words, r.n_hit, r.items) for r in found.itertuples()]
        assert all(r.n_hit == sum(s["end_word"] - s["first_word"] for s in r.spans)
                   for r in found.itertuples())


def test_licence_rules_need_their_sentences_in_order(spark):
    grant, notice = (license_rules.SENTENCES[k][0] for k in ("mit-grant", "mit-notice"))
    texts = [f"Intro.\n{grant.upper()}: Other words.\n# {notice}.", f"{notice}. {grant}.",
             "Licensed under the Apache License, Version 2.0. Bye.\nAll rights reserved.",
             "We discuss the MIT License and all rights reserved by others."]
    got = _rows(license_rules.scan_licences(_docs(spark, texts)))
    assert [got[i].licenses for i in range(4)] == [["MIT"], [], ["All rights reserved", "Apache-2.0"], []]
    first = got[2].found[0]
    assert texts[2][first.start:first.end] == "Licensed under the Apache License, Version 2.0"


NOTICES = [
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("GPL-2.0-or-later", """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""),
    ("LGPL-3.0-or-later", """    This library is free software: you can redistribute it and/or modify
    it under the terms of the GNU Lesser General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("LGPL-2.1-or-later", """    This library is free software; you can redistribute it and/or modify
    it under the terms of the GNU Lesser General Public License as published by
    the Free Software Foundation; either version 2.1 of the License, or
    (at your option) any later version.
"""),
    ("LGPL-2.0-or-later", """    This library is free software; you can redistribute it and/or modify
    it under the terms of the GNU Library General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""),
    ("AGPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("GPL-2.0-only", """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
"""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("Apache-2.0", """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
]


def test_official_notices_are_recognised_whole(spark):
    texts = [f"Copyright 2020 A. Writer\n\n{notice}\nOther words." for _, notice in NOTICES]
    got = _rows(license_rules.scan_licences(_docs(spark, texts)))
    for i, (licence, notice) in enumerate(NOTICES):
        assert got[i].licenses == [licence], notice
        (place,) = got[i].found
        if licence != "MPL-2.0":
            assert texts[i][place.start:place.end].split()[-1] == notice.split()[-1].rstrip(".")


def test_word_pieces_match_greedy_search():
    pieces = ["a", "b", "ab", "abcd", "bca", "c", "_a", "_abca", "cc"]
    counter = wordpiece.PieceCounter(pieces)

    def greedy(word):
        n = at = 0
        while at < len(word):
            size = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
            n, at = n + (1 if size else len(word[at].encode())), at + max(size, 1)
        return n
    for size in range(7):
        for word in map("".join, itertools.product("abcdé", repeat=size)):
            assert counter.count("_" + word) == greedy("_" + word), word


def test_long_blank_runs_are_tokenised(spark):
    folder = os.environ["TOKENIZER_DIR"]
    named = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blank = " " * 1_000_000
    texts = [f"a{blank}b", f"a{blank}", "\n" * 20_000 + " x\t" + " \n" * 30_000 + "1 <|endoftext|>" + "\x1f" * 9]
    for text in texts:
        got = packing.token_ids(packing.load_encoding(packing.default_ranks()), text).tolist()
        assert got == named.encode(text, add_special_tokens=False).ids


def _page_texts(spark, *html):
    pages = spark.createDataFrame(
        [*enumerate(html), *[(100 + i, PAGE % _text(i, 50)) for i in range(8)]],
        "page_id long, html string").selectExpr("page_id", "'u' AS url", "html", "1 AS text")
    got = _rows(html_extract.extract_main_text(pages), "page_id")
    return [got[i].text for i in range(len(html))]


def test_unclosed_anchors_and_long_comments(spark):
    texts = [_text(i, 30) for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    comments = "<div class='comments'>" + "".join(f"<p>{_text(i, 80)}</p>" for i in range(20, 30)) + "</div>"
    got = _page_texts(spark, f"<body><a name=top><article>{body}</article>", f"<body><div>{body}</div>{comments}",
                      f"<body><article><p><a href=/x>Link</p>{body}</article>")
    whole = "\n\n".join(texts)
    assert got == [whole, whole, "Link\n\n" + whole]


@pytest.mark.parametrize("part", ["<a ", "<div>", "<a title='", "<!x ", "</b>", "<p><i>", "<!-", '<b x="'])
def test_broken_markup_takes_no_longer_than_its_length(part):
    start = time.process_time()
    html_extract.PageTree(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_bsd_texts_name_their_own_organisation(spark):
    grant, source, binary = (license_rules.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    names = ["the University of Somewhere", "Made Up Labs, Inc.", "the <ORGANIZATION>", "Q", "the copyright holder"]
    texts = [f"{grant}:\n\n1. {source}.\n\n2. {binary}.\n\n3. Neither the name of {n} nor the names of its "
             "contributors may be used to\n   endorse or promote products derived from this software without "
             "specific prior written\n   permission.\n" for n in names]
    half = license_rules.SENTENCES["mit-grant"][0], license_rules.SENTENCES["mit-notice"][0]
    texts += ["# SPDX-License-Identifier: Apache-2.0\nimport os\n", "/* SPDX-License-Identifier: MIT */\nint x;",
              half[0] + ". Hm. " + half[1] + ".", half[0] + ". " + "Something else. " * 1000 + half[1] + "."]
    got = _rows(license_rules.scan_licences(_docs(spark, texts)))
    assert [got[i].licenses for i in range(len(texts))] == [["BSD-3-Clause"]] * 5 + [["Apache-2.0"], ["MIT"], ["MIT"], []]


def test_limits_move_smoothly_and_repeat(spark):
    values = [(("xx", source), v) for source, n, v in (("small", 199, 0.5), ("large", 3000, 0.1)) for _ in range(n)]

    def limits(rows):
        table = spark.createDataFrame([(*group, *[v] * 4) for group, v in rows],
                                      ["lang", "source", *quality_fences.SHARES])
        return {r.of_source: r.max_symbols_per_word for r in quality_fences.adaptive_limits(table).collect()}
    before, again, after = limits(values), limits(values[::-1]), limits([*values, (("xx", "small"), 0.5)])
    assert before == again and abs(after["small"] - before["small"]) < 0.01
    # Half of the small source's own high value, half of its language's.
    assert before["small"] == pytest.approx((0.5 + 0.1) / 2 + 0.02, abs=0.01)
    assert before["large"] == pytest.approx(0.12, abs=0.01)
