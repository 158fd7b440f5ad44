"""The text operators against brute force and on odd rows. All texts, pages and addresses are made up for the tests."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from stagecast.llm import decontaminate, language, licences, main_text, pieces, quality, sharding, simhash, toxicity, url_rules

WORDS = "the of and a river stone walks under bright quiet morning with seven old birds near harbour lights while nobody counts".split()


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "er", "ing"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Ordinary, null, empty, repeated and long texts, with extra columns named like results."""
    rows = [(i, prose(i), "en", "a", 1) for i in range(40)]
    rows += [(40, None, None, None, None), (41, "", "en", "a", 0), (42, " \n\t ", "en", None, 0), (43, prose(3), "en", "a", 1)]
    rows += [(44, prose(5, 30_000), "en", "b", 1), (45, "x" * 50_000, "en", "b", 1), (46, "▁ a b 🙂\x00", "fr", "c", 1)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, shard INT").repartition(5)


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, odd_docs):
    weights = {i: 1.0 + (i == 0) for i in range(5)}
    rows = sharding.assign_shards(odd_docs, "doc_id", weights, weights | {5: 1.0}).collect()
    assert len(rows) == 47 and all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    # One key on every row still gets gapless slots.
    same = sharding.assign_shards(odd_docs.withColumn("doc_id", F.lit(None).cast("long")), "doc_id", weights).collect()
    assert sorted(r.slot for r in same) == list(range(47)) and len({r.shard for r in same}) == 1
    assert sharding.assign_shards(odd_docs.limit(0), "doc_id", weights).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(1), []
    for i in range(25):
        words = prose(i, 200).split()
        for _ in range(4):
            copy = list(words)
            copy[draw.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    prints = [simhash.fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts)
    # The same links when every bucket counts as crowded.
    distinct = docs.select(simhash.fingerprint_column(F.col("text")).alias("fingerprint")).distinct()
    links = simhash.components(simhash.close_links(distinct, crowded=1))
    sizes = links.groupBy("root").count().count()
    assert sizes == simhash.components(simhash.close_links(distinct)).groupBy("root").count().count()


def test_licence_sentences_and_rules():
    notice = 'Copyright (c) 2020 A. All rights reserved.\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software.'
    assert [f.licence for f in licences.scan(notice)] == ["MIT"]
    assert [f.licence for f in licences.scan("Hello.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.")] == ["CC-BY-NC-4.0", "all rights reserved"]
    assert licences.scan("") == [] and licences.scan("They walked under the licensed bridge.") == []


def test_quality_counts_and_verdicts(spark, odd_docs):
    long_ones = odd_docs.sparkSession.createDataFrame([(100 + i, prose(i, 400), "en") for i in range(40)], "doc_id BIGINT, text STRING, lang STRING")
    docs = odd_docs.where("doc_id >= 40").select("doc_id", "text", "lang").unionByName(long_ones)
    references = quality.language_references(docs)
    rows = {r.doc_id: r.quality for r in quality.quality_report(docs, references).collect()}
    assert all(rows[i].kept for i in range(100, 140)) and not rows[40].kept and rows[41].n_words == 0
    shouted = " ".join(w.upper() + "!!" for w in prose(1, 400).split())
    assert not quality.judge(shouted, "en", references)[-1]
    assert quality.judge("a b c x a b c\n\na b\na b", None, {})[:5] == (11, 11, 0, 1, 6)


def test_main_text_of_declared_and_undeclared_pages(spark):
    page = "<nav><a>Menu</a></nav><div class=k>Same slogan</div><div class=t><p>Story {0} &amp; more<br>here<p>End {0}</div><footer>(c)</footer>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)] + [(12, None, None), (13, "x", "<script>a</script>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert found[3] == "Story 3 & more here\n\nEnd 3" and found[12] == found[13] == ""


def test_pieces_have_the_best_score_and_decode_exactly(spark, odd_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = odd_docs.select("text", pieces.Tokenizer(spark, model).round_trip(F.col("text")).alias("c")).collect()
    assert all(r.c.text == (r.text or "") for r in rows)
    vocabulary = pieces.read_vocabulary(model)
    codec = pieces.Codec(vocabulary, pieces.build_trie(vocabulary.pieces, vocabulary.usable))
    score = {p: vocabulary.scores[i] for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}
    for word in ("unbelievable", "Thntntst", "harbour"):
        text, best = b" " + word.encode(), [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + score[text[s:end]] for s in range(end) if text[s:end] in score))
        assert sum(vocabulary.scores[codec.encode([word])[0]]) == pytest.approx(best[-1])


def test_toxic_passages_and_held_out_texts(spark):
    texts = [(i, prose(i) + (" you vile gnat" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts + [(400, None, None)], "doc_id BIGINT, text STRING, toxic INT")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text"), labels, prior=500.0)  # few words in all, so a weaker prior
    rows = toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert all((r.toxicity.score >= 0.5) == bool(r.toxic) for r in rows)
    found = toxicity.segments([(2, 3.0), (4, 2.0), (40, 1.0)], -0.5)
    assert [(p.start, p.end, p.score) for p in found] == [(2, 5, 4.5), (40, 41, 1.0)]


def test_url_rules_equal_brute_force(spark):
    rules = [("allow", "com", "/"), ("block", "b.com", "/x/"), ("allow", "a.b.com", "/x/"), ("block", "net", "")]
    urls = [f"http://{h}{p}" for h in ("B.com", "a.b.com", "ab.com", "z.net", "com") for p in ("", "/", "/x/1?q", "/y#f")] + [None, "b.com/x/", ""]

    def expected(url):
        host, _, rest = (url or "").partition("://")[2].partition("/")
        path = ("/" + rest if "/" in (url or "").partition("://")[2] else "").split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls * 5)), "page_id BIGINT, url STRING").repartition(3)
    rows = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict STRING, host STRING, path STRING"), ranges=7).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {i: expected(u) for i, u in enumerate(urls * 5)}


def test_language_evidence_is_fused(spark):
    german = "der alte mann und das meer sind nicht weit von dem kleinen haus entfernt "
    english = "the old man and the sea are not far away from the little house "
    rows = [(i, german * (i % 3 + 1), "de", "x.de") for i in range(30)] + [(i, english * (i % 3 + 1), "en", "y.com") for i in range(30, 60)]
    rows += [(60, english * 2, "de", "x.de"), (61, "", None, "x.de"), (62, None, "en", None), (63, "これは日本語の文章です" * 9, "de", "x.de")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    found = language.identify(docs, language.fit(docs.where("doc_id < 60")), declared=F.col("lang"), host=F.col("source"))
    got = {r.doc_id: r.language for r in found.collect()}
    assert all(got[i] == ("de" if i < 30 else "en") for i in range(60))
    assert [got[i] for i in (60, 61, 62, 63)] == ["en", "de", "en", "und"]


def test_test_items_are_found_by_exact_containment(spark):
    items = [(i, prose(1000 + i, 12 + 3 * i)) for i in range(12)] + [(99, "too short"), (98, None)]
    texts = [(i, prose(i, 3000) + " " + items[i % 12][1].upper() + " " + prose(i + 50)) for i in range(24)] + [(24, None), (25, "")]
    cut = items[11][1].split()
    texts += [(26, " ".join(cut[:-4])), (27, " ".join(cut[: len(cut) // 2]))]
    docs, benchmark = spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), spark.createDataFrame(items, "item_id BIGINT, text STRING")

    def shingles(text):
        words = decontaminate.words_of(text or "")
        return set(zip(*(words[i:] for i in range(5))))

    expected = {(d, i) for d, t in texts for i, item in items if (q := shingles(item)) and len(q & shingles(t)) >= 0.8 * len(q)}
    for block in (5, 1000):
        rows = decontaminate.find_test_items(docs, benchmark, block=block).select("doc_id", F.explode("test_items.item_id").alias("i")).collect()
        assert {tuple(r) for r in rows} == expected and len(expected) >= 25


def test_checksum_of_an_empty_text_is_that_of_no_bytes(spark):
    assert spark.range(1).select(F.crc32(F.lit(""))).first()[0] == zlib.crc32(b"")


def test_rare_languages_are_learnt_in_a_large_corpus(spark):
    english = [(prose(i, 30), "en") for i in range(3000)]
    greek = "ο γέρος και η θάλασσα δεν είναι μακριά από το μικρό σπίτι με τα κόκκινα παράθυρα "
    texts = spark.createDataFrame(english + [(greek * (i + 1), "el") for i in range(8)], "text STRING, lang STRING")
    model = language.fit(texts, max_texts=100)
    assert model.languages == ["el", "en", language.UNKNOWN]
    found = language.identify(texts.where("lang = 'el'"), model, declared=F.col("lang")).where(language.is_known())
    assert [r.language for r in found.collect()] == ["el"] * 8


def test_quality_of_rare_languages(spark):
    letters = "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"
    draw = random.Random(4)
    words = ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(40)]
    arabic = [(1000 + i, " ".join(draw.choices(words, k=400)), "ar") for i in range(8)]
    english = [(i, prose(i, 400), "en") for i in range(1000)]
    lone = [(2000, " ".join(draw.choices(words, k=400)), "fa")]
    docs = spark.createDataFrame(english + arabic + lone, "doc_id BIGINT, text STRING, lang STRING")
    references = quality.language_references(docs)
    assert sorted(references) == ["ar", "en", "fa"]
    assert all(quality.judge(text, lang, references)[-1] for _, text, lang in [*arabic, *lone])
    assert not quality.judge(" ".join(w + "!#%&" for w in lone[0][1].split()), "fa", references)[-1]
    # A language without a reference of its own is not held against others.
    assert quality.judge(lone[0][1], "fa", {"en": references["en"]})[-1]
    assert not quality.judge("short", "fa", references)[-1]


@pytest.mark.parametrize("texts", [1, 3, 10, 40])
def test_quality_of_a_language_with_few_texts(spark, texts):
    """Clean texts stay and texts in capitals go, however few texts tell what the language looks like."""
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    rows = [r for r in docs.where("lang = 'es'").orderBy("doc_id").collect() if r.text and not quality.judge(r.text, "es", {})[5]]
    whole = quality.language_references(docs)
    few = [r for r in rows if quality.judge(r.text, "es", whole)[-1]][:texts]
    spelt = spark.createDataFrame([(r.doc_id, r.text, ["es", "ES", "es-MX"][i % 3]) for i, r in enumerate(few)], docs.schema)
    references = quality.language_references(docs.where("lang != 'es'").unionByName(spelt))
    assert "es" in references and len(references) == len(whole)
    kept = {r.doc_id for r in quality.quality_report(spelt, references).where("quality.kept").collect()}
    assert kept == {r.doc_id for r in few}
    assert not any(quality.judge(" ".join(w.upper() + "!!" for w in r.text.split()), "es", references)[-1] for r in few)


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
"""
BSD_TEXT = """Copyright (c) 2020, A. Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", ";; ", "-- "])
def test_wrapped_licence_texts(mark):
    for text, licence, n in ((MIT_TEXT, "MIT", 4), (BSD_TEXT, "BSD-3-Clause", 5)):
        found = licences.scan("".join(mark + line for line in text.splitlines(keepends=True)))
        assert [(f.licence, len(f.sentences)) for f in found] == [(licence, n)]


def test_licence_tags_and_hyphens():
    said = {
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": "GPL-2.0-or-later OR BSD-3-Clause",
        "Released under the 3-Clause BSD License.": "BSD-3-Clause",
        "Licensed under the BSD 2‑Clause licence": "BSD-2-Clause",
        "Licensed under the Apache License,\nVersion 2.0.": "Apache-2.0",
    }
    assert {text: [f.licence for f in licences.scan(text)] for text in said} == {k: [v] for k, v in said.items()}
    # Statements on lines of their own stay apart.
    lines = "Released under the MIT license\nLicensed under CC BY 4.0\nmore text"
    assert [f.licence for f in licences.scan(lines)] == ["MIT", "CC-BY-4.0"]


@pytest.mark.parametrize("name", ["has-sidebar", "layout--with-header", "search", "social", "content-sidebar-wrap"])
def test_articles_inside_named_branches_are_main_text(name):
    page = f"<div class='{name}'><article><p>Story</p><div class=comments><article>Reply</article></div></article></div>"
    assert [b.text for b in main_text.blocks(page) if b.declared] == ["Story"]
    assert [b.declared for b in main_text.blocks(f"<div class='{name}'><main>Story</main></div>")] == [True]


def test_layout_names_declare_nothing():
    declared = lambda name: main_text.blocks(f"<div class='{name}'>Text</div>")[0].declared
    assert declared("has-sidebar") is None and declared("row with-header") is None
    assert declared("sidebar") is False and declared("sidebar no-print") is False
    assert [b.declared for b in main_text.blocks("<aside><article>Teaser</article></aside>")] == [False]


def test_near_duplicates_with_shared_and_missing_ids(spark):
    rows = [(1, prose(1, 200)), (1, prose(2, 200)), (2, prose(2, 200)), (3, prose(3, 200)), (3, prose(3, 200))]
    rows += [(None, prose(4, 200)), (None, prose(4, 200)), (None, prose(5, 200)), (None, prose(3, 200))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    expected = [(1, prose(1, 200)), (1, prose(2, 200)), (3, prose(3, 200)), (None, prose(4, 200)), (None, prose(5, 200))]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_column_names_with_dots_pass_the_near_duplicate_stage(spark):
    docs = spark.createDataFrame([(1, prose(1, 200), "x"), (2, prose(1, 200), "y")], "doc_id BIGINT, text STRING, `a.b` STRING")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == ["doc_id", "text", "a.b"] and [r[2] for r in kept.collect()] == ["x"]


def test_labels_of_one_language_and_rare_languages_survive(spark):
    rows = [(i, prose(i, 60), ["en", "EN", "en-US", " en_GB"][i % 4], "a") for i in range(300)]
    rows += [(1000 + i, "vanha mies ja meri eivät ole kaukana pienestä talosta jonka ikkunat ovat punaiset " * 3, "fi", "a") for i in range(2)]
    rows += [(1002, "ο γέρος και η θάλασσα δεν είναι μακριά από το μικρό σπίτι " * 3, "el", "a"), (1003, "これは日本語の文章です" * 9, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    assert language.fit(docs).languages == ["en", language.UNKNOWN]
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(300), 1000, 1001, 1002}
    found = language.identify(docs, language.fit(docs), declared=F.col("lang")).where("doc_id = 1002").first()
    assert (found.language, found.language_probability) == ("el", None)


def test_short_and_unspaced_test_items(spark):
    items = [(1, "水の沸点は何度ですか"), (2, "Who wrote Hamlet?"), (3, "yes"), (4, "一加一等于几")]
    texts = [(1, "前書き。水の沸点は何度ですか。後書き"), (2, "they ask who wrote hamlet, yes"), (3, "who wrote the hamlet"), (4, "问题:一加一等于几?")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = decontaminate.find_test_items(docs, benchmark).collect()
    assert {r.doc_id: [i.item_id for i in r.test_items] for r in found} == {1: [1], 2: [2], 3: [], 4: [4]}


LGPL_NOTICE = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
ISC_TEXT = """Copyright (c) 2020, A. Body

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


def test_common_licence_statements(spark):
    said = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Licensed under Creative Commons Attribution 4.0 International": ["CC-BY-4.0"],
        "released under the Creative Commons Attribution-ShareAlike 4.0 license": ["CC-BY-SA-4.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the mitigation plan": ["unknown licence"],
        LGPL_NOTICE: ["LGPL-2.1-or-later"],
        ISC_TEXT: ["ISC"],
        "": [],
    }
    docs = spark.createDataFrame([(t, 1) for t in said] + [(None, 1)], "text STRING, licences INT")
    found = licences.find_licences(docs).collect()
    assert {r.text or "": [f.licence for f in r.licences] for r in found} == said


def test_names_that_are_topics_dont_remove_text():
    texts = lambda html: [b.text for b in main_text.blocks(html) if b.declared is not False]
    assert texts("<article class='post category-social comment-open'><p>Story</p></article>") == ["Story"]
    assert texts("<article class=form><p>Story</p></article><section id=side-effects>More</section>") == ["Story", "More"]
    assert texts("<p>Read <span class='ad'>buy <span>it</span> now</span> on</p>") == ["Read on"]
    assert texts("<div id=comments><article class=comment>Reply</article></div><div class=share-buttons>Share</div>") == []


def test_a_repeated_slogan_goes_although_the_body_names_its_page(spark):
    page = "<body class='page page-id-{0}'><div class='post-{0}'><p>{1}</p></div><div class=s>Best shop in town</div></body>"
    rows = [(i, "http://x.com/" + str(i), page.format(i, prose(i, 20))) for i in range(5)]
    rows += [(9, "http://small.com/", page.format(9, prose(9, 20))), (10, None, None)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: prose(i, 20) for i in range(5)} | {9: prose(9, 20) + "\n\nBest shop in town", 10: ""}
