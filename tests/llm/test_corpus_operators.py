"""Corpus operators against brute-force versions, round trips and odd rows.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm import (
    byte_bpe,
    decontamination,
    language,
    lattice_lm,
    licenses,
    main_text,
    minhash,
    personal_data,
    quality,
    sentence_dedup,
)
from tagloom.llm.char_tagger import Tagger
from tagloom.operators.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, result int, kept string, text_b int"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + (".\n" if r.random() < 0.05 else "") for _ in range(n))


def docs(spark, texts, lang="en"):
    """Documents with further columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, lang, "s", None, 1, "x", None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n\t", "one", prose(1), prose(1), "é" * 50_000, " ".join(WORDS * 50), "a.b.c.d 1.2.3.4 @ + +1", "\x00\x85   x"]


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.Vocabulary.read()


@pytest.mark.parametrize("texts", [[], ODD], ids=["empty", "odd"])
def test_every_operator_takes_odd_rows(spark, texts, vocabulary):
    table = docs(spark, texts)
    n = len(texts)
    tagger = personal_data.train_tagger(table)
    assert quality.apply_policy(quality.rule_ledger(table)).count() == n
    assert licenses.find_licenses(table).count() == n
    assert language.identify(table, language.learn_profiles(table), result="found").count() == n
    assert personal_data.mask_personal_data(table, tagger).columns == table.columns
    assert personal_data.mask_personal_data(table, tagger).count() == n
    assert sentence_dedup.remove_repeats(table).count() == n
    assert minhash.link_near_duplicates(table).count() == n
    words = lattice_lm.count_words(table, table.doc_id >= 0)
    scored = lattice_lm.score_words(words, lattice_lm.Pieces.read())
    assert lattice_lm.score_texts(table, scored).count() == n
    assert byte_bpe.encode(table, vocabulary, result="tokens").count() == n
    assert main_text.extract_main_text(table, {}, "text", result="found").count() == n
    assert decontamination.find_leaks(table, table.limit(0), item="doc_id").count() == 0
    leaks = decontamination.find_leaks(table, table, item="doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in leaks} >= {(i, i) for i in range(3 if n else 0, n)}


def test_near_duplicates_equal_brute_force(spark):
    r, texts = random.Random(3), [prose(i, 80) for i in range(40)]
    for i in range(160):  # copies of copies, with more and fewer changes
        words = r.choice(texts[: 10 + i]).split()
        for _ in range(r.choice([0, 1, 1, 2, 3])):
            words[r.randrange(len(words))] = r.choice(WORDS)
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)})
    names = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(a & sets[j])
                if names[i] != names[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.link_near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: (len(s), names[i], names[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_encoding_equals_the_merge_loop_and_decodes(vocabulary):
    def merged(data: bytes) -> list[int]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((vocabulary.ids.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [vocabulary.ids[p] for p in parts]

    r = random.Random(5)
    for _ in range(300):
        data = "".join(r.choice("aabcdehilnorst  '\né漢") for _ in range(r.randrange(1, 20))).encode()
        table = byte_bpe.PrefixTable(vocabulary, data)
        assert list(table.ids()) == merged(data)
        assert b"".join(vocabulary.tokens[i] for i in table.ids()) == data
        start = r.randrange(len(data))
        end = r.randrange(start, len(data) + 1)
        table.replace(start, end, b"then")
        assert list(table.ids()) == merged(data[:start] + b"then" + data[end:])


def test_personal_data_rules_and_tagger(spark):
    text = "mail a.b@c-d.org or 192.168.0.1, not 1.2.3.999; card 4111 1111 1111 1111, call +1 (555) 010-9999 now"
    found = [(k, text[a:b]) for k, a, b in personal_data.find_by_rule(text)]
    assert found == [("email", "a.b@c-d.org"), ("ip", "192.168.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    long = "a" * 300_000 + "@x.yz" + "1" * 300_000
    assert [s[0] for s in personal_data.find_by_rule(long)] == ["email"]


def test_tagger_gradient_and_learning():
    r = np.random.default_rng(0)
    x = r.integers(0, 90, (6, 9))
    tagger = Tagger(3, hidden=4)
    _, grad = tagger.gradient(x, x % 3)
    for name, at in (("on_h", (1, 2)), ("back_x", (x[0, 3], 5)), ("out", (2, 1)), ("move", (0, 2))):
        values = []
        for step in (1e-5, -2e-5):
            tagger.p[name][at] += step
            values.append(tagger.gradient(x, x % 3)[0])
        tagger.p[name][at] += 1e-5
        assert grad[name][at] == pytest.approx((values[0] - values[1]) / 2e-5, rel=1e-3, abs=1e-6)
    x = r.integers(0, 90, (400, 12))
    y = (x < 30).astype(int)
    assert (Tagger(2, hidden=8).fit(x[:300], y[:300], steps=200).decode(x[300:]) == y[300:]).mean() > 0.95


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", *(bytes([c]) for c in range(256) if c not in b" ab")]
    p = np.random.default_rng(1).dirichlet(np.ones(len(pieces)))
    model = lattice_lm.Pieces(pieces, np.log(p))
    weight = dict(zip(pieces, p))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(w * total(word[len(q):]) for q, w in weight.items() if word.startswith(q))

    words = [b"", b"a", b"abab", b"bbaab", b"xay"]
    assert model.log_probabilities(words) == pytest.approx([math.log(total(b" " + w)) for w in words])
    lengths = np.array([len(q) for q in pieces])
    assert model.expected_counts(words, np.ones(5)) @ lengths == pytest.approx(sum(len(w) + 1 for w in words))


def test_language_accuracy_on_held_out_texts(spark):
    r = random.Random(1)
    stems = {"aa": ["tra", "lo", "mi", "ska"], "bb": ["thi", "won", "er", "gul"]}
    texts = [(i, " ".join("".join(r.choices(stems[lang], k=3)) for _ in range(40)), lang)
             for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(table.filter("doc_id < 60"))
    classify = language.classifier(profiles)
    assert all(classify(t)[0] == lang for _, t, lang in texts[60:])
    assert classify("12 !") == ("und", 0.0)


def test_texts_without_any_language_label_stay(spark):
    table = docs(spark, ["Some words.", None, "", "12 !", "\u6f22"], lang=None)
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {0, 4}


def test_leaks_with_changes(spark):
    item = prose(8, 60).split()
    changed = item.copy()
    changed[30] = "other"
    half = item[:30] + prose(9, 30).split()
    texts = [prose(i) + " " + " ".join(p) + " " + prose(20 + i) for i, p in enumerate((item, changed, half, []))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, r.n_words, round(r.similarity, 2)) for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    assert found == {0: (7, 60, 1.0), 1: (7, 60, round(51 / 61, 2))}


def test_leaks_of_items_shorter_than_a_shingle(spark):
    texts = [prose(1) + " Blue whales sing " + prose(2), "blue whales", "sing blue whales sing", prose(3)]
    items = spark.createDataFrame([(1, "blue whales sing"), (2, "Sing"), (3, "whales blue")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    at = len(prose(1).split())
    assert found == {(0, 1, at, 3), (0, 2, at + 2, 1), (2, 1, 1, 3), (2, 2, 0, 1)}


def test_repeated_passage_stays_in_its_first_text(spark):
    passage = "".join(f"Sentence {k} has just a few of these words here. " for k in range(7))
    own = [f"Opening {i} of the text. " for i in range(3)]
    found = {r.doc_id: r.text for r in sentence_dedup.remove_repeats(docs(spark, [f"{o}\n{passage}\nEnd {i}." for i, o in enumerate(own)])).collect()}
    assert found == {0: f"{own[0]}\n{passage}\nEnd 0.", 1: own[1] + "\nEnd 1.", 2: own[2] + "\nEnd 2."}


def test_passage_pasted_into_sentences_loses_its_whole_ones(spark):
    words = prose(31, 55).replace(".", "").split()
    for k in (14, 25, 41):  # sentences of 11 and 16 words between the ends of two others
        words[k] += "."
    passage = " ".join(words)
    texts = [f"Text{i} opens here. Then{i} {passage} and{i} ends it." for i in range(3)]
    found = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in sentence_dedup.remove_repeats(docs(spark, texts)).collect()}
    rest = " ".join(words[:15]), " ".join(words[42:])
    assert found == {0: (texts[0], 5, 0), **{
        i: (f"Text{i} opens here. Then{i} {rest[0]} {rest[1]} and{i} ends it.", 5, 2) for i in (1, 2)}}


def test_removed_sentences_equal_a_plain_search(spark):
    r = random.Random(8)
    pool = [" ".join(r.choice(WORDS) for _ in range(r.choice((1, 4, 9, 12, 25)))) + r.choice(".!?\n") for _ in range(30)]
    texts = [" ".join(r.choice(pool) for _ in range(r.randrange(25))) for _ in range(60)] + [None, ""]
    seen, want = {}, {}
    cut = [re.findall(r"(?s).*?(?:[.!?](?=[ \n])|\n|$)[ \n]*", t or "") for t in texts]
    cut = [[p for p in parts if p] for parts in cut]

    def spans(parts):
        for i in range(len(parts)):
            for j in range(i + 1, len(parts) + 1):
                if len(" ".join(parts[i:j]).split()) >= sentence_dedup.SPAN_WORDS:
                    yield i, j, tuple(tuple(p.lower().split()) for p in parts[i:j])
                    break

    for doc, parts in enumerate(cut):
        for i, _, span in spans(parts):
            seen.setdefault(span, (doc, i))
        gone = {k for i, j, span in spans(parts) if seen[span] != (doc, i) for k in range(i, j)}
        want[doc] = "".join(p for k, p in enumerate(parts) if k not in gone), len(gone)
    want[60] = None, 0
    found = {x.doc_id: (x.text, x.n_removed) for x in sentence_dedup.remove_repeats(docs(spark, texts)).collect()}
    assert found == want and sum(n for _, n in want.values()) > 100


def test_rows_of_one_key_and_passages_within_a_text(spark):
    passage = prose(32, 60).replace(".\n", "") + "."
    again = docs(spark, [f"One.\n{passage}\nmiddle.\n{passage}\nlast."])
    assert sentence_dedup.remove_repeats(again).first().text == f"One.\n{passage}\nmiddle.\nlast."
    same = docs(spark, [f"One. {passage}", f"Other. And more.\n{passage}"]).withColumn("doc_id", F.lit(5).cast("bigint"))
    assert {r.n_removed for r in sentence_dedup.remove_repeats(same).collect()} == {0}


def test_quality_measures_equal_a_plain_count(spark):
    texts = ["a b c a b c a b", "x y\nx y\n \n \nz # $", "", prose(2, 300), "q " * 100]
    for r in quality.measure(docs(spark, texts)).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        grams = list(zip(w, w[1:], w[2:]))
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    ledger = quality.rule_ledger(docs(spark, texts))
    ablation = {r.rule: r.removes for r in quality.policy_ablation(ledger).collect()}
    assert ablation["few_words"] == 3 and ablation["repeated_windows"] == 2


def test_licences_in_sentences_and_full_texts(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\ncompliance with the License.'
    texts = ["Text. Released under the MIT License. More.", apache, "A licence to print money.", "All rights reserved."]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: ["All-rights-reserved"]}


def test_notices_of_further_licences(spark):
    gnu = "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", ";", "General Public License", ";", "2"),
        "LGPL-2.1": gnu.format("library", ";", "Lesser General Public License", ";", "2.1"),
        "LGPL-3.0": gnu.format("program", ":", "Lesser General Public License", ",", "3"),
        "AGPL-3.0": gnu.format("program", ":", "Affero General Public License", ",", "3"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain\nworldwide. This software is distributed without any warranty.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, list(notices.values()))).collect()}
    assert found == {i: [name] for i, name in enumerate(notices)}


def test_main_text_leaves_furniture_out():
    page = ("<head><title>T</title></head><body><header>Site</header><nav><a>One</a></nav><script>'</p>'</script><article><h1>Head</h1>"
            "<p>First&amp; <b>bo</b>ld.<div class='ad'>Buy</div><p>Second\n part.<form>Name</form></p><section id=comments>Me too</section>"
            "</article><footer>End</footer>")
    assert main_text.extractor({})(page) == "Head First& bold. Second part."
    assert main_text.extractor({})("<nav>a b</nav><div>only these words count here</div>") == "only these words count here"


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'>{}</div>", "<div class='layout no-sidebar'>{}</div>", "<body class=has-sidebar><div id=sidebar>{}</div>",
    "<form id=search><main>{}</main></form>", "<div class='sidebar'><div class='widget'><main>{}</main></div></div>"])
def test_main_text_in_wrappers_named_after_furniture(page):
    article = "<article class='post no-comments'><p>All of these words stay.</p><div class='comments-area'>Me too</div></article>"
    page = "<nav>Home</nav>" + page.format(article) + "<section class='comments'><article>So do I</article></section>"
    assert main_text.extractor({})(page) == "All of these words stay."
    assert main_text.extractor({})("<div class=no-sidebar>These words stay.</div><div class=sidebar>Not <article>these</article></div>") == "These words stay."


def test_main_text_keeps_the_lists_of_an_article(spark):
    menu = "<nav><ul>" + "<li><a href=x>Go</a></li>" * 9 + "</ul></nav>"
    items = "<ul>" + "<li><a href=x>Salt</a></li>" * 30 + "</ul>"
    pages = [(i, f"<body>{menu}<article><p>Take these few things.</p>{items}<p>Mix all of them.</p>{items}</article>{menu}</body>") for i in range(4)]
    weights = main_text.learn_weights(spark.createDataFrame(pages, "page_id int, html string"))
    salt = " Salt" * 30
    assert main_text.extractor(weights)(pages[0][1]) == f"Take these few things.{salt} Mix all of them.{salt}"
    # Also on a page that does not mark its main text.
    plain = pages[0][1].replace("article>", "div>")
    assert main_text.extractor(weights)(plain) == f"Take these few things.{salt} Mix all of them.{salt}"
