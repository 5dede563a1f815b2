"""The operators that look at one text at a time, against plain versions, round trips and built cases."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import pytest
import tiktoken

from corpus_words import words
from fleetmart.llm import bpe, jobs, leaks, licenses, main_text, rules, sharding, site_quality, toxicity
from fleetmart.llm.spelling import Lexicon


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)


def test_tokens_equal_the_merges_and_decode_to_the_text(corpus, odd, rank_file):
    rng = random.Random(5)
    pools = ["abcdefgh", " \t\n\r\x0b\x1c\x85\xa0 ", "019½²٣", "éüßçΩж中한", "😀👍‍", "!?#$'-_", ["'s", "'ll", "The", " of"]]
    rows = [(i, "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(60))), "s", "en") for i in range(400)] + odd
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    back = bpe.decode_tokens(bpe.encode_texts(corpus(rows), rank_file), rank_file).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in back) == Counter((i, tuple(peer.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows)


def test_shards_keep_their_rows_when_one_is_added(corpus, odd):
    rows = [(i, words(random.Random(i), 3), "s", "en") for i in range(3000)] + odd
    topology = sharding.even_topology(16)
    got = sharding.assign_shards(corpus(rows), topology, grown=sharding.with_new_region(topology)).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 16) for r in got)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
        assert 120 < n < 270
    assert sharding.assign_shards(corpus([]), topology).count() == 0


def test_weights_draw_their_share(corpus):
    topology = [sharding.Shard("a", "r", 0, 3.0), sharding.Shard("b", "r", 1, 1.0)]
    got = Counter(r.shard for r in sharding.assign_shards(corpus([(i, "", "s", "en") for i in range(4000)]), topology).collect())
    assert abs(got[0] - 3000) < 150


def test_rule_verdicts_do_not_depend_on_their_order(corpus, odd):
    good = words(random.Random(6), 60)
    rows = [(1, good, "s", "en"), (2, "too short", "s", "en"), (3, "again and again the same eight words here " * 9, "s", "en"), (4, good.replace(" ", "%%% "), "s", "en"), (5, good.upper(), "s", "en"), (6, "\u0130 " + good.upper(), "s", "en")] + odd
    every = rules.BASE_RULES + rules.STYLE_RULES
    for order in (every, every[::-1]):
        got = {r.doc_id: r for r in rules.apply_rules(corpus(rows), order).select("row.doc_id", "*").drop("row").collect()}
        assert [got[i].kept for i in range(1, 7)] == [True] + [False] * 5
        assert [got[i].failed_rule for i in (1, 2, 5, 6)] == [None, "few_words", "shouting", "shouting"]
        assert got[3].n_repeat_words == 72 and got[3].base_failed and got[900].n_words == 0
    assert rules.apply_rules(corpus([])).count() == 0


def test_quality_follows_text_and_site(corpus, odd, spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 50).replace(" ", "### " if i % 4 == 0 else " "), f"site{i % 3}", "en") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 3)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = site_quality.fit_quality(corpus(rows), labels)
    got = site_quality.score_quality(corpus(rows + odd), model).select("row.doc_id", "kept").collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r.kept == (r.doc_id % 4 != 0) for r in got if r.doc_id is not None and r.doc_id < 400)
    assert site_quality.score_quality(corpus([]), model).count() == 0


def test_sparse_sites_lean_on_the_corpus(spark):
    rows = [("big", "a", 0.1)] * 200 + [("other", "a", 0.9)] * 200 + [("tiny", "a", 0.1)]
    got = {r.site: r["shift"] for r in site_quality.site_posteriors(spark.createDataFrame(rows, "site string, section string, evidence double")).collect()}
    assert got["big"] < got["tiny"] < 0 < got["other"]


def test_toxicity_on_held_out_rows(corpus, odd, spark):
    rng, terms = random.Random(8), ["blockhead", "nitwit", "dullard"]
    rows = [(i, words(rng, 40) + (f" {rng.choice(terms)} " if i % 5 == 0 else " ") + words(rng, 20), "s", "en") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(corpus(rows), labels)
    assert set(terms) <= set(model.terms)
    probes = [(1000, words(rng, 30) + " blokhead " + words(rng, 5), "s", "en")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(corpus(rows + probes + odd), model).select("row.doc_id", "*").drop("row").collect()}
    assert all((got[i].score >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert got[1000].terms == ["blockhead"] and got[900].score < 0.5


def test_misspelled_inflections_are_found(corpus, spark):
    # Made-up terms of abuse; "blorpid" and its inflections share a stem.
    rng, terms = random.Random(14), ["blorpid", "blorpidity", "blorpidly", "grumwit"]
    rows = [(i, words(rng, 40) + (f" {terms[i // 5 % 4]} " if i % 5 == 0 else " ") + words(rng, 20), "s", "en") for i in range(400)]
    model = toxicity.learn_toxicity(corpus(rows), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert any(t.endswith("*") for t in model.terms)
    probes = [(1, words(rng, 9) + " bhorpid", "s", "en"), (2, words(rng, 9) + " bhorpidty", "s", "en"), (3, words(rng, 9) + " blorpidly", "s", "en")]
    got = {r.doc_id: r.terms for r in toxicity.score_toxicity(corpus(probes), model).select("row.doc_id", "terms").collect()}
    assert got[1] == ["blorpid"] and got[2] == ["blorpidity"] and got[3][0].endswith("*")


def test_quotation_weighs_less_than_address():
    lexicon = Lexicon(["nitwit"])
    score = lambda t: toxicity.toxicity_features(t, lexicon, {"nitwit": 1.0})[0]
    assert score('he wrote "nitwit" on the board') < score("what a nitwit indeed") < score("you nitwit")


def test_lexicon_matches_within_its_edits():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if not (last := row) else [i, *([0] * len(b))]
            for j, y in enumerate(b, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
        return row[-1]

    rng, terms = random.Random(9), ["abcde", "bcdefgab", "aabbccddee", "abc"]
    lexicon = Lexicon(terms)
    for _ in range(3000):
        term = rng.choice(terms)
        word = "".join(c for c in term if rng.random() > 0.1) + rng.choice(["", "a", "b"])
        best = min(((d, t) for t in terms if (d := distance(word, t)) <= Lexicon.edits(t)), default=None)
        assert lexicon[word] == (best and (best[1], best[0])), word
    assert Lexicon(["stem*"])["stemming"] == ("stem*", 0)


QUESTION = "Anna buys 12 apples for 3 dollars each and then sells 12 of them in Paris at twice the price she paid. How much does she earn?"


def test_leaks_are_found_with_other_values(corpus, odd, spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None), (None, QUESTION)], "item_id long, text string")
    around = words(random.Random(10), 40)
    changed = QUESTION.replace("12", "75").replace("Paris", "Rome").replace("dollars", "euros")
    mixed = QUESTION.replace("12", "75", 1)
    rows = [(1, f"{around}. {QUESTION} {around}", "s", "en"), (2, f"{around}\n{changed}\n{around}", "s", "en"), (3, f"{around}. {mixed} {around}", "s", "en"), (4, around, "s", "en")] + odd
    found = leaks.find_leaks(corpus(rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 1)}
    left = leaks.drop_leaked(corpus(rows), found)
    assert left.columns == corpus([]).columns and left.count() == len(rows) - 3
    assert leaks.find_leaks(corpus([]), benchmark).count() == 0 and leaks.find_leaks(corpus(rows), benchmark.limit(0)).count() == 0


def test_leaks_are_found_whatever_the_layout_and_added_words(corpus, spark):
    plain = words(random.Random(12), 30).lower().split()
    benchmark = spark.createDataFrame([(1, " ".join(plain))], "item_id long, text string")
    lines = [" ".join(plain[k:k + 10]) for k in (0, 10, 20)]
    rows = [(1, "\r\n".join(lines), "s", "en"), (2, " \n".join(lines), "s", "en"), (3, "\n\n".join(lines), "s", "en"), (4, " indeed ".join(lines), "s", "en"), (5, " ".join(plain[:9] + plain[14:15]), "s", "en")]
    assert {r.doc_id: r.covered for r in leaks.find_leaks(corpus(rows), benchmark).collect()} == {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0}


def test_one_changed_value_does_not_hide_a_leak(corpus, spark):
    story = "Tom has a red kite and flies it over the old harbour each day until Tom goes home to eat soup with bread"
    fruit = "we put 3 apples and then some more of the ripe yellow pears in a bowl which can hold 3 pears at the most"
    sums = "add 3 to 3 then 3 by 3 and 3 or 3 then 3 with 3 and 3"
    benchmark = spark.createDataFrame([(1, story), (2, fruit), (3, sums)], "item_id long, text string")
    unlike = sums
    for k in range(9):
        unlike = unlike.replace(" 3", f" {40 + k}", 1)
    rows = [(1, story.replace("until Tom", "until Tim"), "s", "en"), (2, fruit.replace("3", "4", 1).replace("3", "5"), "s", "en"), (3, unlike, "s", "en"), (4, sums.replace("3", "8"), "s", "en")]
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(corpus(rows), benchmark).collect()} == {(1, 1), (2, 2), (4, 3)}


def test_license_phrases_and_reworded_notices(corpus, odd):
    rows = [
        (1, "Under the MIT License. mit\nlicense!", "s", "en"), (2, "see the permit license", "s", "en"),
        (3, "Permission is hereby granted, free of charge, to a person obtaining a copy of this software and\nassociated documentation files", "s", "en"),
        (4, "CC BY-NC 4.0: licensed under it", "s", "en"),
    ] + odd
    got = {r.doc_id: r for r in licenses.scan_licenses(corpus(rows)).select("row.doc_id", "*").drop("row").collect()}
    assert (got[1].places, got[1].base_labels, got[1].n_words) == ([2, 4], ["mit"], 6)
    assert (got[2].labels, got[2].score) == ([], 0.0)
    assert (got[3].base_labels, got[3].labels) == ([], ["mit"]) and 0.8 <= got[3].score < 1
    assert got[4].labels == ["cc-by", "cc-by-nc"] and got[900].n_words == 0
    assert licenses.scan_licenses(corpus([])).count() == 0


def test_license_names_tell_notices_apart(corpus):
    rows = [
        (1, "Text licensed under CC BY 4.0", "s", "en"), (2, "Text licensed under CC BY-NC 4.0", "s", "en"),
        (3, "This Source Code Form is subject to the terms of the Eclipse Public License", "s", "en"),
    ]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(corpus(rows)).select("row.doc_id", "labels").collect()}
    assert got == {1: ["cc-by"], 2: ["cc-by", "cc-by-nc"], 3: []}


def test_narrower_licenses_get_their_own_label(corpus):
    gnu = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    commons = 'This work is licensed under a <a href="x">Creative Commons Attribution{} 4.0 International License</a>.'
    cases = [
        (gnu.format("program", "Affero "), "agpl"), (gnu.format("library", "Lesser "), "lgpl"), (gnu.format("library", "Library "), "lgpl"), (gnu.format("program", ""), "gpl"),
        (commons.format(""), "cc-by"), (commons.format("-NonCommercial"), "cc-by-nc"), (commons.format("-ShareAlike"), "cc-by-sa"), (commons.format("-NoDerivatives"), "cc-by-nd"),
        (commons.format("-NonCommercial-ShareAlike"), "cc-by-nc-sa"), (commons.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd"), (commons.format("-Noncommercial-No Derivative Works"), "cc-by-nc-nd"),
        (commons.format("-Share Alike"), "cc-by-sa"), ("Photos are licensed under CC BY-NC-SA 3.0.", "cc-by,cc-by-nc-sa"),
        (commons.format("-NonCommercial") + " " + commons.format(""), "cc-by,cc-by-nc"), (gnu.format("program", "") + " " + gnu.format("library", "Lesser "), "gpl,lgpl"),
        ("We met the creative team of the commons and gave attribution under oath.", ""),
    ]
    got = licenses.scan_licenses(corpus([(k, text, "s", "en") for k, (text, _) in enumerate(cases)])).select("row.doc_id", "labels").collect()
    assert {r.doc_id: ",".join(r.labels) for r in got} == {k: labels for k, (_, labels) in enumerate(cases)}


def test_best_block_equals_trying_every_block():
    rng, words_of = random.Random(16), [c.encode() for c in "abcdefgh"]
    index = licenses.TemplateIndex({"x": "a b c d e"}, {}, 0.8, {"x": "b"})
    for _ in range(2000):
        text = [rng.choice(words_of) for _ in range(rng.randrange(40))]
        blocks = [text[i:j] for j in range(len(text) + 1) for i in range(max(0, j - 10), j)]
        shares = [len(set(block) & set(words_of[:5])) / 5 for block in blocks if b"b" in block]
        best = max(shares, default=0)
        assert index.match(text) == ({"x": best} if best >= 0.8 else {})


def test_license_notices_are_found_whatever_the_line_breaks(corpus):
    around = words(random.Random(13), 50)
    rows = [(k, f"{around}\n" + licenses.TEMPLATES[label].replace(" ", gap) + f"\n{around}", label, "en") for k, (label, gap) in enumerate((label, gap) for label in ("bsd", "isc", "mpl", "mit") for gap in (" ", "\n", "\n\n"))]
    got = licenses.scan_licenses(corpus(rows)).select("row.source", "labels", "score").collect()
    assert len(got) == 12 and all(r.labels == [r.source] and r.score == 1 for r in got)


PAGE = """<!DOCTYPE html><html><head><title>Shop</title><script>var a="<p>no</p>";</script></head><body>
<header><h2>Our site</h2></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies. They help us a lot. Please accept them all now.</p></div>
<div class="post"><h1>A &amp; B</h1><p>First  <b>para</b>graph,
with a <a href="/x">link</a>.</p><p>Short.</p><p>%s</p></div>
<div id="comments"><p>Great post! I read all of it and liked it very much indeed.</p></div>
<aside>Buy now</aside><form><label>Mail</label><input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_boilerplate_out(spark):
    long = "A long sentence about nothing much, told at length. " * 9
    pages = spark.createDataFrame([(1, PAGE % long), (2, None), (3, ""), (4, (PAGE % long)[:PAGE.index("%s")] + "cut &am"), (5, "<nav><a>x</a></nav>")], "page_id long, html string")
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(pages).select("row.page_id", "main_text").collect()}
    assert got[1] == "A & B First paragraph, with a link. Short. " + long.strip()
    assert got[2] == got[3] == got[5] == "" and got[4].endswith("Short. cut &am")


def test_main_text_outlives_missing_end_tags():
    long = "A long sentence about nothing much, told at length. " * 9
    body = f"<article><p>{long}</article>"
    for page in (
        f"<head><title>T</title><body>{body}", f"<head><title>T<body>{body}", f"<body><p hidden>gone{body}", f"<body><article><p hidden>gone<p>{long}</article>",
        f"<body><div><p hidden>gone</div>{body}", f"<body><article><ul><li hidden>gone<ul><li>gone</ul><li>{long}</ul></article>", f"<body><article><span hidden></span><p>{long}</article><script>gone",
    ):
        assert main_text.main_text(page).removeprefix("T ") == long.strip(), page
    assert main_text.main_text(f"<body><div hidden>{body}").endswith(long.strip())


def test_main_text_reads_attributes_by_name():
    long = "A long sentence about nothing much, told at length. " * 9
    for page in (
        f'<html class="no-js login"><body class="single has-sidebar"><article><p>{long}</article>', f'<body id="page" class="home search"><article><p>{long}</article>',
        f'<body><article title="The hidden life of trees"><p>{long}</article>', f'<body><article class="x hidden md:block"><p>{long}</article>',
        f'<body><article data-style="display:none" aria-hidden="false"><p>{long}</article>', f'<body><p style="color:red; display: none">gone</p><article><p>{long}</article>',
        f'<body><div HIDDEN="">gone</div><article><p aria-hidden=true>gone</p><p>{long}</article>',
    ):
        assert main_text.main_text(page) == long.strip(), page


def test_long_pages_take_linear_time():
    rng = random.Random(15)
    block = lambda: f"<div><p>{words(rng, rng.choice((3, 12, 40)))}{rng.choice('. ')}</p></div><ul class='menu'><li><a href='/x'>{words(rng, 3)}</a></li></ul>"
    pages = ["<body><div class='post'>" + "".join(block() for _ in range(n)) + "</div>" for n in (1_000, 10_000)]
    seconds = []
    for page in pages:
        began = time.process_time()
        assert main_text.main_text(page)
        seconds.append(time.process_time() - began)
    assert len(pages[1]) > 1_500_000 and seconds[1] < 30 * seconds[0]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(11)
    for _ in range(60):
        prices = [rng.uniform(-2, 2) for _ in range(7)]
        ties = [(a, a + 1, rng.random()) for a in range(6)] + [(0, 4, rng.random())]
        cost = lambda on: sum(max(0, -p) if x else max(0, p) for x, p in zip(on, prices)) + sum(c for a, b, c in ties if on[a] != on[b])
        best = min(cost([n >> k & 1 for k in range(7)]) for n in range(128))
        assert abs(cost(main_text.minimum_cut(prices, ties)) - best) < 1e-9


def test_lists_of_numbers_are_no_leaks_unless_they_are_equal(corpus, spark):
    question = "Sort these numbers in rising order: 5 3 8 1 9 2 7 4 6 11 15 12 19 14"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    table = "Rainfall in mm by month: " + " ".join(str(40 + 3 * i) for i in range(60))
    rows = [(1, table, "s", "en"), (2, f"A quiz. {question} Good luck.", "s", "en"), (3, question.replace("5 3 8", "6 3 8"), "s", "en")]
    assert {r.doc_id for r in leaks.find_leaks(corpus(rows), benchmark).collect()} == {2, 3}
