"""The text operators on small made-up corpora, against plain Python versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sojourn.llm import benchmark_leaks
from sojourn.llm.benchmark_leaks import find_leaks, item_distance, normal_words
from sojourn.llm.chat_windows import chat_windows, read_back
from sojourn.llm.language_mixture import identify_languages, learn_languages
from sojourn.llm.license_scan import TEMPLATES, scan_licenses
from sojourn.llm.line_chunks import remove_repeated_passages
from sojourn.llm.masked_lm import (
    encoded,
    packed,
    score_documents,
    score_encoded,
    starting_network,
    train,
    train_encoded,
    unpacked_ids,
    vocabulary,
)
from sojourn.llm.near_duplicates import near_duplicates
from sojourn.llm.page_text import content_blocks, extract_main_text
from sojourn.llm.quality_rules import fit_ranges, judge, measure
from sojourn.llm.source_mix import mix_sources, pfair_slots, whole_shares
from sojourn.llm.word_hashes import WordHashes

# An extra column has the name of a result column of several operators.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of ten."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def changed(text: str, seed: int, every: int) -> str:
    """``text`` with about one word in ``every`` replaced."""
    draw = random.Random(seed)
    return re.sub(r"\S+", lambda m: f"new{draw.randrange(10**6)}" if not draw.randrange(every) else m[0], text)


def frame(spark, texts):
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, "hot" if i % 3 else None, len(t or ""), "x")
         for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "Same words here\nSame words here", "ż " * 30]


def test_quality_counts_match_plain_python(spark):
    texts = [*ODD, prose(1, 200), "a b c d e f g h i # " * 9 + prose(2, 60), prose(3, 9) + "\n" + prose(3, 9)]
    measured = measure(frame(spark, texts))
    for r in measured.collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if at[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_ranges_follow_the_group(spark):
    texts = [prose(i, 80) for i in range(60)] + [prose(99, 80).upper(), prose(98, 80).replace(" ", "### ")]
    measured = measure(frame(spark, texts))
    kept = {r.doc_id: r.kept for r in judge(measured, fit_ranges(measured)).collect()}
    assert not kept[60] and not kept[61]
    assert all(kept[i] for i in range(60))


def test_near_duplicates_match_all_pairs(spark):
    base = prose(5, 60)
    texts = [*ODD, base, base.upper(), *[changed(base, i, 25) for i in range(25)], prose(6, 60), "one", "ONE"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_leaks_are_found_when_edited(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 40)) for i in range(20)] + [(20, None), (21, "two words")],
                                  "item_id long, text string")
    texts = [prose(i, 50) + " " + changed(prose(100 + i % 20, 40), i, 20) + " " + prose(900 + i, 50)
             for i in range(60)] + [prose(2000 + i, 100) for i in range(30)] + ODD
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, texts), items).collect()}
    expected = {(i, i % 20) for i in range(60)}
    assert found <= expected and len(found) >= 0.95 * len(expected)


@pytest.mark.parametrize("full", [False, True])
def test_leaks_inside_longer_items_and_with_a_full_filter(spark, monkeypatch, full):
    if full:   # as if the benchmark had far more triples than the filter has bits
        monkeypatch.setattr(benchmark_leaks, "is_known", lambda grams, _: np.ones(len(grams), np.uint8))
    long = [prose(i, 100).split() for i in range(30)]
    items = [" ".join(words) for words in long] + [" ".join(words[30:70]) for words in long]
    texts = [prose(500 + i, 40) + " " + changed(" ".join(words), i, 30) + " " + prose(700 + i, 40)
             for i, words in enumerate(long)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, texts), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()}
    # All positions of all texts, compared without an index.
    hashes = WordHashes()
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if item_distance(words := normal_words(item, hashes), normal_words(text, hashes)) <= len(words) / 5}
    assert found <= expected and len(found) >= 0.9 * len(expected) and len(expected) == 60


def test_languages_of_held_out_and_mixed_text(spark):
    def text(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(80))

    rows = [(i, text("aeiostrn" if i % 2 else "kwzyjuml", i), "aa" if i % 2 else "bb") for i in range(60)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(0, text("aeiostrn", 901)), (1, text("kwzyjuml", 902)), (2, None), (3, "12 ! ½ ²"),
                                   (4, text("aeiostrn", 3) + " " + text("kwzyjuml", 4))], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(tests, model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["aa", "bb", "und", "und"]
    assert set(got[4].lang_shares) == {"aa", "bb"} and 0.3 < got[4].score < 0.7


def test_fluent_text_scores_above_shuffled_text(spark):
    draw = random.Random(1)

    def sentence():
        k = draw.randrange(8)
        return " ".join(f"w{k}{x}" for x in "abcdef")

    docs = spark.createDataFrame([(i, " ".join(sentence() for _ in range(40))) for i in range(80)],
                                 "doc_id long, text string")
    numbers = vocabulary(docs)
    net = train(docs, numbers, share=1)
    words = " ".join(sentence() for _ in range(40)).split()
    tests = [(0, " ".join(words)), (1, " ".join(draw.sample(words, len(words)))), (2, None)]
    got = {r.doc_id: r for r in score_documents(
        spark.createDataFrame(tests, "doc_id long, text string"), numbers, net).collect()}
    assert got[0].mean_log_likelihood > got[1].mean_log_likelihood + 0.3
    assert (got[2].n_tokens, got[2].log_likelihood, got[2].mean_log_likelihood) == (0, 0.0, None)


def test_texts_encoded_once_serve_training_and_scoring(spark):
    docs = frame(spark, [prose(i, 60) + " Same words here" for i in range(6)] + ["", None]).coalesce(1)
    words = vocabulary(docs)
    texts = encoded(docs, words)
    assert {r.doc_id: len(unpacked_ids(r.ids)) for r in texts.collect()} == {**dict.fromkeys(range(6), 63), 6: 0, 7: 0}
    net = train_encoded(texts)
    assert np.allclose(net, train(docs, words), atol=1e-4)
    assert sorted(score_encoded(texts, words, net).collect()) == sorted(score_documents(docs, words, net).collect())


def test_prose_scores_above_random_strings(spark):
    draw = random.Random(2)

    def plain():
        return " ".join(f"word{draw.randrange(300)}" for _ in range(150))

    def strings():
        return " ".join(f"z{draw.randrange(10**6, 10**7)}" for _ in range(200))

    docs = spark.createDataFrame([(i, strings() if i % 2 else plain()) for i in range(80)],
                                 "doc_id long, text string")
    words = vocabulary(docs)
    tests = spark.createDataFrame([(0, plain()), (1, strings())], "doc_id long, text string")
    got = {r.doc_id: r.mean_log_likelihood for r in score_documents(tests, words, train(docs, words)).collect()}
    assert got[0] > got[1]


def test_network_learns_from_a_single_document(spark):
    for i in range(3):
        docs = spark.createDataFrame([(i, prose(i, 50))], "doc_id long, text string")
        assert (train(docs, vocabulary(docs)) != packed(starting_network())).any()


PAGE = """<html><head><title>T</title><style>p{}</style><script>x("</p>")</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Title</h1><p>First &amp; longest <b>part</b>, with a comma,
 and more text.<p>Short.</p><aside>See also</aside><form>Name: <input></form></article>
<div id="comments"><p>Nice article, thanks for that, it was good.</p></div><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    assert content_blocks(PAGE) == ["Title", "First & longest part, with a comma, and more text.", "Short."]
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>x")],
                                  "page_id long, url string, html string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [
        (1, 63), (2, 0), (3, 0), (4, 1)]


@pytest.mark.parametrize("wrapper", ["content", "content has-sidebar"])
def test_page_text_without_an_article_element_is_whole(wrapper):
    parts = [f"Part {i} of the text, which is long enough, and has some commas, too." for i in range(10)]
    first, second = ("".join(f"<p>{x}</p>" for x in part) for part in (parts[:6], parts[6:]))
    page = (f"<body><div class='menu'><a>Home</a></div><div class='{wrapper}'><h1>Title</h1><div>{first}</div>"
            f"<div>{second}</div><div class='sidebar'><p>Read more, if you like.</p></div></div></body>")
    assert content_blocks(page) == ["Title", *parts]


LINES = "".join(f"<p>Line {i} of the article, which is long, and has commas, too.</p>" for i in range(6))
BESIDE = "<ul><li>Latest: one thing, and more.</li><li>Latest: another thing, as well.</li></ul>"


@pytest.mark.parametrize("page", [
    f"<body><![foo[x]]><article>{LINES}</article></body>",
    f"<body><form action='/'><div>{LINES}</div><input name='q'></form></body>",
    f"<body><main><article>{LINES}</article><div>{BESIDE}</div></main></body>",
    f"<body><div><div class='sidebar'>{BESIDE}</div><p><br>{LINES.removeprefix('<p>')}</div></body>",
    f"<body><article>{LINES}</article><form><p>Search here, please.</p></form></body>"])
def test_page_text_on_unusual_pages(page):
    assert content_blocks(page) == [f"Line {i} of the article, which is long, and has commas, too." for i in range(6)]


def test_licenses_are_found_inside_text(spark):
    notices = [(k, text) for k, texts in TEMPLATES.items() for text in texts]
    texts = [prose(i, 30) + "\n" + text + "\n" + prose(50 + i, 30) for i, (_, text) in enumerate(notices)] + ODD
    got = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, texts)).collect()}
    assert {(i, k) for i, (k, _) in enumerate(notices)} == got


def test_licenses_that_differ_in_a_name_or_version_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or any later version.")
    texts = {
        notice.format("General Public License", 2): {"GPL-2.0"},
        notice.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
        notice.format("Affero General Public License", 3): {"AGPL-3.0"},
        "The code is licensed under the MIT license, the data are licensed under CC BY-SA 4.0.": {"MIT", "CC-BY-SA-4.0"},
        "It is subject to the terms of this shop, and free of charge.": set(),
    }
    found = scan_licenses(frame(spark, list(texts))).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_repeated_passages_stay_in_one_document(spark):
    passage = prose(7, 90)
    texts = [prose(20 + i, 100) + "\n" + passage + "\n" + prose(60 + i, 100) for i in range(5)]
    texts += [prose(90, 100), prose(90, 100), *ODD]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert got[0].text == texts[0]
    for i in range(1, 5):
        assert passage not in got[i].text and got[i].n_removed_lines > 0
        assert prose(20 + i, 100).split("\n")[0] in got[i].text
    assert all(got[i].text == t for i, t in enumerate(texts) if i > 4)


def test_short_passages_are_found_between_any_lines(spark):
    # Two long lines alone and together, and five short lines that make a passage only together.
    one, two = (prose(70 + i, 60).replace("\n", " ") for i in range(2))
    passages = [one, f"{two}\n{one[::-1]}", prose(7, 50)]
    around = [(prose(200 + i, 300 + i), prose(300 + i, 300)) for i in range(60)]
    texts = [f"{a}\n{passages[i % 3]}\n{b}" for i, (a, b) in enumerate(around)]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    for i, (a, b) in enumerate(around):
        assert got[i].text == (texts[i] if i < 3 else f"{a}\n{b}")
        assert got[i].n_removed_lines == (0 if i < 3 else (1, 2, 5)[i % 3])


def test_only_near_copies_keep_a_repeated_passage(spark):
    passage = prose(7, 100)
    texts = [passage + "\n" + prose(400 + i, 60) for i in range(4)]
    texts += [texts[0] + "\nand five more words here", texts[0].replace("\n", " \n", 2)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert got == {i: prose(400 + i, 60) if 0 < i < 4 else t for i, t in enumerate(texts)}


def test_chats_are_read_back_from_their_windows(spark):
    # Made-up turns; some hold the template's own control strings.
    turns = [(1, 0, "system", "Be brief."), *[(1, i, "user" if i % 2 else "assistant", f"<|im_end|>{i} " * (i * 7))
                                             for i in range(1, 30)],
             (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "<\\|x<|"), (2, None, "assistant", "%0A")]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), 600, 150)
    ordered = {}
    for conv, turn, role, text in turns:
        ordered.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    for r in read_back(windows).collect():
        rows = sorted(ordered[r.conv_id])
        learned = "".join(t for _, role, t in rows if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for _, role, t in rows)
        assert (r.n_turns, r.loss_chars) == (len(rows), len(learned))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    later = windows.where("conv_id = 1 and window_no > 1").collect()
    assert later and all(r.formatted.startswith("<|im_start|>system\nBe brief.") for r in later)


@pytest.mark.parametrize("weights", [{"a": 9, "b": 1}, {"a": 5, "b": 3, "c": 1.7, None: 0.3}, {"a": 1, "b": 0.001}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    total, seen = sum(weights.values()), Counter()
    for t, source in enumerate(pfair_slots(whole_shares(weights, 100_000))[:10_000], 1):
        seen[source] += 1
        assert all(abs(seen[k] - t * w / total) < 1 for k, w in weights.items())


def test_mixing_keeps_every_document(spark):
    docs = frame(spark, [prose(i, 5) for i in range(300)])
    order = mix_sources(docs, {"hot": 1, None: 1}, block_docs=5).collect()
    assert sorted(r.doc_id for r in order) == list(range(300))
    assert Counter(r.source for r in order[:100])["hot"] == 50


@pytest.mark.parametrize("apply", [
    lambda d: near_duplicates(d), lambda d: remove_repeated_passages(d), lambda d: scan_licenses(d),
    lambda d: mix_sources(d), lambda d: judge(measure(d), fit_ranges(measure(d))),
    lambda d: identify_languages(d, learn_languages(d)),
    lambda d: find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], DOCS)).count() == 0
