"""Quality rules, personal data, HTML, toxicity, decontamination and the language model on small rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from airtime.llm.decontamination import benchmark_leaks, without_benchmark
from airtime.llm.html_text import extract_text, page_text
from airtime.llm.private_data import added_spans, find_private_data, fit_judge, redacted, strict_spans
from airtime.llm.quality import document_quality
from airtime.llm.recurrent import gradients, initial_weights, window_logits
from airtime.llm.toxicity import fit_on_labels, toxicity_scores, without_toxic
from tests.llm.conftest import frame

SPACES = r"[^\x20\x09-\x0D]+"


def test_quality_measures_equal_a_plain_count(spark, corpus):
    rows = corpus + [(300, "a b c d a b c x\na b\n\na b\n###"), (301, "w " * 70 + "end")]
    got = {r.doc_id: r for r in document_quality(frame(spark, rows)).collect()}
    for i, text in rows:
        words = re.findall(SPACES, text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACES, x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == expected
        assert not (got[i].kept and got[i].base_failed)
    assert document_quality(frame(spark, [])).count() == 0


def test_quality_votes_drop_texts_that_pass_the_fixed_limits(spark):
    plain = lambda i, n: " ".join(f"word{(i * 7 + k) % 997}" for k in range(n)) + ".\nLast line here."
    rows = [(i, plain(i, 90 + i)) for i in range(60)]  # made-up texts
    rows += [(100 + i, plain(i, 120).replace(" ", "### ")) for i in range(6)]
    rows += [(200, plain(3, 20)), (201, "again and " * 60), (202, None)]
    got = {r.doc_id: r for r in document_quality(frame(spark, rows)).collect()}
    for i, text in rows:
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i].base_failed == (i >= 200)
        assert got[i].kept == (i < 60)


def test_private_data(spark):
    # Made up for the test; no such person, card or key exists.
    text = "Mail jo.do@mail.example.com or +1 (555) 555-0199, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25."
    kinds = [(k, text[a:b]) for k, a, b in strict_spans(text)]
    assert kinds == [
        ("email", "jo.do@mail.example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0199"),
    ]
    assert redacted(text, strict_spans(text)).startswith("Mail [email] or [phone], card [card]")
    rows = [(1, text), (2, 'the token = "568081089e370ecd730e803638840f97073fd319"'), (3, None), (3, ""), (None, "x@@y 1")]
    got = {r.doc_id: r for r in find_private_data(frame(spark, rows)).collect()}
    assert len(got[1].strict) == 4 and not got[3].spans and not got[None].spans
    assert [s.kind for s in got[2].spans] == ["secret"]


def test_private_data_without_separators_or_digits():
    # Made up for the test; no such person, number or password exists.
    judge = fit_judge()
    for text, kind, found in [
        ("please call 5551234567 today", "phone", "5551234567"),
        ("password: hunter2", "secret", "hunter2"),
        ("the password is BlueHORSE-TallTREE.", "secret", "BlueHORSE-TallTREE"),
        ("write to jane [AT] firm [DOT] com", "email", "jane [AT] firm [DOT] com"),
    ]:
        assert [(k, text[a:b]) for k, a, b in added_spans(text, [], judge)] == [(kind, found)]
    for text in ("order 5551234567 was sent", "the key question is open", "a password is required", "meet at noon"):
        assert not added_spans(text, [], judge)


def test_html_layout(spark):
    page = (
        "<title>x</title><p>One <b>two</b>\n three<p>Four&amp;<br>five<ul><li>a<li>b</ul><ol><li>x<li>y</ol>"
        "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table><pre>a  b\n  c</pre>"
        "<div style='display: none'>no</div><div>end</div><script>var a = '<p>';</script>"
    )
    assert page_text(page) == (
        "One two three\n\nFour&\nfive\n\n- a\n- b\n\n1. x\n2. y\n\nName       Qty\nApple pie  3\n\na  b\n  c\n\nend"
    )
    odd = [None, "", "<", "a < b", "<p", "</p></table>", "<div>" * 3000 + "deep", "<table>" * 300 + "t", "<!--"]
    pages = spark.createDataFrame([(k, x, "old") for k, x in enumerate(odd)], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[0] is None and got[1] == "" and got[3] == "a < b" and got[6] == "deep"


def test_html_head_without_end_tag():
    assert page_text("<head><title>t</title><h1>Hello</h1><p>Text") == "Hello\n\nText"
    assert page_text("<html><head>\n<meta charset=utf-8><style>p {}</style>\nPlain <b>text</b>") == "Plain text"
    assert page_text("<head><title>t</title></head><body>Text") == "Text"


def test_html_tables_with_missing_or_stray_parts():
    assert page_text("<table><form><tr><td>a<td>b<tr><td>c<td>d</form></table>end") == "a  b\nc  d\n\nend"
    assert page_text("<table><td>a<td>b</table>") == "a  b"
    assert page_text("<table><tbody><th>a</tbody><tbody><td>b</table>") == "a\nb"
    assert page_text("<p>x</p><table>one <b>two</b><tr>three<td>a</td><div>four</div><td>b</table>") == (
        "x\n\none twothree\nfour\n\na  b"
    )
    assert page_text("<table><caption>Title<tr><td><table><tr><td>inner</table><td>b</table>") == "Title\ninner  b"
    assert page_text("<table>" * 300 + "t") == "t"
    assert page_text("<table><tr><td>" * 3000 + "t") == "t"


def test_html_formulas_and_drawings():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
    formula += "<annotation encoding='application/x-tex'>x=\\frac12</annotation></semantics></math>"
    assert page_text(f"<p>So {formula} holds") == "So x=1/2 holds"
    drawing = "<svg><title>t</title><desc>d</desc><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>"
    assert page_text(f"<p>Map: {drawing}<p>end") == "Map: North South\n\nend"


def test_network_gradients():
    weights, random = initial_weights(3, 4, 1), np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in weights.items()}
    vectors, there = random.standard_normal((5, 6, 3)), np.arange(6) < np.array([[6], [3], [1], [6], [4]])
    labels, rows = np.array([0, 1, 1, 0, 1.0]), np.arange(30).reshape(5, 6)

    def loss():
        logits = window_logits(weights, vectors.reshape(-1, 3), rows, there)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, slope in gradients(weights, vectors, there, labels).items():
        at = tuple(random.integers(0, n) for n in weights[name].shape)
        old = weights[name][at]
        weights[name][at] = old + 1e-3
        up = loss()
        weights[name][at] = old - 1e-3
        assert slope[at] == pytest.approx((up - loss()) / 2e-3, abs=2e-3), name
        weights[name][at] = old


def test_toxicity_on_held_out_rows(spark):
    # Invented texts; "grobian" in any form marks the toxic ones.
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdeilnorst"), 5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = list(random.choice(words, random.integers(1, 80)))
        if i % 4 == 0:
            text.insert(random.integers(0, len(text)), "grobian" + str(random.choice(["", "e", "isch", "en."])))
        rows.append((i, " ".join(text)))
    docs = frame(spark, rows + [(None, None), (1000, ""), (1001, "tono " * 30_000)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = fit_on_labels(docs, labels)
    got = {r.doc_id: r.toxicity_score for r in toxicity_scores(docs, model).collect()}
    right = [(got[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert got[None] == got[1000] < 0.3 and got[1001] < 0.3
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert without_toxic(docs, labels.where("toxic = 0")).count() == docs.count()


def test_decontamination_finds_changed_numbers_and_names(spark):
    item = "When Anna has 3 apples and Anna buys 5 more apples for 20 dollars, how many apples does Anna own now?"
    changed = item.replace("Anna", "Bela").replace("3", "17").replace("20 dollars", "9 euros")
    mixed = changed.replace("and Bela", "and Cleo")
    rows = [(1, f"Some words before it. {item} And after."), (2, f"so {changed}"), (3, f"so {mixed}"), (4, "apples " * 50)]
    docs = frame(spark, rows + [(5, None), (6, ""), (None, item), (1, rows[0][1])])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7), (None, 7)}
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 6}
    assert without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_decontamination_finds_values_of_another_length(spark):
    item = "When Anna has 3 apples and Anna buys 5 more apples for 20 dollars, how many apples does Anna own now?"
    longer = "A farmer walks to the old market with a cart full of ripe pears and sells 5 of them to every guest who "
    longer += "asks for some before the bell of the church rings and all go home"
    changes = [("5", "2.5"), ("5", "1,200"), ("Anna", "Mary Ann")]
    rows = [(k, f"So. {item.replace(*change)}") for k, change in enumerate(changes)]
    rows.append((3, longer.replace("5", "five hundred and two")))
    # Another name in one of its places makes it another question.
    rows.append((4, rows[0][1].replace("and Anna", "and Mary Ann")))
    benchmark = spark.createDataFrame([(7, item), (8, longer)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.at_word for r in benchmark_leaks(frame(spark, rows), benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7), (2, 7), (3, 8)} and found[0, 7] == 1


def test_decontamination_finds_short_questions_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "Who wrote the play about Hamlet of Denmark?"), (3, "?"), (4, "")]
    rows = [
        (1, "Quiz. What is the capital of France? Paris."),
        (2, "Question: Who wrote the play about Hamlet of Denmark? ?"),
        (3, "What is the capital of Spain?"),
        (4, "What is the capital"),
        (5, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = benchmark_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.at_word) for r in found) == [(1, 1, 1), (2, 2, 1)]
    assert {r.doc_id for r in without_benchmark(frame(spark, rows), benchmark).collect()} == {3, 4, 5}


def test_pages_follow_visibility_rules_and_spans():
    assert page_text("<style>.x, p.y{display:none} @media print{.z{display:none}}</style><p class='a x'>no<p class=y>no<p class=z>yes") == "yes"
    assert page_text("<dialog>no</dialog><p style='display:\nnone'>no</p><details><summary>more</summary>no</details>") == "more"
    assert page_text("<ol start=5><li>five<li value=9>nine<li>ten</ol>") == "5. five\n9. nine\n10. ten"
    assert page_text("<select><option>One<option>Two</select><input type=submit value=Send>") == "One Two Send"
    table = "<table><tr><td rowspan=2>A<td>B<td>C<tr><td>D<td>E<tr><td>F<td>G<td>H</table>"
    assert page_text(table) == "A  B  C\n   D  E\nF  G  H"
    assert page_text("<p title=it's>one</p> isn't <a href=\"x>two</a> 1 <b") == "one\n\nisn't two 1 <b"


def test_long_odd_texts_take_time_in_proportion_to_their_length():
    judge, started = fit_judge(), time.process_time()
    for page in ("<a " * 100_000, "<div>" * 50_000, "<p><button>" + "<div>" * 50_000, "<ul><li>" * 20_000):
        page_text(page)
    for text in ("1" * 200_000, "a" * 200_000 + " at noon", "key" + ":" * 100_000, "555-123-4567 " * 10_000):
        added_spans(text, strict_spans(text), judge)
    assert time.process_time() - started < 30  # some 5 s; minutes if it grew with the square


def test_strict_spans_equal_a_plain_search():
    kinds = {  # written out once more, without shortcuts
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(x) <= 255 for x in found.split("."))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, digits: 8 <= digits <= 15),
    }
    pick = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "12", "255", "300", "1.2", "+", " ", "(7) ", "-"]
    for _ in range(5000):
        text = "".join(pick.choices(pieces, k=14))
        expected = [
            (kind, *m.span())
            for kind, (pattern, right) in kinds.items()
            for m in re.finditer(pattern, text)
            if right(m.group(), len(re.findall("[0-9]", m.group())))
        ]
        assert [span for span in strict_spans(text) if span[0] != "card"] == expected
