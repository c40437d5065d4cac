"""Main text of pages, nearest vectors and pseudonyms, on small and odd rows made up for the tests."""

from __future__ import annotations

import datetime
import re
import time

import numpy as np
import pytest
from odd_rows import TEXTS, documents
from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm import main_text, neighbours, pseudonyms

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body class="has-sidebar">
<header class=top><h1>Site name</h1><a href=/>Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
<div class="cookie-notice">We use cookies, and that is what we do with them on this page for all of you who read it.</div>
<main><article><header><h1>The &eacute;nd</h1></header><p>One<br>two  and&nbsp;three</p><p>Short.</p>
<form><label>Mail</label><input></form><div class="ad">Buy it</div><p>See <a href="q">this page about it</a>.</p>
<script>if (a < b) { "</p>" }</script></article>
<section id="comments"><p>It was the best of all that I have read, and I will be there for the next of them.</p></section></main>
<aside><p>More</p></aside><footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_marked_up_page():
    assert main_text.main_text(PAGE) == "The énd\nOne two and three\nShort.\nSee this page about it."


def test_short_blocks_follow_their_neighbours():
    long = "It was the stone in the river that they had been looking for all of the day, and it was there."
    page = f"<div><a href=x>All links</a></div><p>Lost.</p><div><a href=x>More links</a></div><p>{long}</p><p>Yes.</p><p>{long}</p>"
    assert main_text.main_text(page) == f"{long}\nYes.\n{long}"


LONG_TEXT = "It was the stone in the river that they had been looking for all of the day, and it was there when they came back to it."


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div id="page" class="no-ads"', "form action=/", 'div class="sidebar-layout"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrapper_around_the_page_keeps_its_text(wrapper, inner):
    ad = "<div class=ad><p>Buy it now, as it is the best of all that you can have in this or in the next of the years.</p></div>"
    body = f"<nav><a href=x>Home</a></nav><{inner}><p>{LONG_TEXT}</p>{ad}<p>{LONG_TEXT}</p></{inner}>"
    assert main_text.main_text(f"<body><{wrapper}>{body}</{wrapper.split()[0]}></body>") == f"{LONG_TEXT}\n{LONG_TEXT}"


@pytest.mark.parametrize("start", ["<body>", "<div>", "<p>", "<b>So</b> ", ""])
def test_head_without_closing_tag(start):
    page = f"<html><head><meta charset=utf-8><title>Title</title><style>p{{}}</style>\n{start}{LONG_TEXT}<p>{LONG_TEXT}"
    assert main_text.main_text(page) == f"{'So ' if 'So' in start else ''}{LONG_TEXT}\n{LONG_TEXT}"


@pytest.mark.parametrize(
    "text",
    [
        "Река медленно текла мимо старого города, и люди каждый вечер выходили на берег смотреть на воду.",
        "Rzeka płynęła powoli obok starego miasta, a ludzie każdego wieczoru wychodzili na brzeg i patrzyli na wodę.",
        "河水缓缓流过古老的城市，人们每天傍晚都会走到岸边，看着水面上的灯光慢慢亮起来。",
        "total = add(total, price[row] * amount[row]); " * 8,
    ],
)
def test_text_without_known_stop_words(text):
    page = f"<nav><a href=x>A</a></nav><div><a href=x>{text}</a></div><div>{f'<p>{text}</p>' * 3}</div><div class=cookies>{LONG_TEXT}</div>"
    assert main_text.main_text(page) == "\n".join([text.strip()] * 3)


def test_long_block_without_stop_words_follows_its_neighbours():
    code = ("total = add(total, price[row] * amount[row]); " * 5).strip()
    page = f"<p>{LONG_TEXT}</p><p>{LONG_TEXT}</p><pre>{code}</pre><p>{LONG_TEXT}</p><p>{LONG_TEXT}</p>"
    assert main_text.main_text(page).split("\n") == [LONG_TEXT, LONG_TEXT, code, LONG_TEXT, LONG_TEXT]


def test_comments_stay_out_however_long():
    comments = f"<section id=comments>{f'<article><p>{LONG_TEXT}</p></article>' * 9}</section>"
    assert main_text.main_text(f"<div><p>{LONG_TEXT}</p><p>{LONG_TEXT}</p></div>{comments}") == f"{LONG_TEXT}\n{LONG_TEXT}"


def test_links_inside_an_article_stay():
    items = "<li><a href=a>First part</a></li><li><a href=b>Second part</a></li>"
    page = f"<nav><a href=/>Home</a></nav><article><h1><a href=x>The headline</a></h1><p>{LONG_TEXT}</p><ul>{items}</ul><p><a href=y>{LONG_TEXT}</a></p></article><div><a href=z>More</a></div>"
    assert main_text.main_text(page).split("\n") == ["The headline", LONG_TEXT, "First part", "Second part", LONG_TEXT]


@pytest.mark.parametrize(
    ("name", "stays"),
    [("market-share", True), ("related-work", True), ("reply-rates", True), ("share", False), ("share-buttons", False), ("related-posts", False), ("comment-list", False), ("google-ads", False)],
)
def test_names_of_elements(name, stays):
    page = f"<div><p>{LONG_TEXT}</p><section class='{name}'><p>{LONG_TEXT}</p></section><p>{LONG_TEXT}</p></div>"
    assert main_text.main_text(page).count(LONG_TEXT) == 2 + stays


def test_page_of_short_paragraphs():
    page = "<nav><a href=/>Home</a></nav><div>{}</div><footer>2024</footer>"
    assert main_text.main_text(page.format("<p>It rained.</p><p>We stayed in.</p>")) == "It rained.\nWe stayed in."
    assert main_text.main_text(page.format("<p>Home page</p>")) == ""


@pytest.mark.parametrize("part", ["<a ", '<a "', '<a b="', "</ ", "<!", "<div class=ad>x", "<b class=ad>x</i>", "<div></p></section>"])
def test_malformed_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8  # far less, but for a busy machine; with rescans it was over an hour


def test_pages_of_any_kind(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<div " * 3000), (6, "u", "<!-- open"), (1, "u", PAGE)]
    pages = spark.createDataFrame([(*row, 0) for row in rows], "page_id bigint, url string, html string, text int")
    got = main_text.extract_main_text(pages).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[700:900] = points[5]  # one vector two hundred times
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(9000, None, 0), (9100, [0.0] * 16, 0), (9200, [float("nan")] * 16, 0), (9300, [None] * 16, 0), rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cell int").repartition(4)
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 100))
    hits = 0
    for query, found in got.items():
        away = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(points)), away)) if i != query][:10]
        hits += len(set(order) & {i for _, i, _ in found})
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        assert [score for _, _, score in found] == pytest.approx([away[i] for _, i, _ in found])
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, i, _ in got[700]] == [5, *range(701, 710)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def _pseudonyms(spark, texts, key="test key"):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r["text"] for r in pseudonyms.pseudonymise(docs, key).collect()]


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-0113", "192.0.2.77", "2024-02-29", "31.12.1999", "jo.doe7@example.com"]
    alone = _pseudonyms(spark, values)
    together = _pseudonyms(spark, [f"Say {' and '.join(values)}."])[0]
    assert together == f"Say {' and '.join(alone)}."
    assert all(a != b for a, b in zip(alone, values, strict=True))
    for a, b in zip(alone, values, strict=True):
        if "192." not in b:
            assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", a.split("@")[0])) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", b.split("@")[0]))
    assert _luhn(alone[0]) and alone[0].replace(" ", "") == alone[1]
    assert all(int(part) < 256 for part in alone[3].split("."))
    datetime.date.fromisoformat(alone[4])
    assert _pseudonyms(spark, values, "another key") != alone


def test_what_is_not_valid_stays(spark):
    texts = ["4111111111111112", "300.1.2.3", "2023-02-30", "version 1.2.3", "in 1999 or 12345", "", None, "a @ b"]
    assert _pseudonyms(spark, texts) == texts


def test_dates_of_one_shape_have_different_pseudonyms(spark):
    start = datetime.date(1990, 1, 1)
    days = [start + datetime.timedelta(n) for n in range(3000)]
    for forms in (["%d/%m/%Y", "%m/%d/%Y"], ["%Y-%m-%d"], ["%d.%m.%Y"]):
        values = sorted({day.strftime(form) for day in days for form in forms})
        others = _pseudonyms(spark, values)
        assert len(set(others)) == len(values)
        for other in others:
            assert any(_is_date(other, form) for form in forms), other


def test_late_days_are_permuted(spark):
    days = spark.sql("select explode(sequence(date'1800-01-01', date'2199-12-31')) day").where("day(day) > 12")
    moved = days.select("day", pseudonyms.permuted_late_day(F.col("day"), "k").alias("x"))
    assert moved.join(days.select(F.col("day").alias("x")), "x").select("x").distinct().count() == days.count() == 9 * 9833


def _is_date(text: str, form: str) -> bool:
    try:
        return datetime.datetime.strptime(text, form).strftime(form) == text
    except ValueError:
        return False


def test_numbers_and_texts_are_permuted(spark):
    days = spark.range(189 * 773).select(pseudonyms.permuted_number(F.col("id"), (189, 773), "k").alias("x"))
    assert days.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first() == (189 * 773, 0, 189 * 773 - 1)
    texts = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("x"))
    assert texts.distinct().count() == 1000


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs = documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 1)], "doc_id bigint, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    copies = {2, 1, 7, 8, 9, 4, 5}  # of these groups of copies and near copies, one document each stays
    assert ids - copies == {i for i, _ in TEXTS} - copies
    assert len(ids & {1, 4, 5}) == 1 and len(ids & {7, 8, 9}) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == ids
