"""Main text of web pages; the pages are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

from debtlens.llm import main_text as M

LONG = " ".join(["These words belong to a paragraph of some length,"] * 4) + " the end."


def test_article_without_the_rest():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{x:y}}</style><script>var t="</p>";</script></head><body>
    <header><h1>The site</h1></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><div class="ad">Buy this!</div>
    <article><header><h1>Head&shy;line &amp;c</h1></header><p>Short.</p><p><b>{LONG}<br>next&nbsp;line<p>One   two
    three</p><!-- <p>no</p> --><div class="cookie-notice">{LONG}</div><p>Last</p>
    <section id="comments"><p>{LONG}</p></section></article><aside>{LONG}</aside>
    <form><p>Your name</p></form><footer>&copy; nobody</footer></body>"""
    assert M.main_text(page) == f"Head­line &c\n\nShort.\n\n{LONG} next line\n\nOne two three\n\nLast"


def test_page_without_an_article_element():
    page = f"<body><div class=menu>Home News</div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div id=footer>{LONG}</div>"
    assert M.main_text(page) == f"{LONG}\n\nShort.\n\n{LONG}"


def test_names_around_the_article_do_not_count():
    for outer in ('<body class="has-sidebar">', '<body><div class="custom-header">', '<body><div id="page" class="comments-open">'):
        page = f"<html class=search>{outer}<div class=menu>Home News</div><article><p>{LONG}</p></article><div class=sidebar>{LONG}</div>"
        assert M.main_text(page) == LONG
    page = f"<body><article><p>{LONG} {LONG}</p></article><div class=related><article><p>{LONG}</p></article></div>"
    assert M.main_text(page) == f"{LONG} {LONG}"
    page = f"<body><div class=comments-open><div class=post><p>{LONG}</p></div><div class=comment>{LONG}</div></div>"
    assert M.main_text(page) == LONG


def test_short_lists_stay_in_their_text():
    items = ["Two eggs", "Some flour", "A little salt", "Cold milk"]
    page = f"<div><p>{LONG}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{LONG}</p></div>"
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li><li><a href=c>More</a></li></ul>"
    assert M.main_text(f"<body>{menu}{page}") == "\n\n".join([LONG, *items, LONG])


def test_broken_pages():
    assert M.main_text("") == "" and M.main_text("<") == "" and M.main_text("<article><p>a < b</p") == "a < b"
    assert M.main_text("<article><p>whole</p><div class='x") == "whole"
    assert M.main_text("<script>never closed <p>x") == ""
    deep = "<div>" * 3000 + f"<article><p>{LONG}</p>"
    assert M.main_text(deep) == LONG


def cost(labels: tuple[bool, ...], weights: list[int], edges: list[tuple[int, int, int]]) -> int:
    apart = sum(abs(w) for w, content in zip(weights, labels, strict=True) if content != (w > 0) and w)
    return apart + sum(c for a, b, c in edges if labels[a] != labels[b])


def test_the_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 8)
        weights = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 4)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        best = min(cost(labels, weights, edges) for labels in product((False, True), repeat=n))
        assert cost(tuple(M.cheapest_cut(weights, edges)), weights, edges) == best


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", f"<article><p>{LONG}</p></article>"), (3, "u", "<p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as page")
    found = M.page_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"] and found.count() == 5
    assert {(r.page_id, r.text, r.n_chars) for r in found.collect() if r.text} == {(3, LONG, len(LONG))}
    assert M.page_texts(pages.limit(0)).count() == 0
