"""Page texts: what a site repeats goes, what its articles say stays."""

from __future__ import annotations

import pytest

from deliveryaudit.llm.site_templates import main_text, page_blocks

SCHEMA = "page_id long, url string, html string"


def _texts(spark, pages):
    rows = [(i, "https://food.example/p", page) for i, page in enumerate(pages)]
    return [r["text"] for r in sorted(main_text(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["page_id"])]


@pytest.mark.parametrize("heading", ["<h2>{}</h2>", "<h2 class='title'>{}</h2>", "<div class='head'><h2>{}</h2></div>"])
@pytest.mark.parametrize("frame", ["article", "div class='entry'"])
def test_headings_that_recur_in_articles_stay(spark, heading, frame):
    def page(k):
        return (f"<body><{frame}><h1>Dish {k}</h1>{heading.format('Ingredients')}<ul><li>{k} eggs<li>salt</ul>"
                f"{heading.format('Method')}<p>Boil for {k} minutes.</p></{frame.split()[0]}></body>")

    assert _texts(spark, map(page, range(12))) == [f"Dish {k}\nIngredients\n{k} eggs\nsalt\nMethod\nBoil for {k} minutes." for k in range(12)]


@pytest.mark.parametrize("n", [3, 12])
def test_repeated_box_goes_without_a_telling_name(spark, n):
    def page(k):
        box = "<div class='x1'><h3>Before you leave</h3><p>We answer letters on Mondays.</p></div>"
        return f"<body><div class='c'><p>Story {k} begins.</p>{box}<p>Story {k} ends.</p></div><table><tr><td>All rights kept</table></body>"

    assert _texts(spark, map(page, range(n))) == [f"Story {k} begins.\nStory {k} ends." for k in range(n)]


@pytest.mark.parametrize("part", ["<h2 id='social'>Social effects</h2>", "<h2 id='search'>Social effects</h2>", "<p><span class='notice'>Social effects</span></p>",
                                  "<section id='related'><p>Social effects</p></section>", "<p class='share'>Social effects</p>"])
def test_names_cut_containers_only(part):
    page = f"<body><article><p>One</p>{part}<div class='share'>Send</div><p>Two</p></article></body>"
    assert [text for _, text, noise, _ in page_blocks(page) if not noise] == ["One", "Social effects", "Two"]


def test_adverts_that_change_with_every_page_go_by_name(spark):
    pages = [f"<body><div class='ad'>Buy {k}</div><article><p>Text {k}</p></article><footer>{k} visitors</footer></body>" for k in range(5)]
    assert _texts(spark, pages) == [f"Text {k}" for k in range(5)]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (2, "", ""), (None, "no url", "<p>A &lt; B"), (4, "http://h/", "x" * 300_000), (5, "http://h/", "<" * 3000)]
    got = sorted((tuple(r) for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert [(r[0], r[3]) for r in got] == [(1, 0), (2, 0), (2, 0), (4, 300_000), (5, 3000), (None, 5)]
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
