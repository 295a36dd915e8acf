"""Main texts of pages: what counts on a site remove, what markup removes, and what stays."""

import pytest

from seriesflow.llm.page_text import main_texts, parse

COLUMNS = "page_id long, url string, html string, text string"


def found(spark, pages, **options):
    df = spark.createDataFrame([(i, url, source, "x") for i, (url, source) in enumerate(pages)], COLUMNS).repartition(3)
    return {r.page_id: r for r in main_texts(df, **options).collect()}


# Made-up pages: parts of each site without any telling name, and pages with telling names only.
def plain_page(site, i):
    return (f"http://{site}/{i}", f"<body><div><i>{site}</i> all rights</div><div><p>Story {i} of the <b>day.<p>Its end &amp; more {i}.</div><div>Call us</div></body>")


def test_counts_remove_what_a_site_repeats(spark):
    pages = [plain_page("a.example", i) for i in range(6)] + [plain_page("b.example", i) for i in range(4)] + [plain_page("b.example", 0)] * 3
    rows = found(spark, pages)
    assert [rows[i].text for i in range(6)] == [f"Story {i} of the day. Its end & more {i}." for i in range(6)]
    assert all(rows[i].n_template == 2 for i in range(6))
    assert rows[6].text == "b.example all rights Story 0 of the day. Its end & more 0. Call us"
    assert len(rows) == len(pages)


def test_counts_find_menus_that_change(spark):
    menu = lambda i: "<nav><ul>" + "".join(f"<li><a href=/{k}>Link {k}</a></li>" for k in range(i, i + 3)) + "</ul></nav>"
    pages = [("http://c.example/", f"<body>{menu(i)}<div class='box{i}'>Offer {i}</div><article><h1>Title {i}</h1><p>{'Long text. ' * 9}</p></article></body>") for i in range(5)]
    rows = found(spark, pages, by_markup=False)
    assert [rows[i].text for i in range(5)] == [f"Title {i} " + " ".join(["Long text."] * 9) for i in range(5)]
    assert found(spark, pages[:2], by_markup=False)[0].text.startswith("Link 0 Link 1 Link 2 Offer 0 Title 0")
    assert found(spark, pages[:2])[0].text.startswith("Title 0 Long")


def test_repeated_passages_of_articles_stay(spark):
    licence = "<p>Free to share with credit.</p>"
    pages = [("http://d.example/", f"<article><p>{'Part one. ' * i}</p><div>Get our app</div>{licence}<p>{'Part two. ' * 5}</p></article>") for i in range(1, 8)]
    rows = found(spark, pages)
    assert rows[0].text == "Part one. Free to share with credit. " + " ".join(["Part two."] * 5)
    copies = [("http://e.example/", f"<nav>{i}</nav><article><div><p>One</p></div><div>Two</div><div>Three</div></article>") for i in range(9)]
    assert {r.text for r in found(spark, copies).values()} == {"One Two Three"}


@pytest.mark.parametrize(
    "source,text",
    [
        ("", ""),
        ("no markup &lt;b&gt; a < b", "no markup <b> a < b"),
        ("<main>a\n\t b<br>c<span>d</span>e</main><div>no</div>", "a b cde"),
        ("<article>a<!-- <p>b --><script>'</p>'</script><style>c", "a"),
        ("<article><p title='a > b'>x<div class='ad-slot'>buy</div>y<form>mail</form></p></i></article><section id=comments><article>me too</article></section>", "x y"),
        ("<ARTICLE><table><tr><td>1<td>2<tr><td>3</div></table>z", "1 2 3 z"),
        ("<article>a<span class=ad>b<span>c</span>d</span>e&nbsp;f", "a e f"),
        ("<article>end <a href='x", "end"),
    ],
)
def test_markup(source, text):
    page = parse(source)
    assert " ".join(t for t, main in zip(page.texts, page.main) if main) == text


def test_odd_pages(spark):
    rows = found(spark, [(None, None), ("x", None), ("http://f.example", "<p>a</p>" * 20_000), ("http://f.example", "<div>" * 20_000 + "deep" + "</p>" * 20_000)])
    assert [rows[i].text for i in range(4)] == ["", "", " ".join("a" * 20_000), "deep"]
    empty = spark.createDataFrame([], COLUMNS)
    assert main_texts(empty).count() == 0
