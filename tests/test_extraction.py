"""Extraction rules on small pages of our own wording, on both sides of each threshold."""

import pyarrow as pa
from pyspark.sql import functions as F

from marketmill.operators import extract
from tests.pages import INDEX, article_page, captures, words


def _one(df, column):
    return {r["page_id"]: r[column] for r in df.collect()}


def test_title_fallbacks(spark):
    long_h1 = "Главная новость дня здесь"
    pages = captures(spark, [
        (1, "t", "Newsline", "https://www.newsline.example/a/1", 200, article_page(f"<h1>{long_h1}</h1>")),
        (2, "t", "Newsline", "https://www.newsline.example/a/2", 200,
         article_page("<h1>Коротко</h1>", '<meta property="og:title" content="  Заголовок из метаданных  ">')),
        (3, "t", "newsline ", "https://www.newsline.example/a/3", 200,
         article_page("<h1>Кратко</h1>", "<title>Заголовок страницы :: Newsline — новости</title>")),
        (4, "t", "NEWSLINE", "https://www.newsline.example/a/4", 200,
         article_page('<h2 class="Article-Title">Заголовок второго уровня</h2>')),
        (5, "t", "Newsline", "https://www.newsline.example/a/5", 200, article_page("<h1>0123456789</h1>")),
        (6, "t", "Newsline", "https://www.newsline.example/a/6", 200, article_page("<h1>01234567890</h1>")),
        (7, "t", "Newsline", "https://www.newsline.example/a/7", 404, article_page(f"<h1>{long_h1}</h1>")),
        (8, "t", "Newsline", "https://www.newsline.example/a/8", 200, None),
        (9, "t", "Newsline", INDEX, 200, article_page(f"<h1>{long_h1}</h1>")),
        (10, "t", "QuoteBoard", "https://quoteboard.example/q", 200, article_page(f"<h1>{long_h1}</h1>")),
    ])
    titles = _one(extract.extract_titles(pages), "title")
    assert titles == {
        1: long_h1, 2: "Заголовок из метаданных", 3: "Заголовок страницы", 4: "Заголовок второго уровня",
        5: "", 6: "01234567890", 7: "", 8: "",
    }


def test_body_tiers(spark):
    p21, p20 = words(21), words(20)
    tier1 = article_page(f"<article><p>{p21}</p><p>{p20}</p><p>{p21}</article><p>{words(60)}</p>")
    tier2 = article_page(
        f'<div class="wrap"><div class="ArticleText"><p>{p20}</p></div><section class="story-body"><p>{p21}</p></section></div>'
    )
    tier3 = article_page(f"<div><p>{words(101, 'текст')}</p><p>{words(60, 'проза')}</p></div>")
    pages = captures(spark, [
        (1, "t", "Newsline", "https://www.newsline.example/x/1", 200, tier1),
        (2, "t", "Newsline", "https://www.newsline.example/x/2", 200, tier2),
        (3, "t", "Newsline", "https://www.newsline.example/x/3", 200, tier3),
        (4, "t", "Newsline", "https://www.newsline.example/x/4", 500, tier1),
    ])
    body = _one(extract.extract_article_body(pages), "text")
    assert body[1] == f"{p21} {p21}"
    assert body[2] == p21
    assert body[3] == words(101, "текст")
    assert body[4] == ""


def test_boilerplate_rules(spark):
    keep51 = words(51, "новость")
    paragraphs = [
        keep51,
        words(50, "коротко"),
        "Реклама " + words(60),
        "© " + words(60),
        "12:30 " + words(60),
        "9:05 " + words(60),
        words(60) + " читайте Newsline",
        "Фото: " + words(60),
        "ВИДЕО " + words(60),
        words(60) + " 18+",
    ]
    html = article_page("".join(f"<p>{p}" for p in paragraphs))
    pages = captures(spark, [(1, "t", "Newsline", "https://www.newsline.example/y/1", 200, html)])
    assert _one(extract.strip_boilerplate(pages), "text") == {1: keep51}
    many = article_page("".join(f"<p>{words(101, 'абзац')} {i}</p>" for i in range(17)))
    pages = captures(spark, [(2, "t", "Newsline", "https://www.newsline.example/y/2", 200, many)])
    text = _one(extract.strip_boilerplate(pages), "text")[2]
    assert text.count("абзац") > 0 and text.endswith(" 14")
    short = article_page("".join(f"<p>{words(60, 'строка')} {i}</p>" for i in range(12)))
    pages = captures(spark, [(3, "t", "Newsline", "https://www.newsline.example/y/3", 200, short)])
    assert _one(extract.strip_boilerplate(pages), "text")[3].endswith(" 9")


def _index(links_html):
    return article_page(f"<nav>{links_html}</nav>")


def test_article_links_and_frontier(spark):
    hexid = "0123456789abcdef01234567"
    links = [
        f'<a href="/politics/12/03/2026/{hexid}">a</a>',
        f'<a href="/politics/12/03/2026/{hexid}?from=feed">dup</a>',
        '<a href="/politics/?from=menu">Политика и всё остальное</a>',
        f'<a href="https://other.example/news/12/03/2026/{hexid}">внешняя ссылка на новость</a>',
        '<a href="/finance/">Финансы</a>',
        '<a href="/life/long-story-name">Очень длинный анонс статьи</a>',
        f'<a href="//cdn.newsline.example/story/{hexid}">cdn</a>',
        f'<a href="/story/{hexid}?utm_source=partner">tracked</a>',
    ]
    pages = captures(spark, [(1, "t1", "Newsline", INDEX, 200, _index("".join(links)))])
    got = [(r["pos"], r["url"], r["key"]) for r in extract.article_links(pages).orderBy("pos").collect()]
    root = "https://www.newsline.example"
    assert got == [
        (0, f"{root}/politics/12/03/2026/{hexid}", f"{root}/politics/12/03/2026/{hexid}"),
        (1, f"{root}/politics/12/03/2026/{hexid}?from=feed", f"{root}/politics/12/03/2026/{hexid}"),
        (5, f"{root}/life/long-story-name", f"{root}/life/long-story-name"),
        (6, f"{root}//cdn.newsline.example/story/{hexid}", f"{root}//cdn.newsline.example/story/{hexid}"),
    ]
    frontier = extract.article_frontier(pages).orderBy("pos").collect()
    assert [(r["pos"], r["rank"]) for r in frontier] == [(0, 1), (5, 2), (6, 3)]
    many = "".join(f'<a href="/news/{i:024x}">n</a>' for i in range(31))
    pages = captures(spark, [(2, "t2", "Newsline", INDEX, 200, _index(many))])
    frontier = extract.article_frontier(pages)
    assert frontier.count() == 30 and frontier.agg(F.max("pos")).first()[0] == 29


def test_assemble_news_picks_latest_capture_of_the_task(spark):
    hexid = "00000000000000000000abcd"
    url = f"https://www.newsline.example/news/{hexid}"
    title = "Заголовок статьи достаточно длинный"
    page = article_page(f"<h1>{title}</h1><article><p>{words(30)}</p></article>")
    pages = captures(spark, [
        (1, "t1", "Newsline", INDEX, 200, _index(f'<a href="/news/{hexid}">x</a>')),
        (2, "t1", "Newsline", url, 500, None),
        (3, "t1", "Newsline", url, 200, page),
        (4, "t2", "Newsline", url, 200, page),
    ])
    rows = extract.assemble_news(extract.article_frontier(pages), pages).collect()
    assert [(r["article_page_id"], r["title"], r["text"]) for r in rows] == [(3, title, words(30))]


def test_quote_rows(spark):
    def cell(suffix, text):
        return f'<td class="x trades-table__{suffix}">{text}</td>'

    full = "".join([
        cell("name", "<a href='/f/A'>Альфа &laquo;ПАО&raquo;</a>"), cell("ticker", "ALFA"), cell("price", "1 234.50"),
        cell("change-per", "+5.20%"), cell("volume", ""), cell("week", "1"), cell("month", "2"), cell("first", "3"),
        cell("year", "4"), cell("rub", "5"), cell("usd", "6"),
    ])
    partial = cell("name", "Без ссылки") + cell("ticker", "BETA")
    html = (
        '<div class="other"><table><tr><td>no</td></tr></table></div>'
        f'<div class="main__table"><table><tr><th>h</th></tr><tr>{full}</tr><tr>{partial}</tr></table></div>'
    )
    pages = captures(spark, [
        (1, "t", "QuoteBoard", "https://quoteboard.example/q", 200, html),
        (2, "t", "QuoteBoard", "https://quoteboard.example/q", 200, "<div class='main__table'></div>"),
        (3, "t", "QuoteBoard", "https://quoteboard.example/q", 200, "<div class='main__table'><table><tr><td>h</td></tr></table></div>"),
    ])
    rows = extract.extract_quote_rows(pages).orderBy("page_id", "row_pos").collect()
    assert [(r.page_id, r.row_pos, r.name, r.ticker, r.price, r.volume, r.usd) for r in rows] == [
        (1, 0, "Альфа «ПАО»", "ALFA", "1 234.50", "", "6"),
        (1, 1, "No information!", "BETA", "No information!", "No information!", "No information!"),
    ]


def test_dividend_rows(spark):
    def row(cells, cls=""):
        return f'<tr class="{cls}">' + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    good = ['<a href="/ik/analytics/dividend/brsk/">BRSK</a>', " Birch & Skylark ", "Timber", "H1 2026", "7,25", "EUR",
            "3,1%", "-", "04.06.2026", "88 200", "0,4"]
    html = (
        '<table class="x"><tr><th>прочее</th></tr></table>'
        '<table><thead><tr><th>Ticker</th></tr></thead><tbody>'
        + row(["f"] * 11, "filter-row") + row(good) + row(["a", "b"]) + row(["z"] * 11) + "</tbody></table>"
    )
    pages = captures(spark, [(1, "t", "DivTable", "https://www.divtable.example/d", 200, html)])
    rows = extract.extract_dividend_rows(pages).orderBy("row_pos").collect()
    assert [(r.row_pos, r.cells[0], r.cells[1], r.link) for r in rows] == [
        (0, "BRSK", "Birch & Skylark", "/ik/analytics/dividend/brsk/"),
        (1, "z", "z", None),
    ]
    headed = '<table id="table-dividend"><tr><th>h</th></tr>' + row(good) + "</table>"
    pages = captures(spark, [(2, "t", "divtable", "https://www.divtable.example/d", 200, headed)])
    assert extract.extract_dividend_rows(pages).count() == 1


def test_extract_with_records_errors(spark):
    from pyspark.sql.types import StringType, StructField

    def first_word(html):
        if "boom" in html:
            raise ValueError("cannot read this page")
        return [{"word": html.split()[0]}]

    pages = captures(spark, [
        (1, "t", "Newsline", "u1", 200, "alpha beta"),
        (2, "t", "Newsline", "u2", 200, "boom"),
    ])
    rows = extract.extract_with(pages, first_word, [StructField("word", StringType())]).orderBy("page_id").collect()
    assert rows[0]["word"] == "alpha" and rows[0]["error"] is None
    assert rows[1]["word"] is None and "cannot read" in rows[1]["error"]


def test_page_functions_that_fail_late_give_error_rows(spark):
    from pyspark.sql.types import LongType, StructField

    def records(html):
        if html == "none":
            return None
        if html == "wrong":
            return [{"size": "not a number"}]
        return ({"size": 1 // (len(html) - k)} for k in (0, 3))

    urls = [(i, "t", "x", "u", 200, html) for i, html in enumerate(["fine", "bad", "none", "wrong"])]
    rows = extract.map_pages(captures(spark, urls), records, [StructField("size", LongType())], explode=True, on_error="error")
    got = sorted((r.page_id, r.size, (r.error or "").split(":")[0]) for r in rows.collect() if r.page_id == 0 or r.error)
    assert got[:2] == [(0, 0, ""), (0, 1, "")]
    assert [(page, size) for page, size, _ in got[2:]] == [(1, None), (2, None), (3, None)]
    assert got[2][2] == "ZeroDivisionError" and got[3][2] == "TypeError"


def test_links_of_malformed_pages(spark):
    html = (
        '<a href="/a">foo <!-- c --> bar</a><h1><a href="/b">Head</h2></a> after'
        '<a>no target</a><a href="">empty</a><A HREF=/c>C<a href="/d">D'
    )
    pages = captures(spark, [(1, "t", "Newsline", "https://www.newsline.example/", 200, html), (2, "t", "Newsline", "u", 404, html)])
    rows = extract.extract_links(pages).orderBy("pos").collect()
    assert [(r.href, r.anchor) for r in rows if r.href] == [("/a", "foobar"), ("/b", "Head"), ("/c", "C"), ("/d", "D")]


def test_records_of_large_pages_are_handed_on_before_many_are_held():
    read = []

    def finder(html):
        read.append(len(html))
        return {"size": len(html)}

    pages = pa.RecordBatch.from_pylist([{"page_id": i, "html": "x" * 300_000} for i in range(20)])
    schema = pa.schema([("page_id", pa.int64()), ("size", pa.int64())])
    first = next(found := extract._found(iter([pages]), finder, ["page_id"], ["size"], schema, False, None))
    assert len(read) == first.num_rows == 4
    assert first.num_rows + sum(batch.num_rows for batch in found) == 20
