from switchboard.llm.html_text import extract_text, main_text, parse
from tests.llm.rows import babble

PAGES = "page_id long, url string, html string"


def texts(df):
    return {r["page_id"]: r["text"] for r in df.collect()}


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body><header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="ad big">Buy</div>
    <article><header><h1>Caf&eacute; &amp; more</h1></header><p><b>One  <i>bo</i>ld<br>line<p>Two &lt;b&gt;
    <form>search</form><div id="comments">first!</div><aside>side</aside></article><footer>&copy; x</footer></body>"""
    assert main_text(parse(page)) == "Café & more\nOne bold line\nTwo <b>"


def test_pages_without_article_use_the_body():
    assert main_text(parse("<div>a<div>b</div>c</div><table><tr><td>1<td>2</table>")) == "a\nb\nc\n1 2"
    assert main_text(parse("<p>x" + "<div>" * 3000 + "deep")) == "x\ndeep"


def test_what_recurs_on_a_host_is_deleted(spark):
    box = "<div><p>Made-up box that every page of the site shows</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{box}<div><p>{babble(i, 20)}</p></div></body>") for i in range(12)]
    rows += [(100, "https://b.example/", f"<body>{box}</body>")]
    # Copies of one page are not a template, and an article's own paragraphs never are.
    rows += [(200 + i, "https://c.example/", "<body><div><p>same page</p></div></body>") for i in range(12)]
    rows += [(300 + i, f"https://d.example/{i}", f"<article><p>shared line</p><p>{i}</p></article>") for i in range(12)]
    got = texts(extract_text(spark.createDataFrame(rows, PAGES)))
    assert all(got[i] == babble(i, 20) for i in range(12))
    assert got[100] == "Made-up box that every page of the site shows" and got[200] == "same page"
    assert got[305] == "shared line\n5"


def test_boxes_that_no_name_gives_away(spark):
    # A made-up site: a plain box stands within the articles of one section only, here 15 of 200 pages.
    box = "<div><p>Made-up offer of the week</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<h1>{i}</h1><article>{box if i < 15 else ''}<p>{babble(i, 20)}</p></article>") for i in range(200)]
    # Near copies of one article share its table, which is no template.
    table = "<table><tr><td>1<td>2</table>"
    rows += [(300 + i, f"https://b.example/{i}", f"<article><h1>Same</h1>{table}<p>copy {i}</p></article>") for i in range(15)]
    got = texts(extract_text(spark.createDataFrame(rows, PAGES)))
    assert all(got[i] == babble(i, 20) for i in range(200))
    assert got[301] == "Same\n1 2\ncopy 1"


def test_sections_of_an_article_keep_their_text_whatever_their_name():
    page = '<article><div class="related">Related work</div><p id="share">Market share</p><div class="comments">me too</div></article>'
    assert main_text(parse(page)) == "Related work\nMarket share"
    assert main_text(parse('<p>a</p><div class="related">More</div>')) == "a"


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "x", ""), (2, "http://h/", "plain"), (2, "http://h/", "plain"), (3, "::", "<p>\U0001f600\x00é")]
    got = extract_text(spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as host", "2 as text", "3 as template")).collect()
    assert sorted((r["text"], r["n_chars"]) for r in got) == [("", 0), ("", 0), ("plain", 5), ("plain", 5), ("\U0001f600�é", 3)]
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0
