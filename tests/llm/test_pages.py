"""Main text of made-up pages with known articles."""

import random

from veritable.llm import pages

draw = random.Random(11)
WORDS = "stone river cloud apple green house seven night paper wind".split()


def sentence(n=12):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def page(title, paragraphs, number):
    """A made-up page whose template repeats on its host, partly without telling names."""
    body = "".join(f"<p>{text}" for text in paragraphs)
    return (f"<!doctype html><html><head><title>t</title><style>p{{}}</style><script>var a='</p>';</script></head><body><div class='x1'>"
            f"Welcome to our site</div><nav><ul><li>Home<li>News</ul></nav><div class='x2'><h1>{title}</h1>{body}</div>"
            f"<div class='ad'>Buy {number}</div><form><input>Search {number}</form><div class='x3'>All rights reserved</div>"
            f"<section id='comments'><p>Reader {number} says hi</section></body>")


def test_template_text_goes_and_article_stays(spark):
    made, rows = {}, []
    for number in range(40):
        article = [f"Title {number}", *[sentence() for _ in range(6)]]
        made[number] = "\n".join(article)
        rows.append((number, f"https://made-up.example.com/{number}", page(article[0], article[1:], number), "clash"))
    for number in range(40, 60):  # copies of one article: none of it may be taken for the template
        article = ["Copied title", *WORDS]
        made[number] = "\n".join(article)
        rows.append((number, f"https://made-up.example.com/{number}", page(article[0], article[1:], number), "clash"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    for limit in (pages.SENT_CHARACTERS, -1):
        pages.SENT_CHARACTERS, before = limit, pages.SENT_CHARACTERS
        found = {row.page_id: row.text for row in pages.main_texts(table).collect()}
        pages.SENT_CHARACTERS = before
        assert found == made


def test_each_layout_of_a_host_has_its_template(spark):
    # Made-up pages of one host: articles, and a shop that shares no text with them.
    made, rows = {}, []
    for number in range(60):
        lines = [f"Item {number}", *[sentence() for _ in range(4)]]
        made[number] = "\n".join(lines)
        body = "".join(f"<p>{line}</p>" for line in lines)
        html = (f"<div class='top'>Daily paper</div><div class='story'>{body}</div><div class='end'>All rights reserved</div>" if number % 3
                else f"<table id='shop'><tr><td>Our shop</td></tr></table><div class='goods'>{body}</div><p class='terms'>Prices include tax</p>")
        rows.append((number, f"https://made-up.example.com/{number}", f"<body>{html}</body>"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row.page_id: row.text for row in pages.main_texts(table).collect()} == made


def test_markup_white_space_and_references():
    text = ("<body><header>Top</header><main><header><h1>Ti<b>t</b>le</h1></header><p><b>One&nbsp;&amp;\n <i>two</i></b><br>three &lt;x&gt;"
            "<p><script>no</script>four<aside>no</aside><ul><li>a<li>b</ul></main><footer>no</footer>")
    assert pages.main_text(text, []) == "Title\nOne & two three <x>\nfour\na\nb"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    rows = [(1, None, None), (2, "", ""), (3, "no address", "plain text"), (4, "http://a.example.com/", deep), (4, "http://a.example.com/", deep),
            (5, "http://a.example.com/", "<p>" + "long " * 60000), (6, "http://b.example.com", "<p>x</p" + "<p>y<" * 3)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(((row.page_id, row.text) for row in pages.main_texts(table).collect()))
    assert found[:5] == [(1, ""), (2, ""), (3, "plain text"), (4, "deep"), (4, "deep")]
    assert len(found[5][1]) == 60000 * 5 - 1
    assert pages.main_texts(table.limit(0)).count() == 0


def test_template_lines_up_around_long_articles():
    # Made-up articles of different length, with unmarked notices before and after.
    def long_page(number):
        return f"<body><p>Welcome</p>{''.join(f'<p>line {number} {n}</p>' for n in range(250 + 30 * number))}<p>All rights reserved</p></body>"

    found = pages.main_text(long_page(0), [long_page(number) for number in range(1, 5)])
    assert found == "\n".join(f"line 0 {n}" for n in range(250))


def test_left_out_elements_stay_out_at_any_depth():
    inner = "<p>before</p><nav><div>menu</div></nav><script>code</script><div class='advert'><p>buy</p></div><p>after</p>"
    for depth in (10, 149, 150, 400):
        assert pages.main_text("<div>" * depth + inner + "</div>" * depth, []) == "before\nafter"
        assert pages.main_text("<div>" * depth + "other<article>" + inner + "</article>" + "</div>" * depth, []) == "before\nafter"


def test_names_of_layout_and_article_headers_keep_their_text():
    title = "<header class='entry-header'><h1>Title</h1></header><p>Text</p>"
    assert pages.main_text(f"<body><header class='site-header'>Site</header><article>{title}<div class='share'>no</div></article></body>", []) == "Title\nText"
    assert pages.main_text(f"<body><div class='content has-sidebar'>{title}</div><div class='left sidebar'>no</div></body>", []) == "Title\nText"
    assert pages.main_text("<body><div class='main-nav'>no</div><main class='with-sidebar'><p>Text</p></main></body>", []) == "Text"


def test_small_hosts_lose_their_template(spark):
    # Made-up pages without telling names: hosts with two, three and four of them.
    made, rows = {}, []
    for number in range(9):
        size = 2 if number < 2 else 3 if number < 5 else 4
        lines = [f"Item {number}", *[sentence() for _ in range(5)]]
        made[number] = "\n".join(lines)
        body = "".join(f"<p>{line}</p>" for line in lines)
        rows.append((number, f"https://small{size}.example.com/{number}", f"<body><div>Welcome</div><div>{body}</div><div>All rights reserved</div></body>"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row.page_id: row.text for row in pages.main_texts(table).collect()} == made


def test_matching_equals_plain_recursion():
    def tree(depth):
        if not depth or draw.random() < 0.3:
            return pages.Block(draw.choice("xyz"))
        element = pages.Element(draw.choice(["div", "p"]))
        element.parts = [tree(depth - 1) for _ in range(draw.randrange(4))]
        return element

    def plain(one, other):
        """The nodes of the largest match that keeps order and descent; equal texts count twice."""
        if one.tag != other.tag:
            return 0
        if one.tag == "#text":
            return 1 + (one.text == other.text)

        def best(i, j):
            if not i or not j:
                return 0
            return max(best(i - 1, j), best(i, j - 1), best(i - 1, j - 1) + plain(one.parts[i - 1], other.parts[j - 1]))

        return 1 + best(len(one.parts), len(other.parts))

    for _ in range(200):
        one, other = pages.Element("body"), pages.Element("body")
        one.parts, other.parts = [[tree(3) for _ in range(draw.randrange(4))] for _ in range(2)]
        matching = pages.Matching(one, other)
        assert matching.size(matching.of[id(one)], matching.of[id(other)]) == plain(one, other)
