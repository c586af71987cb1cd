"""Main text of made-up pages: built from known blocks, and odd ones by hand."""

import html
import random

import pytest

from valuora.llm.html_text import extract_main_text, main_text

NOISE = ["<nav><ul><li><a href='/a'>Home, sweet, home</a></li></ul></nav>", "<header><h1>The Site</h1></header>",
         "<div class='ad-box'>Buy, buy, buy, buy and buy again.</div>", "<aside>Other news, of the day</aside>",
         "<div id='cookieNotice'>We use cookies, as all do.</div>", "<form><label>Name</label><input></form>",
         "<script>var t = '</p><p>no text';</script>", "<style>p{}</style>", "<!-- a comment <p>x</p> -->",
         "<section class='comments'><article><p>I, for one, agree, fully.</p></article></section>",
         "<footer>&copy; someone, somewhere</footer>", "<div role='navigation'>Up, down</div>",
         "<div style='display: none'>Not seen, at all</div>"]


def test_article_between_any_noise_is_found_whole():
    rng = random.Random(2)
    for _ in range(300):
        blocks = [" ".join(rng.choices(["word,", "été", "a<b", "&", "Text.", "“x”"], k=rng.randint(1, 60)))
                  for _ in range(rng.randint(1, 6))]
        tags = [rng.choice(["p", "h2", "li", "blockquote", "pre", "div"]) for _ in blocks]
        body = ""
        for tag, block in zip(tags, blocks):
            inner = html.escape(block).replace(" ", rng.choice([" ", "\n  ", " <i>", " <br>"]))
            body += f"<{tag}>{inner}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.5 else "") + rng.choice(
                ["", *NOISE])
        before, after = (" ".join(rng.sample(NOISE, 3)) for _ in range(2))
        page = f"<html><head><title>T</title></head><body>{before}<article>{body}</article>{after}</body></html>"
        assert main_text(page) == " ".join(" ".join(blocks).split()), page


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain text", "plain text"), ("a<b>b</b>c<br>d", "abc d"),
    ("<p>one<p>two", "one two"), ("<p>x<!-- never closed <p>y", "x"), ("&#233;&eacute;&amp;amp;", "éé&amp;"),
    ("<nav>only a menu</nav>", ""), ("</div></p>text</b>", "text")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_without_an_article_the_best_container_and_its_siblings_are_kept():
    page = """<body class="with-sidebar"><div>Tagline</div><div id="wrap"><div class="post"><h1>Title</h1>
    <p>Long text, with commas, and so on, for more than a few words.</p><div><p>More, of it, here.</p></div></div>
    <div><a href="x">links and links</a> <a href="y">and more links</a></div></div></body>"""
    assert main_text(page) == ("Title Long text, with commas, and so on, for more than a few words. "
                               "More, of it, here.")


def test_deep_and_long_pages_end_soon():
    assert main_text("<ul><li>x, y" * 20_000).count("x, y") == 20_000
    assert main_text("<div>" * 50_000 + "</table>" * 50_000 + "deep") == "deep"
    assert len(main_text("<article><p>" + "word, " * 500_000)) == 2_999_999


def test_every_row_of_the_table_is_kept(spark):
    rows = [(1, "u", "<article>é</article>", "clash"), (1, "u", "<article>é</article>", "clash"),
            (None, None, None, None)]
    table = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(tuple, table.collect()), key=repr) == [
        (1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
