"""Article text of whole pages. The pages, with their notices and comments, are made up for the tests."""

import random
import time

import pytest

from shelfwise.llm import html_text, queries

STORY = "Some plain words of a story that goes on. " * 7
REMARKS = "I do not agree with any of this at all. " * 16


@pytest.fixture(scope="module")
def article():
    tree = html_text.grow_tree(*html_text.labelled_table())
    return lambda page: html_text.article_text(page, tree)


@pytest.mark.parametrize("name", ["comments", "cookie-notice", "advert", "commentlist"])
def test_long_foreign_parts_beside_a_short_article(article, name):
    assert article(f'<body><div>{STORY}</div><div class="{name}"><p>{REMARKS}</div></body>') == STORY.strip()
    assert article(f'<article><p>{STORY}<p class="{name}">{REMARKS}<p>The end.</article><ol class="{name}"><li>{REMARKS}</ol>') \
        == STORY + "The end."


def test_short_paragraphs_stay(article):
    assert article("<body><p>One short line.</p><p>And another one.</p></body>") == "One short line. And another one."
    margins = "<nav><a href=/>Home</a></nav>", "<footer>Imprint</footer>"
    assert article("<h1>Title</h1><p>One line.<p>Two.".join(margins)) == "Title One line. Two."
    links = '<div><a href="/">Home</a> <a href="/n">News</a></div>'
    assert article(f"{links}<p>One short line.</p><p>And another one.</p>{links}") == "One short line. And another one."
    assert article("<article><h1>T</h1><p>Short.<p><a href=x>see this</a><p>End.</article>") == "T Short. see this End."


def test_pages_put_together_from_parts(article):
    """Random pages whose article is known, since the test wrote it."""
    chance = random.Random(4)
    words = "river stone light under above quiet morning &amp; &lt;old&gt; caf&eacute;".split()
    plain = {"&amp;": "&", "&lt;old&gt;": "<old>", "caf&eacute;": "café"}
    for _ in range(200):
        parts = [chance.choices(words, k=chance.randint(1, 60)) for _ in range(chance.randint(1, 6))]
        body = "".join(f"<p>{chance.choice([' ', chr(10), '<b> ']).join(p)}</p>" for p in parts)
        menu = "<ul>" + "<li><a href='/x'>item</a></li>" * chance.randint(1, 9) + "</ul>"
        page = (f"<title>no</title><nav>{menu}</nav><div class='ad'>Buy {REMARKS}</div><article>{body}</article>"
                f"<aside>{STORY}</aside><section id=comments>{REMARKS}</section><footer>{menu}</footer>")
        assert article(page) == " ".join(plain.get(w, w) for p in parts for w in p)


@pytest.mark.parametrize("part", ["<a ", '<a "', "<div class=menu>", "<span>", "<", "<!--", "<svg ", "<a '\"", "</ul>"])
def test_long_broken_pages_take_little_time(article, part):
    start = time.process_time()
    article("<p>x" + part * (1_000_000 // len(part)) + "</div>")
    assert time.process_time() - start < 5


def test_odd_rows(spark, tmp_path):
    rows = [(1, "u", f"<p>{STORY}"), (1, "u", f"<p>{STORY}"), (2, None, None), (None, "u", ""), (3, "u", "a < b")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    out = [(r.page_id, r.text, r.n_chars) for r in queries.page_texts(spark, str(tmp_path)).collect()]
    story = (1, STORY.strip(), len(STORY.strip()))
    assert sorted(out, key=str) == sorted([story, story, (2, "", 0), (None, "", 0), (3, "a < b", 5)], key=str)
    table.limit(0).write.parquet(str(tmp_path / "empty" / "pages.parquet"))
    assert queries.page_texts(spark, str(tmp_path / "empty")).count() == 0
