from __future__ import annotations

from cinerank.llm.main_text import extract_main_text, main_text

LONG = "The rain in the valley was heavy and it fell on the roofs of the town for the whole of the day."


def test_article_without_its_surroundings():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Site</header>"
        "<nav><ul><li><a href='/'>Home</a><li><a href='/x'>More</a></ul></nav><!-- note --><div class='ad'>Buy now and save.</div>"
        f"<article><h1>Rain &amp; wind</h1><p><b>Short.<br><p>{LONG}\n  Next&nbsp;line.</p><p>End.</p>"
        "<div class='share'>Share this</div></article><section id='comments'><p>I was there and it was the worst of it, as the whole town knows by now.</p></section>"
        "<footer>&copy; us</footer></body></html>"
    )
    assert main_text(page) == f"Rain & wind Short. {LONG} Next line. End."


def test_open_blocks_follow_their_neighbours_without_an_article():
    assert main_text(f"<div><a href='/'>Home</a></div><div>Top</div><h1>Title</h1><p>{LONG}</p><p>End.</p>") == f"Title {LONG} End."


def test_a_head_without_an_end_tag_hides_only_itself():
    for body in ("<body>", "", "<div>"):
        assert main_text(f"<html><head><meta charset=utf-8><title>T</title>{body}<p>{LONG}") == LONG


def test_a_wrapper_named_after_its_parts_keeps_its_article():
    side = "<div class='sidebar'><p>Read on: the story of the man who was in the sea for a day and a night, and of the dog.</p></div>"
    comments = f"<div id='comments'><article><p>{LONG}</p></article></div>"
    for name in ("layout with-sidebar", "sidebar-left"):
        assert main_text(f"<body><div class='{name}'><h1>Title</h1><p>{LONG}</p>{side}</div><div>Imprint</div>").startswith(f"Title {LONG}")
        assert "Read on" not in main_text(f"<body><div class='{name}'><h1>Title</h1><p>{LONG}</p>{side}</div>")
        assert main_text(f"<body><div class='{name}'><article><p>{LONG}</p></article>{side}</div>") == LONG
    assert main_text(f"<main><p>{LONG}</p><p>{LONG}</p>{comments}{comments}</main>") == f"{LONG} {LONG}"


def test_text_in_other_languages_without_an_article_element():
    polish = "Deszcz padał przez cały dzień, a woda spływała z dachów miasta prosto do rzeki, która wieczorem wystąpiła z brzegów."
    chinese = "大雨下了一整天，雨水从城里的屋顶流进河里，到了晚上河水漫过了堤岸，许多人离开了家。"
    for text in (polish, chinese):
        assert main_text(f"<nav><a href='/'>Start</a></nav><p>{text}</p><div class='footer'>{text}</div>") == text


def test_articles_keep_their_headlines_sections_and_linked_paragraphs():
    parts = "<div class='article-header'><h1>Title</h1></div>", f"<p>{LONG}</p>", "<section id='related-work'><p>Others.</p></section>", "<p><a href='/s'>The source of it</a></p><ul><li><a href='/t'>A list item</a></ul>"
    extra = "<div class='share-buttons'>Share</div><div class='newsletter-signup'>Join us</div><section class='comments'><p>I agree.</p></section><div class='related-posts'><a href='/u'>More</a></div>"
    assert main_text(f"<nav><a href='/'>Home</a></nav><article>{''.join(parts)}{extra}</article>") == f"Title {LONG} Others. The source of it A list item"


def test_pages_of_short_blocks_keep_their_text():
    assert main_text("<p>Hello there.</p>") == "Hello there."
    assert main_text("<nav><a href='/'>Home</a></nav><h1>Hi</h1><p>Hello there.</p><p><a href='/x'>Next page</a></p><footer>Us</footer>") == "Hi Hello there."


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "plain"), (None, "u", f"<p>{LONG}" * 2000), (4, "u", "plain")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.n_chars for r in got] == [len(r.text) for r in got] and len(got) == 6
    assert got[0].text == got[1].text == "" and got[4].n_chars == 2000 * (len(LONG) + 1) - 1
