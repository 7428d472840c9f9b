"""Article text from pages made up for the test."""

from harvestry.llm.article import article_text, main_text

PARAGRAPH = "This paragraph is long enough to belong to the text of an article, as most do."


def page(body: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body class='has-sidebar'>"
            f"<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>{PARAGRAPH}</p></div>{body}"
            f"<aside><p>{PARAGRAPH}</p></aside><form><p>{PARAGRAPH}</p></form><footer>Imprint &copy;</footer></body></html>")


def test_whole_article_and_nothing_else():
    body = (f"<main><article><header><h1>Head &amp; more</h1></header><p>Short.<p>{PARAGRAPH}  <b>Bo</b>ld<br>line&nbsp;end</p>"
            f"<div class=ad>Buy</div><ul><li>one<li>two</ul><p>End</article><section id=comments><article class=comment><p>{PARAGRAPH}</p></article></section></main>")
    assert article_text(page(body)) == f"Head & more\n\nShort.\n\n{PARAGRAPH} Bold line end\n\none\n\ntwo\n\nEnd"


def test_ids_of_chapters_drop_nothing():
    chapters = "".join(f"<section id={c}><h2 id={c}-title>{c}</h2><p>{PARAGRAPH}</p></section>" for c in ("discussion", "search", "related-work", "notice"))
    headings = "".join(f"<h3 id='{c}'>{c}</h3><p>{PARAGRAPH}</p>" for c in ("search-algorithms", "hidden-costs", "comments"))
    noise = f"<div id=related-posts><p>{PARAGRAPH}</p></div><div id=shareButtons>Share</div><section id=comments><p>{PARAGRAPH}</p></section>"
    titles = ["discussion", "search", "related-work", "notice", "search-algorithms", "hidden-costs", "comments"]
    assert article_text(page(f"<article>{chapters}{headings}{noise}</article>")) == "\n\n".join(f"{t}\n\n{PARAGRAPH}" for t in titles)


def test_items_end_with_the_next_one():
    items = f"<ul><li class=share>Share<li>{PARAGRAPH}<ul><li class=ad>Buy<li>inner</ul><li>last</ul><dl><dt class=ad>Buy<dd>what</dl>"
    assert article_text(page(f"<article>{items}<table><tr class=ad><td>Buy<tr><td>a<td class=ad>b<td>c</table></article>")) == (
        f"{PARAGRAPH}\n\ninner\n\nlast\n\nwhat\n\na\n\nc")


def test_blocks_without_article_element():
    body = f"<div id=x><div id=c><h2>Head</h2><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><p>End</p></div><div><a href=1>Next story</a></div></div>"
    assert article_text(page(body)) == f"Head\n\n{PARAGRAPH}\n\n{PARAGRAPH}\n\nEnd"
    assert article_text(f"<a href=1>Home page</a> <a href=2>News</a><h1>Head</h1><p>{PARAGRAPH}</p>") == f"Head\n\n{PARAGRAPH}"


def test_one_very_long_paragraph_leaves_the_others():
    texts = [f"{k} " + PARAGRAPH * (60 if k == 10 else 4) for k in range(21)]
    texts[5:5] = ["Yes.", "No.", "Why?", "So.", "Well."]
    whole = "\n\n".join(texts)
    assert article_text(page("".join(f"<p>{t}</p>" for t in texts))) == whole
    assert article_text(page("<div>" + "".join(f"<section><p>{t}</p></section>" for t in texts) + "</div>")) == whole


def test_broken_and_empty_pages():
    assert article_text(None) == article_text("") == article_text("<div>" * 3000) == article_text("<!-- " * 500) == ""
    assert article_text("<article><p>cut off & 1 < 2 <b>bold") == "cut off & 1 < 2 bold"
    assert article_text("<p title=it's>x</p>") == "x"
    assert len(article_text("<article>" + f"<p>{PARAGRAPH}</p>" * 5000)) == 5000 * len(PARAGRAPH) + 2 * 4999


def test_table(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", page(f"<article><p>{PARAGRAPH}</p></article>"), "x", "y"), (2, None, None, None, None), (2, None, None, None, None)]
    got = main_text(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", PARAGRAPH, len(PARAGRAPH)), (2, None, "", 0), (2, None, "", 0)]
    assert main_text(spark.createDataFrame([], schema)).count() == 0
