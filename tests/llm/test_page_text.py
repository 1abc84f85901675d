"""Main text of pages under several templates. All pages are made up for the test."""

import random

from surfrank.llm.page_text import align, article_path, extract_text, read_page, wrapper


def _text(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(["alma", "brio", "cedar", "delta"]) for _ in range(words))


def _shop(i):
    """Unnamed columns: only the other pages show which one holds the articles. Page 3 has a short one."""
    body = [_text(i * 10 + k, 2 if i == 3 else 40) for k in range(1 + i % 3)]
    page = "<body><div class=top>Welcome to the shop of all the shops, the best in town since 1970</div><div class=box1><h2>Title %d</h2>%s</div>" % (i, "".join(f"<p>{p}" for p in body))
    return page + "<div class=low>Call us on any day of the week, we are here for you and all of your friends</div>", "\n".join([f"Title {i}", *body])


def _news(i):
    body = [_text(i * 10 + k, 8) for k in range(3)]
    page = f"""<!DOCTYPE html><html><head><title>News</title><style>p{{a:b}}</style></head><body><NAV><a href="/">Home</a></NAV>
<div class="cookie-notice">We use cookies</div><article id="post-{i}"><header><h1>A &amp; B&nbsp; {i}</h1></header><div class="ad">Buy now</div><p>{body[0]}<br>more <b>b</b>old
<p>{body[1]}</p><script>document.write("<p>no</p>")</script><form><p>Your mail</p></form><ul><li>{body[2]}<li>x &lt;y&gt;</ul><section class="comments"><p>First!</p></section></article>
<aside><p>{_text(i, 90)}</p></aside><footer>&copy; all</footer></body></html>"""
    return page, "\n".join([f"A & B {i}", body[0] + " more bold", body[1], body[2], "x <y>"])


def test_main_text_of_every_template(spark):
    rows, want = [], {}
    for i in range(8):
        for host, make in (("http://shop.example/%d", _shop), ("https://news.example:80/a?b=%d", _news)):
            page, text = make(i)
            rows.append((len(rows), host % i, page, "x"))
            want[len(rows) - 1] = text
    for url, page, text in ((None, _news(1)[0], _news(1)[1]), ("http://x.example", None, ""), ("no url", "", ""), ("http://y.example", "only <i>text</i> <", "only text <"), ("http://z.example", "<div>" * 3000 + "deep", "deep")):
        rows.append((len(rows), url, page, "x"))
        want[len(rows) - 1] = text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(5)
    got = {r["id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == want
    assert extract_text(pages.limit(0)).count() == 0


def test_wrappers_mark_optional_repeated_and_slots():
    one, two = (wrapper(read_page(x)) for x in ("<div><h1>a</h1><p>x<p>y</div><div id=b>same</div>", "<div><h1>b</h1><p>x</div><ul><li>u</ul><div id=b>same</div>"))
    whole = align(one, two)
    first, menu, last = whole.inner
    assert [(x.label, x.repeated) for x in first.inner] == [("h1", False), ("p", True)]
    assert first.inner[0].inner[0].text is None and last.inner[0].text is not None
    assert (menu.label, menu.optional, last.optional) == ("ul", True, False)
    assert article_path(whole) == ["div"]
