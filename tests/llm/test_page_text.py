"""Main texts of web pages. All pages are made up for the tests."""

import random

import pytest

from lakeshift.llm.page_text import Page, extract_text, host_of

CASES = {
    "": "",
    "no markup at all &amp; one\n\tline": "no markup at all & one line",
    "<p>a<p>b<br>c <b>d</b>e</p>f": "a\n\nb c de\n\nf",
    "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>x</p> --><p>y": "y",
    "<nav>menu</nav><header>top</header><div class='ad'>buy</div><aside>side</aside><p>text</p><form>name</form><footer>end</footer>": "text",
    "<div>outside</div><article><header><h1>Title</h1></header><p>text</p><section id=comments>reader</section></article><p>more": "Title\n\ntext",
    "<body class='has-sidebar'><div class='post with-comments'>kept</div><ol class='comment-list'><li>a reader</ol><div id=siteFooter>x</div>": "kept",
    "<ul><li>one<li>two<ul><li>inner</ul></ul><table><tr><td>a<td>b<tr><td>c</table>": "one\n\ntwo\n\ninner\n\na\n\nb\n\nc",
    "<p title='a > b' class=x>1 < 2 &lt; 3 &quot;x&quot; &unknown; &#233;&nbsp;</p></div></p><p>z<unfinished": "1 < 2 < 3 \"x\" &unknown; é\n\nz",
    "<script>never closed <p>x</p>": "",
    "<div class=\"broken>text</div><p>after": "text\n\nafter",
}


@pytest.mark.parametrize("source", CASES)
def test_one_page_alone(source):
    assert Page(source).text({}) == CASES[source]


def sentence(pick, n=12):
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def site(pick, host, pages, article=False):
    """Pages whose menu, notice and closing line are alike and declared nowhere."""
    rows = []
    for i in range(pages):
        texts = [sentence(pick) for _ in range(pick.randint(1, 4))]
        body = "".join(f"<p>{t}</p>" for t in texts)
        note = "<div>Share this page with friends</div>"
        body = f"<article>{body}{note}</article>" if article else f"<div>{body}</div>{note}"
        menu = "<div><ul><li>Home</li><li>News</li><li>Contact</li></ul></div>"
        rows.append((f"https://{host}/{i}", f"<html><body>{menu}{body}<div><span>All rights reserved</span></div></body></html>", "\n\n".join(texts)))
    return rows


def extracted(spark, rows):
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "url string, html string, expected string, host string")
    return extract_text(pages.repartition(3)).collect()


@pytest.mark.parametrize("article", [False, True])
def test_what_a_site_repeats_is_left_out(spark, article):
    pick = random.Random(1)
    rows = extracted(spark, site(pick, "one.example.org", 40, article) + site(pick, "TWO.example.org:80", 30, article))
    assert len(rows) == 70
    assert all(r.text == r.expected and r.host == "mine" for r in rows)


def test_few_pages_and_copies_tell_nothing_about_a_site(spark):
    pick = random.Random(2)
    few = site(pick, "few.example.org", 5)
    copies = site(pick, "copies.example.org", 1) * 50
    for r in extracted(spark, few + copies):
        assert r.expected in r.text
        assert r.text.startswith("Home\n\nNews")


def test_copies_of_articles_stay_on_large_sites(spark):
    pick = random.Random(3)
    copied = "".join(f"<p>{sentence(pick)}</p>" for _ in range(4))
    rows = site(pick, "one.example.org", 40)
    rows += [(url, html.replace("</li></ul></div><div>", f"</li></ul></div><div>{copied}"), expected) for url, html, expected in site(pick, "one.example.org", 60)]
    for r in extracted(spark, rows):
        assert r.text.endswith(r.expected)
        assert "Home" not in r.text


def test_rows_without_source_or_host(spark):
    rows = [(None, None, ""), (None, "<p>a</p>", "a"), ("no url", "<p>b</p>", "b"), ("http://x/", "", "")] * 6
    assert all(r.text == r.expected for r in extracted(spark, rows))
    assert extracted(spark, []) == []


def test_hosts(spark):
    urls = ["HTTP://User@Www.Example.org:8080/a?b=http://c/", "https://x", "ftp://y#z", "mailto:a@b", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of("url")).collect()
    assert [r[0] for r in rows] == ["www.example.org", "x", "y", "", ""]
