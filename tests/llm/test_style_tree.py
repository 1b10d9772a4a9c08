"""Test main-text extraction on synthetic sites, with and without semantic markup."""

from html import escape
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import collect_by_id, prose
from unwide.llm.outline import Outline
from unwide.llm.style_tree import extract_main_text

SCHEMA = "page_id long, url string, html string"

SINGLE_PAGES = {
    "plain &amp; simple": "plain & simple",
    "<p>one <b>bo</b>ld<br>line<p>two\n\t&nbsp;three": "one bold line\ntwo three",
    "<p><b>open<p>still</b> going</p>after": "open\nstill going\nafter",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>x -->text": "text",
    '<p title="a > b">1 < 2 &lt;b&gt; &#233;&#xE9; &amp;amp;</p>': "1 < 2 <b> éé &amp;",
    "<header>h</header><nav>n</nav><div>body</div><aside>s</aside><footer>f</footer>": "body",
    "<div class='cookie-notice'>c</div><div id=sideBar class=sidebar>s</div><p>body": "body",
    "<div>out</div><article><header><h1>title</h1></header><p>in</p></article>": "title\nin",
    "<article><p>in</p><section class=comments><article>reply</article></section>on": "in\non",
    "<div><p>story</p></div><div id=comments><article>reply</article></div>": "story",
    "<form><main><p>in</p><form>find<button>go</button></form></main></form>": "in",
    "<div class='has-sidebar'><p>in <span class=ad>buy</span>it</p><p hidden>no</p></div>": "in it",
    "<ul><li><a href=/>home</a><li><a href=/a>about</a></ul><p>see <a href=x>this</a>": "see this",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><th>e</table></article>": "a\nb\nc\nd\ne",
    "<div class=layout-sidebar><main>in</main><div class=sidebar>s</div></div>": "in",
    "<div class=post-with-ads><article><h1>title</h1>in</article>out</div>": "title\nin",
    "<article class=comments-enabled><h1>title</h1>in</article>out": "title\nin",
    "<p>story<div class=comments><article><h1>subject</h1>reply</article></div>": "story",
    "<main>in</main><div class=page-comments><article><h1>reply</h1></article></div>": "in",
    "<pre><span class=comment># why</span> code</pre>": "# why code",
    "<div>" * 5_000 + "deep": "deep",
    "cut off <a href='": "cut off",
}


def article(seed):
    lines = [prose(seed * 10 + i, 8 + 5 * i) for i in range(1 + seed % 4)]
    return [line.translate(str.maketrans("0123456789", "abcdefgh<&")) for line in lines]


def make_page_without_semantic_markup(host, seed):
    """Build a page whose boilerplate can only be detected by comparison with other pages."""
    paragraphs = "".join(f"<p>{escape(line)}</p>" for line in article(seed))
    return (
        f"<div><div>Welcome to {host}</div><div>Offer {'ABC'[seed % 3]} of the day</div></div>"
        f"<div>{paragraphs}<div>Tell your friends</div><p>The end</p></div>"
        f"<div><p>Seen {seed} times</p><p>All rights reserved</p></div>"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <b> </b> <a> </a> <div> </div> < ' x".split()
        )
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(fragments):
    page = Outline(" ".join(fragments), "site")
    assert "".join(page.blocks).count("x") == fragments.count("x")


def test_extracts_single_pages_using_markup(table):
    rows = [
        (i, f"http://site{i}.example/", html) for i, html in enumerate(SINGLE_PAGES)
    ]
    actual = collect_by_id(extract_main_text(table(SCHEMA, rows)), "text", "n_chars")
    assert actual == {
        i: (text, len(text)) for i, text in enumerate(SINGLE_PAGES.values())
    }


def test_detects_site_templates_using_only_entropy(table, shuffled_joins):
    hosts = ["big.example"] * 90 + ["small.example"] * 30
    seeds = [1 if i % 3 == 0 and i < 90 else i for i in range(120)]
    rows = [
        (i, f"https://{h}/{i}", make_page_without_semantic_markup(h, seeds[i]))
        for i, h in enumerate(hosts)
    ]
    expected = {
        i: "\n".join([*article(seed), "The end"]) for i, seed in enumerate(seeds)
    }
    assert (
        collect_by_id(extract_main_text(table(SCHEMA, rows), use_markup=False), "text")
        == expected
    )


def test_numbered_css_classes_distinguish_optional_blocks(table):
    def make_page(seed):
        notice = '<div class="c1">We have moved</div>' * (seed % 2)
        return f'{notice}<div class="c2 {1000 + seed}">{escape(article(seed)[0])}</div>'

    rows = [(seed, "//site.example", make_page(seed)) for seed in range(24)]
    expected = {seed: article(seed)[0] for seed in range(24)}
    assert collect_by_id(extract_main_text(table(SCHEMA, rows)), "text") == expected


def test_keeps_numeric_article_tables_and_removes_boilerplate_and_counters(table):
    layouts = [
        "<table class=results><tr><th>Team<th>Goals<tr><td>Lions<td>{}<tr><td>Bears<td>{}</table>",
        "<table class=results><tr class=top><th>Team<th>Goals<tr><td class=team>Lions"
        "<td class=goals>{}<tr><td class=team>Bears<td class=goals>{}</table>",
        "<dl class=results><dt>Team<dd>Goals<dt class=team>Lions<dd>{}<dt>Bears<dd>{}</dl>",
    ]
    rows, expected = [], {}
    for (host, layout), tag, seed in product(
        enumerate(layouts), ["article", "main"], range(24)
    ):
        story, (home, away) = article(seed)[0], divmod(seed, 5)
        html = (
            f"<{tag}><p>{escape(story)}</p>{layout.format(home, away)}"
            f"<div>Tell 3 friends</div></{tag}><div>Seen {seed} times</div>"
        )
        expected[len(rows)] = f"{story}\nTeam\nGoals\nLions\n{home}\nBears\n{away}"
        rows.append((len(rows), f"//{tag}{host}.example", html))
    pages = table(SCHEMA, rows)
    for use_markup in (True, False):
        assert (
            collect_by_id(extract_main_text(pages, use_markup=use_markup), "text")
            == expected
        )


def test_handles_edge_case_rows(table):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    rows = [(1, "http://a.example", None), (2, None, ""), (None, "", "<p>no id")]
    rows += [
        (3, "http://b.example", "<div>a site of copies</div><div>of one page</div>")
    ] * 20
    rows += [(4, None, "<p>" + long_text.replace("\n", "<p>"))]
    edge_case_df = table(
        f"{SCHEMA}, text int, layout int", [(*row, 0, 0) for row in rows]
    )
    result = extract_main_text(edge_case_df)
    assert result.count() == len(rows)
    expected = {
        1: "",
        2: "",
        None: "no id",
        3: "a site of copies\nof one page",
        4: long_text,
    }
    assert collect_by_id(result, "text") == expected
    assert extract_main_text(table(SCHEMA, [])).collect() == []
