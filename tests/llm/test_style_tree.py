"""Test main-text extraction on synthetic sites."""

import random
import time
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import lit

from keelwatch.llm import style_tree
from keelwatch.llm.dom import parse_page
from keelwatch.llm.style_tree import extract_main_text
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import LONG_TEXT, random_text, with_clashing_columns

# Placeholders hold the article title and body, site-wide boilerplate, and per-page text.
TEMPLATES = {
    "semantic": """<head><title>{title}</title></head><header><h1>{fixed}</h1></header>{menu}
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{other}</div>
        <footer>{other}</footer></article><section id="comments"><article><p>{other}</article>
        </section></main><aside>{other}</aside><form><label>{fixed}</label></form>""",
    "classes": """<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post">
        <h1>{title}</h1><div class="entry">{body}</div><div class="comment-list"><p>{other}</div>
        </div><div class="sidebar">{other}</div></div><div class="cookie">{fixed}</div>""",
    "opaque": """<div>{menu}</div><div>{fixed}</div><div><div><h1>{title}</h1>{body}
        <p class="q">{fixed} 2031-01-{number}</p></div><div><p>{other}</div></div>
        <div>{other}</div>""",
    "tables": """<form><table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td>{other}<tr><td>{fixed}</table></form>""",
    "many_replies": """<div><h1 id="social">{title}</h1>{body}</div><div>{replies}</div>""",
    "parts": """<h1>{fixed}</h1><div><h2>{title}</h2><div class="k">{body}</div><div>{other}</div>
        <div class="k"></div><h3>{other}</h3></div>""",
    "flat": """{menu}<div>{fixed}</div><h1>{title}</h1>{body}<div class="x">{fixed}</div>""",
    "category": """{menu}<main><article class="post category-social"><h2>{title}</h2>{body}
        </article></main>""",
    "has_sidebar": """{menu}<div class="content has-sidebar"><h2>{title}</h2>{body}</div>
        <div class="sidebar">{other}</div>""",
    "no_ads": """<article><h1>{title}</h1><div class="entry-content no-ads">{body}</div>
        </article>""",
    "inline_advert": """{menu}<article><h1>{title}<span class="ad"><b>{other}</b></span></h1>{body}
        </article>""",
    "misnamed": """{menu}<div class="cookie-wall"><p>{long_fixed}</div>
        <div class="story social-layout"><h2>{title}</h2>{body}<div class="share-row">{other}</div>
        </div><div class="comment-list"><p>{other}</div>""",
    "long_comments": """<div><h2>{title}</h2>{body}</div>
        <div class="comment-list">{replies}{replies}{replies}</div>""",
    "long_notice": """<div><p>{fixed} {fixed}. {long_fixed}</div>
        <div><h1>{title}</h1>{body}</div>""",
}


def site(template_name: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Return the URL, HTML and expected main text for each page of a synthetic site."""
    pages = []
    for page_number in range(num_pages):
        blocks = [
            random_text(100 * page_number + n, 40 if n else 5)
            for n in range(3 + page_number % 4)
        ]
        html = TEMPLATES[template_name].format(
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            menu=f"<ul><li><a href=/a>{random_text(-page_number, 2)}</a><li><a href=/b>Home</a></ul>",
            fixed=random_text(9001, 12),
            long_fixed=random_text(9002, 900),
            other=random_text(5000 + page_number, 15),
            replies="".join(
                f"<div>{random_text(7000 + 9 * page_number + n, 40)}</div>"
                for n in range(6)
            ),
            number=page_number,
        )
        pages.append(
            (f"https://{template_name}.example/{page_number}", html, "\n".join(blocks))
        )
    return pages


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def assert_extracts(spark, cases: list[tuple]) -> None:
    pages_df = make_pages_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    expected = [(n, url, text) for n, (url, _, text) in enumerate(cases)]
    assert (
        list(map(tuple, extract_main_text(pages_df).orderBy("page_id").collect()))
        == expected
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;\n b&#233;<b>c</b>&nbsp;<p>&lt;d&gt;", ["a & béc", "<d>"]),
        ("<p>a<script>'</p>'</script>b<!-- c --><style>p{}</style></p>", ["ab"]),
        ("<div>a<br>b<br> <br>c<hr>d<p>e</div>f", ["a b", "c", "d", "e", "f"]),
        ("<b><p>a</b> b</p></span></div>c", ["a b", "c"]),
        ("<p hidden>a<p>b<span style='display: none'><span>c</span>d</span>e", ["be"]),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><![x y]><select><option>e</select>",
            list("abcd"),
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"<p title='&#{'1' * 5000}'>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=[
        "references",
        "scripts",
        "breaks",
        "misnested",
        "hidden",
        "lists",
        "deep",
        "digits",
    ],
)
def test_parse_page_extracts_text_blocks(html, expected):
    assert [block.text for block in parse_page(html)[1]] == expected


def test_misnested_end_tags_do_not_scan_all_open_elements():
    start_time = time.process_time()
    _, blocks = parse_page("<b><p>" + "<i>" * 15_000 + "x</b>" * 15_000)
    assert [block.text for block in blocks] == ["x" * 15_000]
    assert time.process_time() - start_time < 2


def test_parse_page_accepts_malformed_markup():
    fragments = "<p> </p> <td> </div> <div> <a href> </a> <li> <svg> </svg> <![ <!-- --> & &#x < > x"
    rng = random.Random(0)
    for _ in range(2000):
        nodes, blocks = parse_page(
            "".join(rng.choices([*fragments.split(), " "], k=25))
        )
        assert all(block.text and block.node < len(nodes) for block in blocks)


def test_extracts_article_from_every_template(spark):
    assert_extracts(spark, [page for name in TEMPLATES for page in site(name, 8)])


def test_detecting_unmarked_boilerplate_requires_other_pages_from_same_site(spark):
    first, second = site("long_notice", 2)
    notice = parse_page(first[1])[1][0].text
    standalone_page = ("https://elsewhere.example/", first[1], f"{notice}\n{first[2]}")
    assert_extracts(spark, [first, second, standalone_page])


def test_article_on_duplicate_pages_is_not_treated_as_boilerplate(spark):
    pages = site("opaque", 4)
    assert_extracts(spark, pages + pages[:1] * 40 + site("semantic", 1) * 2)


def test_article_repeated_with_different_ads_is_not_treated_as_boilerplate(spark):
    title = random_text(1, 5)
    body = random_text(2, 200)
    article = f"<h1>{title}</h1><p>{body}</p>"
    pairs = [
        [
            f"<article>{article}<div class=ad>{random_text(n, 9)}</div></article>"
            for n in (3, 4)
        ],
        [f"<div>{random_text(n, 9)}</div><div>{article}</div>" for n in (3, 4)],
        [
            f"<div>{article}</div><{tag}>{random_text(len(tag), 9)}</{tag}>"
            for tag in ("div", "section")
        ],
    ]
    text = f"{title}\n{body}"
    assert_extracts(
        spark, [(f"//{n}", html, text) for n, pair in enumerate(pairs) for html in pair]
    )


def test_keeps_articles_that_differ_only_in_numbers(spark):
    texts = [f"{random_text(1, 50)} {year}" for year in (2031, 2032)]
    assert_extracts(
        spark, [("//a.example", f"<article><p>{text}", text) for text in texts]
    )


def test_boilerplate_only_page_has_no_main_text(spark):
    menu = "<ul><li><a href=/>Home</a><li><a href=/about>About</a></ul>"
    pages = [menu, f"{menu}<div class=comments><p>{random_text(1, 50)}</div>"]
    assert_extracts(spark, [("//a.example", html, "") for html in pages])


def test_entropy_is_required_to_select_correct_subtree(spark, monkeypatch):
    def style_tree_without_entropy(profiles_df):
        return original_style_tree(profiles_df).withColumns(
            {"presentation": lit(0.0), "content": lit(1.0)}
        )

    original_style_tree = style_tree._style_tree
    monkeypatch.setattr(style_tree, "_style_tree", style_tree_without_entropy)
    with pytest.raises(AssertionError):
        assert_extracts(spark, site("misnamed", 3))


def test_style_tree_entropies_match_reference_implementation(spark):
    profiles = [
        style_tree._profile_page(1, html)
        for _, html, _ in site("opaque", 5) + site("flat", 3)
    ]
    styles = defaultdict(Counter)
    phrases = defaultdict(list)
    for profile in profiles:
        for node, *_, style in profile["nodes"]:
            styles[node][style] += 1
        for node, *phrase in profile["phrases"]:
            phrases[node].append(phrase)

    profiles_df = make_df(spark, style_tree._PROFILE_SCHEMA, profiles).selectExpr(
        "*", "1D AS share"
    )
    tree = style_tree._style_tree(profiles_df).collect()
    assert row_multiset(row.node for row in tree) == row_multiset(styles.keys())
    for row in tree:
        style_probs = [
            count / styles[row.node].total() for count in styles[row.node].values()
        ]
        node_phrases, page_counts = phrases[row.node], Counter(
            phrase for phrase, *_ in phrases[row.node]
        )
        informative_chars = sum(
            weight * (1 - log(page_counts[phrase], len(profiles)))
            for phrase, _, weight in node_phrases
        )
        content = (
            informative_chars / sum(chars for _, chars, _ in node_phrases)
            if node_phrases
            else 0
        )
        presentation = -sum(prob * log(prob, len(profiles)) for prob in style_probs)
        assert (row.presentation, row.content) == pytest.approx(
            (presentation, content), abs=1e-5
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "https://a.example", None),
        (2, None, ""),
        (None, None, "<p>x"),
        (3, "?", "<nav>y"),
    ]
    rows += [(4, "//b.example", "plain")] * 2 + [(4, "//c.example", f"<p>{LONG_TEXT}")]
    texts = ["", "", "x", "", "plain", "plain", LONG_TEXT]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert row_multiset(extract_main_text(make_pages_df(spark, rows))) == row_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
