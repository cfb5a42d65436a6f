"""Tests for wrapper induction on synthetic sites with known article text."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm.html_extraction import extract_main_text
from panelcast.llm.html_trees import align_trees, merge, parse_page
from panelcast.llm.queries import page_texts
from tests.llm.corpus import to_sorted_tuples, generate_text

# Only the first layout uses semantic markup. In the others, the article can only be found by comparing pages.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{fixed}</div>
        <main class="has-sidebar"><article><header><h1>{title}</h1></header>{first}<div class="ad">{advert}</div>
        {second}<form><label>Mail</label></form></article><section id="comments">{comments}</section></main>
        <aside>{teaser}</aside><footer>{fixed}</footer>""",
    "opaque": """<div class="k">{menu}</div>{optional}<div class="q"><div class="z"><h1>{title}</h1>{first}
        <div class="y">{advert}</div>{second}<p>{fixed}</p></div><div class="v">{comments}</div></div>
        <div class="w"><p>{fixed} {fixed} {fixed}</p></div>""",
    "table": """<table><tr><td>{fixed} {fixed} {fixed}<tr><td>{menu}<td><h1>{title}</h1>{first}{second}
        <td>{teaser}<tr><td>{advert}</table>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1><div><section>{first}</section><div>{advert}</div>
        <section>{second}</section></div></div><div>{fixed}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + i, 25) for i in range(1, 3 + seed % 4)]
    markup = LAYOUTS[layout].format(
        title=title,
        first="".join(f"<p>{text}</p>" for text in paragraphs[:1]),
        second="".join(f"<p>{text}" for text in paragraphs[1:]),
        menu="".join(
            f'<a href="/{i}">{generate_text(seed + i, 2)}</a> ' for i in range(5)
        ),
        fixed=generate_text(9000, 60),
        advert=generate_text(9001 + seed % 3, 20),
        teaser=generate_text(8000 + seed, 8),
        optional=f'<div class="j">{generate_text(9005, 9)}</div>' * (seed % 2),
        comments="".join(
            f'<div class="u"><p>{generate_text(7000 + 9 * seed + i, 30)}</p></div>'
            for i in range(seed % 7)
        ),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{markup}</body></html>",
        " ".join([title, *paragraphs]),
    )


def run_extraction(spark, rows: list[tuple]) -> list:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(
        pages_df.withColumns(dict.fromkeys(("text", "host", "tree"), lit(1)))
    ).collect()


def test_page_texts_extracts_each_sample_article(spark, data_dir):
    def build_expected_row(row):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return row | {"text": text, "n_chars": len(text)}

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    columns = ("page_id", "url", "text", "n_chars")
    assert to_sorted_tuples(
        page_texts(spark, data_dir).collect(), *columns
    ) == to_sorted_tuples(map(build_expected_row, pages), *columns)


def test_induces_one_wrapper_per_host(spark, without_broadcasts):
    pages = {
        f"https://{layout}.example/{seed}": make_page(layout, seed)
        for layout in LAYOUTS
        for seed in range(1, 15)
    }
    pages["https://table.example/other-layout"] = pages["https://alone.example/"] = (
        pages[None]
    ) = make_page("semantic", 20)
    similar_markup = f'<div class="c"><div class="d"><p>A teaser</div></div><div class="e"><p>{generate_text(22, 40)}</div>'
    pages["https://opaque.example/similar-layout"] = similar_markup, generate_text(
        22, 40
    )
    pages |= {f"http://copies.example/{i}": make_page("semantic", 21) for i in range(6)}
    rows = run_extraction(
        spark, [(1, url, markup) for url, (markup, _) in pages.items()]
    )
    assert {row.url: row.text for row in rows} == {
        url: text for url, (_, text) in pages.items()
    }


def assert_articles_extracted(
    spark, pages_by_host: dict[str, list[tuple[str, str]]]
) -> None:
    pages = {
        f"//{host}.example/{i}": page
        for host, host_pages in pages_by_host.items()
        for i, page in enumerate(host_pages)
    }
    rows = run_extraction(
        spark, [(1, url, markup) for url, (markup, _) in pages.items()]
    )
    assert len(rows) == len(pages)
    assert Counter(row.host for row in rows if row.text != pages[row.url][1]) == {}


def test_classifies_all_nodes_in_every_page_structure(spark, without_broadcasts):
    def make_page_variant(seed, body_prefix="", class_name="z"):
        markup, text = make_page("opaque", seed)
        notice = f'<div class="n">{generate_text(9006, 12)}</div>' * (seed % 5 == 0)
        markup = markup.replace("</h1>", f"</h1>{notice}").replace(
            "<body>", f"<body>{body_prefix}"
        )
        return markup.replace('class="z"', f'class="{class_name}"'), text

    pages_by_host = {
        "varied": [make_page_variant(seed) for seed in range(1, 141)],
        "unique": [
            make_page_variant(seed, f'<div class="{generate_text(seed, 4)}"></div>')
            for seed in range(1, 601)
        ],
        "wide": [
            make_page_variant(seed, "<section></section>" * 1100)
            for seed in range(1, 31)
        ],
        "named": [
            make_page_variant(seed, class_name=generate_text(seed, 4))
            for seed in range(1, 31)
        ],
    }
    assert_articles_extracted(spark, pages_by_host)


def test_duplicate_pages_count_as_one_article(spark, without_broadcasts):
    def replace_in_page(page, old, new):
        return tuple(part.replace(old, new) for part in page)

    distinct_pages = [make_page("opaque", seed) for seed in range(1, 15)]
    duplicate_page = make_page("opaque", 3)
    boilerplate = generate_text(9000, 60)
    edited_pages = [
        replace_in_page(
            duplicate_page, generate_text(301, 25), generate_text(20_000 + i, 25)
        )
        for i in range(200)
    ]
    pages_by_host = {
        "copies": distinct_pages + [duplicate_page] * 30,
        "flood": distinct_pages + [duplicate_page] * 300,
        "retitled": distinct_pages
        + [
            replace_in_page(
                duplicate_page, generate_text(3, 5), generate_text(30_000 + i, 5)
            )
            for i in range(200)
        ],
        "edits": distinct_pages + edited_pages,
        "long-notice": [
            replace_in_page(
                page, f"<p>{boilerplate}</p>", f"<p>{generate_text(9007, 300)}</p>"
            )
            for page in distinct_pages
        ],
    }
    assert_articles_extracted(spark, pages_by_host)


# Layouts with misleading class names, IDs or tags. Placeholders starting with "story" hold the article text.
MISLEADING_LAYOUTS = {
    "wrapped": """<h1>{story0}</h1><div class="content-sidebar-wrap"><p>{story1}<p>{story2}
        <div class=sidebar>{short}</div></div>""",
    "topics": """<article><h1>{story0}</h1><section id="related-work"><p>{story1}</section>
        <h2 id="social-policy">{story2}</h2><p>{story3} <span class="share-price">{story4}</span></p>
        <div class="google-ad">{short}</div><ol class="comment-list"><li>{long}</ol></article>""",
    "form": """<form><div>{menu}</div><div><p>{story1}<p>{story2}</div><label>Mail</label>
        <footer>{short}</footer></form>""",
    "lists": """<div><ul><li>{menu}</ul><h1>{story0}</h1><p>{story1}</p>
        <ul><li><a href=/>{story2}</a><li><a href=/>{story3}</a></ul></div>""",
    "talkative": "<div class=a><h1>{story0}</h1><p>{story1}<p>{story2}</div><div class=b><p>{long}<p>{short}</div>",
    "lead": """<div class=a><h1>{story0}</h1></div><div class=b><p>{story1}<p>{story2}</div>
        <div><div><p>{long}</div></div>""",
    "tied": "<div class=a><p>{story1}</div><div class=b><p>{twin}</div>",
    "deep": "<div>" * 1200
    + "<nav>{menu}</nav><article><h1>{story0}</h1><p>{story1}</article><footer>{short}</footer>",
}


def test_handles_misleading_names_tags_comments_and_deep_nesting(spark):
    def render_layout(layout: str, seed: int) -> tuple[str, str]:
        article_fields = {
            f"story{i}": generate_text(10 * seed + i, 40 if i else 5)
            for i in range(5)
            if f"story{i}" in layout
        }
        noise_fields = {
            "short": generate_text(-seed, 8),
            "long": generate_text(900 + seed, 700),
            "twin": article_fields["story1"][::-1],
        }
        markup = layout.format(
            menu=f'<a href="/">{generate_text(800 + seed, 3)}</a>',
            **article_fields,
            **noise_fields,
        )
        return markup + "<section></section>" * (seed % 2), " ".join(
            article_fields.values()
        )

    pages_by_host = {
        name: [render_layout(layout, seed) for seed in range(1, 9)]
        for name, layout in MISLEADING_LAYOUTS.items()
    }
    assert_articles_extracted(
        spark,
        pages_by_host
        | {f"lone-{name}": pages[:1] for name, pages in pages_by_host.items()},
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (
            "<nav>only a menu</nav><article></article><div class=ad>and an advert</div>",
            "",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article>" + "".join(f"<p>{text}" for text in paragraphs),
            " ".join(paragraphs),
        ),
    ]
    rows = [(None, f"//host{i}", markup) for i, (markup, _) in enumerate(cases)] * 2
    assert sorted(row.text for row in run_extraction(spark, rows)) == sorted(
        text for _, text in cases * 2
    )
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>un<b>bro</b>ken<br>line<p> two\n words </P>",
            ["unbroken line", "two words"],
        ),
        (
            '<script>var p = "</p>";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F642;&nbsp;1 < 2", ["<b> &amp; é🙂 1 < 2"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><p class="not hidden">c</span></div>',
            ["c"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d<a href='", ["a", "b", "c", "d"]),
    ],
)
def test_parse_page_extracts_visible_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


def test_alignment_skips_optional_nodes_and_preserves_order():
    template = parse_page(
        "<nav></nav><div class=a><p></div><div class=b><h1></h1><p></div>"
    )[0]
    page_tree = parse_page("<div class=b><p><ul></ul></div><nav></nav>")[0]
    assert align_trees(template, page_tree) == [0, 4, 6, -1, -1]


HTML_FRAGMENTS = (
    '<div> </div> <p> </p> <li> <td> <tr> <a <!-- " = > x <div\tid=a>'.split(" ")
)
HTML_FRAGMENTS_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30)


@settings(deadline=None, database=None)
@given(HTML_FRAGMENTS_STRATEGY, HTML_FRAGMENTS_STRATEGY)
def test_merged_template_contains_both_trees(left_fragments, right_fragments):
    left, right = (
        parse_page("".join(fragments))[0]
        for fragments in (left_fragments, right_fragments)
    )
    merged = merge(left, right)
    assert align_trees(left, left) == list(range(len(left.labels)))
    assert -1 not in align_trees(merged, left)
    assert -1 not in align_trees(merged, right, strict=True)
    assert len(merged.labels) == len(left.labels) + align_trees(
        left, right, strict=True
    ).count(-1)


@settings(deadline=None, database=None, max_examples=300)
@given(HTML_FRAGMENTS_STRATEGY, HTML_FRAGMENTS_STRATEGY, st.booleans())
def test_alignment_score_matches_reference_simple_tree_matching(
    left_fragments, right_fragments, strict
):
    left, right = (
        parse_page("".join(fragments))[0]
        for fragments in (left_fragments, right_fragments)
    )

    def score_children(left_parent: int, right_parent: int) -> int:
        scores = Counter()
        for row, slot in enumerate(left.children[left_parent]):
            for column, node in enumerate(right.children[right_parent]):
                match_score = scores[row - 1, column - 1] + score_pair(slot, node)
                scores[row, column] = max(
                    scores[row - 1, column], scores[row, column - 1], match_score
                )
        return max(scores.values(), default=0)

    def score_pair(slot: int, node: int) -> int:
        if left.labels[slot] == right.labels[node]:
            return 3 + score_children(slot, node)
        children_score = (
            0
            if strict or left.tags[slot] != right.tags[node]
            else score_children(slot, node)
        )
        return children_score + (children_score > 0)

    slots = align_trees(left, right, strict)
    pairs = [(slot, node) for node, slot in enumerate(slots) if slot > 0]
    assert all(left.parents[slot] == slots[right.parents[node]] for slot, node in pairs)
    assert sum(
        3 if left.labels[slot] == right.labels[node] else 1 for slot, node in pairs
    ) == score_children(0, 0)
