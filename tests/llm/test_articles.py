"""Tests for article extraction. All pages built here are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatrun.llm.articles import extract_articles
from heatrun.llm.markup import parse_page
from heatrun.llm.queries import page_articles
from heatrun.llm.templates import with_templates
from tests.llm.corpora import prose, read_stored_rows, table
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)

# In these layouts {title} and {body} are the article; {a}, {b} and {c} are non-article text that varies between pages.
MARKED_LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>{a}</a></nav><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{b}</aside><form><label>Mail</label><input></form><section><article><p>{c}</article>
        </section></article></main><footer>{a}</footer>""",
    "named": """<body class=has-sidebar><div id=siteHeader>{a}</div><div class="wrap sidebar-left"><div class=post>
        <div class=post-header><h1>{title}</h1></div><div class=post-body>{body}<div class="ad-slot">{b}</div></div>
        </div></div><div id=comments><div class=c><p>{c}</p></div></div><div class=cookie_bar>We track you.</div>""",
    "one-form": """<form action=x><div role=navigation>{a}</div><main><h1>{title}</h1>{body}<p hidden>{b}</p>
        <div style="display: none">{c}</div><script>if (a < b) document.write("<p>{a}</p>")</script></main></form>""",
}
UNMARKED_LAYOUTS = {
    "soup": """<div><div>The Daily Example</div><div><a href=/a>{a}</a> <a href=/b>News</a></div></div><div><div>
        <h1>{title}</h1>{body}<div>Thank you for reading us every day.</div><div><a href=/x>{b}</a></div></div>
        <div><div>Readers say</div><div>{c}</div></div></div><div>Printed on recycled pixels.</div>""",
    "table": """<table><tr><td colspan=2>The Old Example<tr><td><a href=/>{a}</a><br>{b}<td><h2>{title}</h2>{body}
        <p>Send corrections to the desk.<tr><td>Est. 1996</table>""",
    "insets": """<div><h1>{title}</h1><div><div>Advertisement</div><div>{a}</div></div>{body}<div><h3>Reader comments
        </h3><div><p>{b}</p></div><div><p>{c}</p></div></div></div>""",
    "split": """<div class=x1><h1>{title}</h1></div><div class=yy><a href=/>{a}</a></div><div class=zz>{body}</div>
        <div class=ww><span>Next up:</span> {b}</div><div class=vv>Made with care.</div>""",
}


def generate_site_pages(rng, name, layout, n_pages):
    for page_no in range(n_pages):
        blocks = [
            prose(rng, 5),
            *(prose(rng, rng.randint(30, 60)) for _ in range(rng.randint(1, 5))),
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        filler = {slot: prose(rng, 8) for slot in "abc"}
        yield f"https://{name}.example/{page_no}", layout.format(
            title=blocks[0], body=body, **filler
        ), "\n".join(blocks)


def assert_extracted(spark, cases):
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    pages_df = table(
        spark, rows, page_id="int64", url="string", html="string"
    ).selectExpr("*", "1 AS host", "2 AS text")
    articles_df = extract_articles(pages_df).orderBy("page_id")
    assert collect_rows(articles_df.select("url", "text")) == [
        (url, text) for url, _, text in cases
    ]


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def extract_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    articles_df = page_articles(spark, corpus_dir)
    assert (
        articles_df.schema.simpleString()
        == "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )
    pages = read_stored_rows(corpus_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        collect_rows(articles_df),
        [
            (i, url, extract_text(page), len(extract_text(page)))
            for i, url, page in pages
        ],
    )


@pytest.mark.parametrize(
    "limits", [{}, SMALL_LIMIT_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_templates_extract_articles_without_semantic_markup(spark, limits):
    rng = random.Random(4)
    layouts = MARKED_LAYOUTS | UNMARKED_LAYOUTS
    cases = [
        case
        for name, layout in layouts.items()
        for case in generate_site_pages(rng, name, layout, 12)
    ]
    cases += [
        case
        for name, layout in MARKED_LAYOUTS.items()
        for case in generate_site_pages(rng, f"lone-{name}", layout, 1)
    ]
    with session_settings(spark, limits):
        assert_extracted(spark, cases)


# (page, expected article text) pairs. {t} is the title; {long}, {short}, {x} and {other} vary between pages.
ARTICLE_SHAPES = [
    *(
        (
            f"{prefix}<h1>{{t}}</h1><{tag}><p>{{long}}</p></{tag}><{tag}><p>{{short}}</p></{tag}>",
            "{t}|{long}|{short}",
        )
        for prefix in ("<main>", "<div>", "")
        for tag in ("section", "div")
    ),
    (
        "<main><header><h1>{t}</h1></header><div><div><p>{long}</div></div><div><p>{short}</div>",
        "{t}|{long}|{short}",
    ),
    (
        "<main><section><h1>{t}</h1><p>{long}</section><section><p>{short}</section>",
        "{t}|{long}|{short}",
    ),
    (
        '<article class="post comments-open"><h2>{t}</h2><p>{long}</p></article>',
        "{t}|{long}",
    ),
    (
        '<div class="entry share-ready"><h2>{t}</h2><p>{long}</div><div class="post comment"><p>{other}',
        "{t}|{long}",
    ),
    (
        "<article><h1>{t}</h1><p>{long} See <a class=related-link>{x}</a> now.",
        "{t}|{long} See {x} now.",
    ),
    (
        "<article><h1>{t}</h1><p>{long}</p><section id=market-share><p>{short}</section>",
        "{t}|{long}|{short}",
    ),
    (
        "<article><h1>{t}</h1><h2>Abstract</h2><p>{long}</p><span class=share>{other}</span>",
        "{t}|Abstract|{long}",
    ),
    (
        "<article><h1>{t}</h1><p>{long}<section><h2>Market share</h2><p>{short}",
        "{t}|{long}|Market share|{short}",
    ),
    (
        "<article><h1>{t}</h1><p>{long}<table><tr><th>Weight<td>{x}<td>kg</table>",
        "{t}|{long}|Weight|{x}|kg",
    ),
    (
        "<article><h1>{t}</h1><p>{long}</p><ul><li><a href=/>{x}</a></ul><p>{short}",
        "{t}|{long}|{x}|{short}",
    ),
]
LABELLED_COMMENTS = [
    (
        "<div><h1>{t}</h1><p>{long}</p><div><h3>Kommentare</h3><div><p>{other}</div></div></div>",
        "{t}|{long}",
    ),
    (
        "<div><h1>{t}</h1><p>{long}</p><h3>Kommentare</h3><p>{other}</p></div>",
        "{t}|{long}",
    ),
]


def test_preserves_article_text_regardless_of_host_size(spark):
    rng = random.Random(12)
    cases = []
    word_counts = {"t": 5, "long": 90, "short": 20, "x": 3, "other": 9}
    for n_pages in (2, 3, 12):
        for shape_no, (page, text) in enumerate(
            ARTICLE_SHAPES + LABELLED_COMMENTS * (n_pages > 2)
        ):
            for _ in range(n_pages):
                slots = {slot: prose(rng, n) for slot, n in word_counts.items()}
                url = f"https://shape-{shape_no}-of-{n_pages}.example/"
                cases.append(
                    (
                        url,
                        f"<nav>Home</nav>{page}".format(**slots),
                        text.format(**slots).replace("|", "\n"),
                    )
                )
    assert_extracted(spark, cases)


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rng = random.Random(13)
    layout = UNMARKED_LAYOUTS["split"]
    pages = [
        *generate_site_pages(rng, "a", layout, 7),
        *generate_site_pages(rng, "a", f"{layout}<center>We are hiring.</center>", 5),
    ]
    parsed = [parse_page(page) for _, page, _ in pages]
    tokens_by_vector = defaultdict(set)
    counts = [Counter(node.token for node in nodes) for nodes in parsed]
    for token in set().union(*counts):
        tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    expected = [
        sorted(tokens)
        for vector, tokens in tokens_by_vector.items()
        if len(tokens) > 1 and vector.count(0) <= 9
    ]

    rows = [("a", page_id, page) for page_id, (_, page, _) in enumerate(pages)]
    matched_df = with_templates(
        table(spark, rows + rows[:1], host="string", page_id="int64", html="string")
    )
    classes_df = (
        matched_df.selectExpr("inline(host_template.entries)")
        .groupBy("class_id")
        .agg({"token": "collect_set"})
    )
    assert sorted(sorted(tokens) for _, tokens in collect_rows(classes_df)) == sorted(
        expected
    )
    assert len(expected) == 2 and matched_df.count() == 13


def test_infers_template_for_rare_layout_on_large_host(spark):
    rng = random.Random(7)
    cases = []
    for name, n_common, n_rare in (("large", 49, 12), ("larger", 200, 3)):
        cases += generate_site_pages(rng, name, MARKED_LAYOUTS["semantic"], n_common)
        cases += generate_site_pages(rng, name, UNMARKED_LAYOUTS["insets"], n_rare)
    assert_extracted(spark, cases)


@pytest.mark.parametrize(
    "limits", [{}, SMALL_LIMIT_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_handles_six_unmarked_layouts_on_one_host(spark, limits):
    rng = random.Random(8)
    layouts = [
        *UNMARKED_LAYOUTS.values(),
        "<section><h1>{title}</h1>{body}<div><div>Sponsored</div><div>{a}</div></div></section><div>Bye now.</div>",
        "<div><a href=/>{a}</a></div><div><h1>{title}</h1>{body}<div>Tell a friend.</div></div><center>{b}</center>",
    ]
    with session_settings(spark, limits):
        assert_extracted(
            spark,
            [
                case
                for layout in layouts
                for case in generate_site_pages(rng, "mixed", layout, 12)
            ],
        )


def test_page_missing_optional_block_still_matches_template(spark):
    rng = random.Random(10)
    cases = []
    for layout in (UNMARKED_LAYOUTS["soup"], UNMARKED_LAYOUTS["insets"]):
        cases += generate_site_pages(
            rng, "optional", f"{layout}<center>We are hiring.</center>", 11
        )
        cases += generate_site_pages(rng, "optional", layout, 1)
    assert_extracted(spark, cases)


def test_removes_long_boilerplate_around_short_articles(spark):
    rng = random.Random(11)
    long_layout = UNMARKED_LAYOUTS["table"].replace("Est. 1996", prose(rng, 400))
    assert_extracted(
        spark,
        [
            *generate_site_pages(rng, "wordy", long_layout, 12),
            *generate_site_pages(rng, "wordy", MARKED_LAYOUTS["semantic"], 60),
        ],
    )


def test_duplicate_articles_with_rare_markup_are_not_treated_as_template(spark):
    rng = random.Random(9)
    cases = []
    for n_copies in (3, 9):
        name, title, body = f"copies-{n_copies}", prose(rng, 5), prose(rng, 80)
        duplicate_layout = (
            UNMARKED_LAYOUTS["soup"]
            .replace("{title}", title)
            .replace("{body}", f"<p>{body}</p><pre>a = 1</pre>")
        )
        cases += generate_site_pages(rng, name, UNMARKED_LAYOUTS["soup"], 60)
        cases += [
            (url, page, f"{title}\n{body}\na = 1")
            for url, page, _ in generate_site_pages(
                rng, name, duplicate_layout, n_copies
            )
        ]
    assert_extracted(spark, cases)


def test_shared_article_text_is_not_treated_as_template(spark):
    rng = random.Random(5)
    cases = []
    for name, layout in (
        ("semantic", MARKED_LAYOUTS["semantic"]),
        ("soup", UNMARKED_LAYOUTS["soup"]),
    ):
        site_pages = list(generate_site_pages(rng, name, layout, 10))
        url, page, text = site_pages[0]
        quoted_case = (
            url,
            page.replace("</p>", "</p><blockquote>A quote.</blockquote>", 1),
            text,
        )
        title, first, *rest = text.split("\n")
        cases += [
            *site_pages[1:],
            *[(*quoted_case[:2], "\n".join([title, first, "A quote.", *rest]))] * 5,
        ]
    shared_text_layout = MARKED_LAYOUTS["semantic"].replace(
        "{body}", "{body}<p>A stock phrase.</p>"
    )
    cases += [
        (url, page, f"{text}\nA stock phrase.")
        for url, page, text in generate_site_pages(
            rng, "semantic", shared_text_layout, 9
        )
    ]
    cases += list(generate_site_pages(rng, "mirror", MARKED_LAYOUTS["named"], 1)) * 9
    assert_extracted(spark, cases)


def test_handles_edge_case_pages(spark):
    long_text = prose(random.Random(6), 100_000)
    assert_extracted(
        spark,
        [
            (None, None, ""),
            ("", "", ""),
            (None, "just  text", "just text"),
            ("not a url", "<nav>only a menu</nav>", ""),
            (
                "a.example",
                "<P title='a > b'>&lt;b&gt; &#233;&amp;amp;\n\t<B>o</B>k<BR>1 < 2",
                "<b> é&amp; ok\n1 < 2",
            ),
            (
                "http://b.example",
                '<ul><li>one<li>two</ul><p>cut <a href="x',
                "one\ntwo\ncut",
            ),
            ("http://c.example", "<div>" * 5000 + "deep<!-- never closed <p>", "deep"),
            ("http://d.example", f"<article><p>{long_text}", long_text),
        ],
    )


def test_preserves_headings_regardless_of_anchor_id(spark):
    page = """<article><h1 id=social-ants>Social ants</h1><p>One.</p><h2><span id=Market_share>Market share</span></h2>
        <p>Two.</p><h3 class=share-title>Pass it on</h3><div id=comments><h3 id=all>All</h3><p>Nice.</div></article>"""
    assert_extracted(spark, [(None, page, "Social ants\nOne.\nMarket share\nTwo.")])


@pytest.mark.parametrize(
    "inset",
    [
        "<script src=/js/>var a = 1</script>",
        "<iframe src=//ads.example/>No frames.</iframe>",
        "<button formaction=/buy/>Buy</button>",
        '<script src="/js/"/>',
        "<svg class=icon />",
    ],
)
def test_self_closing_tag_requires_slash_outside_attribute_value(inset):
    assert [
        node.text for node in parse_page(f"<p>One. {inset} Two.</p>") if node.text
    ] == ["One. Two."]


def test_empty_input_returns_no_articles(spark):
    assert_extracted(spark, [])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b x='> <script> < > &# <br/>".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert nodes[0].end == len(nodes)
    assert all(
        node.parent < index < node.end <= nodes[node.parent].end
        for index, node in enumerate(nodes)
        if index
    )
