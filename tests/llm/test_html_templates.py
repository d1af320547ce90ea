"""Tests for HTML template inference and main text extraction. All sites and pages are synthetic."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from marketmill.llm.html_templates import infer_templates, extract_main_text
from tests.llm.corpora import to_multiset, prose, table


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def assert_extracts(spark, cases):
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    result = sorted(extract_main_text(make_pages(spark, rows)).collect())
    assert [tuple(row) for row in result] == [
        (i, url, "\n\n".join(blocks)) for i, (url, _, blocks) in enumerate(cases)
    ]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_unlabelled_page(i):
    """Build a page with no semantic section markup. On some pages the teaser is longer than the article."""
    blocks = [prose(3 if i % 5 == 0 else 90, (i, n)) for n in range(1 + i % 4)] + [
        "All rights kept."
    ] * (i % 3 > 0)
    html = (
        f"<body><div class=a>Welcome to the finest site there is</div><div class=b id=post-{i}><h1>Title {i}</h1>"
        f"<div class=c>{to_html_paragraphs(blocks)}<div class=d>Tell all your friends</div></div>"
        f"<div class=e>{prose(15, i)}</div></div>{'<div class=f>Sale on now</div>' * (i % 2)}</body>"
    )
    return f"https://Plain.example:443/{i}", html, [f"Title {i}", *blocks]


def make_labelled_page(i, url):
    blocks = [prose(12, (url, i, n)) for n in range(3)]
    html = (
        "<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a='</p><p>no';</script></head>"
        "<body class='has-sidebar'><header><h1>Site</h1></header><nav><ul><li><a href=/>Home<li>News</ul></nav>"
        f"<div id=cookieNotice>We use cookies</div><main><article><header><h1>Title {i}</h1></header>"
        f"{to_html_paragraphs(blocks[:2])}<div class='ad-slot'>{prose(9, i)}</div><!-- <p>no</p> -->{to_html_paragraphs(blocks[2:])}"
        f"<form><label>Mail</label></form></article><section class=comments><article>{prose(200, -i)}</article>"
        f"</section></main><aside>{prose(50, i)}</aside><footer>&copy; Site</footer></body></html>"
    )
    return url, html, [f"Title {i}", *blocks]


def test_template_separates_article_from_unlabelled_boilerplate(spark):
    assert_extracts(spark, [make_unlabelled_page(i) for i in range(30)])


def test_removes_labelled_boilerplate_with_and_without_template(spark):
    urls = ["http://news.example/a"] * 10 + [
        "http://alone.example/",
        None,
        "not an address",
    ]
    assert_extracts(spark, [make_labelled_page(i, url) for i, url in enumerate(urls)])


def test_preserves_article_when_all_host_pages_are_duplicates(spark):
    assert_extracts(spark, [make_labelled_page(1, "http://mirror.example/")] * 12)


def test_preserves_duplicate_articles_with_distinct_titles(spark):
    blocks = [prose(40, n) for n in range(3)]

    def make_retitled_page(i):
        return (
            "http://wire.example/",
            f"<div><h1>Title {i}</h1>{to_html_paragraphs(blocks)}</div>",
            [f"Title {i}", *blocks],
        )

    assert_extracts(spark, [make_retitled_page(i) for i in range(12)])


def test_preserves_duplicate_articles_mixed_with_longer_unique_articles(spark):
    story = prose(50, "story")
    quote = prose(6, "quote")

    def make_page(host, title, blocks, quotes, start_tag="article", boilerplate=""):
        body = (
            to_html_paragraphs(blocks)
            + "".join(f"<blockquote>{text}</blockquote>" for text in quotes)
            + boilerplate
        )
        html = f"<div class=a>Welcome</div><{start_tag}><h1>{title}</h1>{body}</{start_tag.split()[0]}>"
        return f"http://{host}.example/", html, [title, *blocks, *quotes]

    footer, cases = "<p>Thanks for reading</p>", []
    for i in range(10):
        unique_article = f"Title {i}", [prose(500, i)], []
        cases += [
            make_page(host, *unique_article)
            for host in ("exact", "retitled", "dated", "boxed")
        ]
        cases += [
            make_page("exact", "Copied", [story], [quote]),
            make_page("retitled", f"Copy {i}", [story], [quote]),
            make_page("dated", f"Copy {i}", [f"Posted on day {i}", story], [quote]),
            make_page("boxed", "Copied", [story], [quote], "article class=wire"),
            make_page("unlabelled", "Copied", [story], [quote], "div", footer),
            make_page("unlabelled", *unique_article, "div", footer),
        ]
    with_teasers = [
        (url, f"{html}<div class=e>{prose(15, i)}</div>", blocks)
        for i, (url, html, blocks) in enumerate(cases)
    ]
    assert_extracts(spark, with_teasers)


def test_removes_boilerplate_found_on_half_of_pages_or_in_empty_article(spark):
    def make_page(i):
        blocks = [prose(80, i)] * (i > 0)
        offer = "<div class=f>Sale on now</div>" * (i % 2)
        html = f"<article><h1>Title {i}</h1>{to_html_paragraphs(blocks)}{offer}<div>Thanks for reading</div></article>"
        return "http://offers.example/", html, [f"Title {i}", *blocks]

    assert_extracts(spark, [make_page(i) for i in range(20)])


def test_removes_boilerplate_longer_than_article(spark):
    def make_short_page(i):
        blocks = [prose(8, (i, n)) for n in range(2)]
        html = f"<div class=a><h1>Title {i}</h1>{to_html_paragraphs(blocks)}</div><div class=b>{prose(200, 'terms')}</div>"
        return "http://brief.example/", html, [f"Title {i}", *blocks]

    assert_extracts(spark, [make_short_page(i) for i in range(12)])


def test_preserves_inline_words_shared_by_all_pages(spark):
    def make_page_with_quote(i):
        quote = prose(30, (i, "said"))
        name = prose(2, (i, "name"))
        body = prose(30, (i, "more"))
        html = f"<article><p><q>{quote}</q>, said <b>{name}</b>.</p><p>{body}</p><p>Thanks for reading</p></article>"
        return "http://quotes.example/", html, [f"{quote}, said {name}.", body]

    assert_extracts(spark, [make_page_with_quote(i) for i in range(12)])


def test_template_classes_are_nested_by_frequency(spark):
    pages = make_pages(
        spark, [(i, *make_unlabelled_page(i)[:2]) for i in range(30)]
    ).withColumn("host", F.lit(1).cast("long"))
    classes = json.loads(infer_templates(pages, 3, 0.05).first().template)
    root, *children = [
        (template_class["outer"], len(template_class["slots"]))
        for template_class in classes
    ]
    assert root == (None, 10) and sorted(children) == [(0, 1), (0, 2)]


def test_handles_malformed_and_edge_case_html(spark):
    paragraphs = [prose(10, i) for i in range(5000)]
    cases = {
        "<article><p><b>One\n <i>t</i>wo<br>three<p>a &lt;b&gt; &amp;amp; &#x1F600; &am": [
            "One two three",
            "a <b> &amp; 😀 &am",
        ],
        "<ARTICLE><P title='a>b'>1 < 2</p>loose</span> <a href=x>link</a><hr>end": [
            "1 < 2",
            "loose link",
            "end",
        ],
        "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><script>never closed": [
            "a",
            "b",
            "c",
            "d",
        ],
        "<a name=top><p>After an anchor that is never closed": [
            "After an anchor that is never closed"
        ],
        "<form><div><h1>Head</h1><p>Body text</p></div></form>": ["Head", "Body text"],
        "<nav>Menu</nav><article></article><footer>End</footer>": [],
        "just text &#" + "9" * 5000 + ";": ["just text \ufffd"],
        "<div>" * 20_000 + "deep": ["deep"],
        f"<article>{to_html_paragraphs(paragraphs)}</article>": paragraphs,
        "": [],
        None: [],
    }
    assert_extracts(
        spark,
        [(f"http://host{i}.example", *case) for i, case in enumerate(cases.items())],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "http://a.example", "<p>one"),
        (1, "http://a.example", "<p>one"),
        (None, "http://a.example", "<p>two"),
    ]
    assert to_multiset(
        extract_main_text(make_pages(spark, rows)).collect()
    ) == to_multiset((*row[:2], row[2][3:]) for row in rows)
    assert extract_main_text(make_pages(spark, [])).collect() == []
