"""Test that main text extraction removes host templates and boilerplate from synthetic pages."""

import html
import random
import re

import pytest

from scorekit.llm import queries
from scorekit.llm.extraction import BoilerplateConfig, extract_main_text
from scorekit.llm.html_blocks import BlockRole, parse_blocks
from tests.llm.corpus import to_multiset, pages, generate_text

MOTTO = generate_text(-1, 12)
LEGAL = generate_text(-2, 25)
OFFER = generate_text(-3, 15)


def build_plain_page(*paragraphs: str, extra: str = "") -> str:
    """Build an HTML page with no semantic markup to identify its boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=a>{MOTTO}</div><div class=b>{body}</div>{extra}<div class=c>{LEGAL}</div>"


def texts(spark, rows, **settings) -> dict:
    result_df = extract_main_text(pages(spark, rows), BoilerplateConfig(**settings))
    return {row.page_id: row.text for row in result_df.collect()}


def get_shuffle_write_bytes(node) -> int:
    """Return the total shuffle bytes written by an executed plan, excluding reused exchanges."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_write_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_write_bytes(node.plan())
    children = node.children()
    is_shuffle = node.nodeName() == "Exchange"
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value() if is_shuffle else 0
    )
    return node_bytes + sum(
        get_shuffle_write_bytes(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> c<p>d<br>e</p>f", "ab c d e f"),
        (
            "<p> x &amp;\n\t y&#33; &lt;p&gt; &eacute;&bogus; 1 < 2</p>",
            "x & y! <p> é&bogus; 1 < 2",
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><style>p{}</style><!-- <p>c -->x',
            "x",
        ),
        ('<p title="a > b">x</p><svg/>y<script>never closed', "x y"),
        ("<header>h</header><nav>n</nav>x<aside>s</aside><form>f</form><footer>f", "x"),
        (
            "<div class='cookie-notice'>c</div><div id=comments><p>c</div><p hidden>h<p>x",
            "x",
        ),
        (
            "o<article><header><h1>T</h1>by me</header><p>x<div class=ad>ad</div>y</article>o",
            "T x y",
        ),
        ("<form><div class=has-sidebar><main>x</main></div></form>", "x"),
        ("<p>x</p><div class=comments><article>c</article></div>", "x"),
        (
            "<ul><li><a href=/>Home<li><a href=/>News</ul><p>see <a href=/>it</a> here",
            "see it here",
        ),
        (
            "<form><nav>n</nav><h1><a href=/>T</a></h1>x<div class=ad>ad</div></form>",
            "T x",
        ),
        ("<header><h1>Site</h1></header><nav>n</nav>", ""),
        ("</div></p>x</b><div", "x"),
        pytest.param(
            "<div>" * 50_000 + "x" + "</i>" * 50_000 + "&#" + "1" * 5000,
            "x�",
            id="deep",
        ),
    ],
)
def test_parses_visible_text_blocks(page, expected):
    content = [
        block.text for block in parse_blocks(page) if block.role != BlockRole.FURNITURE
    ]
    assert " ".join(content) == expected


def test_detects_host_template_from_repetition_alone(spark):
    rows = [
        (i, f"https://A.test:80/{i}", build_plain_page(generate_text(i, 40), f"{i}."))
        for i in range(10, 15)
    ]
    rows += [
        (i, "http://b.test", f"<p>{MOTTO}<p>{generate_text(i, 30)} {LEGAL}")
        for i in (20, 21, 22)
    ]
    rows += [
        (30, "http://c.test", build_plain_page("alone")),
        (31, None, build_plain_page("no host")),
    ]
    assert texts(spark, rows) == {
        **{i: f"{generate_text(i, 40)} {i}." for i in range(10, 15)},
        **{i: generate_text(i, 30) for i in (20, 21, 22)},
        30: f"{MOTTO} alone {LEGAL}",
        31: f"{MOTTO} no host {LEGAL}",
    }


def test_removes_unique_text_outside_article_container(spark):
    body = generate_text(1, 90)
    comment = f"<div><div>{generate_text(2, 20)}</div></div>"
    rows = [
        (
            1,
            None,
            f"{comment}<div><div><h1>T</h1></div><p>{body}<table><td>x</table></div>{comment}",
        ),
        (2, None, "<div class=a><h1>A longer title</h1></div><div>Brief</div>"),
    ]
    assert texts(spark, rows) == {1: f"T {body} x", 2: "A longer title Brief"}


def test_preserves_duplicate_articles_and_quotations(spark):
    quote = generate_text(-4, 30)
    articles = {i: [generate_text(i, 50), quote][: 1 + (i < 13)] for i in range(10, 20)}
    articles |= {20: articles[15], 21: []}
    rows = [
        (i, "http://a.test", build_plain_page(*article))
        for i, article in articles.items()
    ]
    assert texts(spark, rows) == {
        i: " ".join(article) for i, article in articles.items()
    }


@pytest.mark.parametrize("shard_bytes", [700, 20_000, 2**22])
def test_counts_repeats_per_host_regardless_of_shard_size(spark, shard_bytes):
    rare_text = generate_text(-5, 15)
    extras = [OFFER] * 10 + [rare_text] * 9 + [""] * 181
    random.Random(0).shuffle(extras)
    rows = [
        (
            i,
            "http://a.test",
            build_plain_page(generate_text(i, 40), extra=f"<div class=d>{extra}</div>"),
        )
        for i, extra in enumerate(extras, 10)
    ]
    assert texts(spark, rows, shard_bytes=shard_bytes) == {
        i: generate_text(i, 40) for i, _, _ in rows
    }
    actual = texts(spark, rows, min_pages=10, shard_bytes=shard_bytes)
    assert actual == {
        i: generate_text(i, 40) + f" {rare_text}" * (extra == rare_text)
        for i, extra in enumerate(extras, 10)
    }


@pytest.mark.parametrize("shard_bytes", [20_000, 2**22])
def test_removes_notice_shared_by_two_pages_of_large_host(spark, shard_bytes):
    notice = f"<div class=d>{OFFER}</div>"
    rows = [
        (
            i,
            "http://a.test",
            build_plain_page(generate_text(i, 40), extra=notice * (i < 12)),
        )
        for i in range(10, 610)
    ]
    assert texts(spark, rows, shard_bytes=shard_bytes) == {
        i: generate_text(i, 40) for i, _, _ in rows
    }


def test_sharded_host_shuffles_fewer_bytes_than_input_html(spark):
    rows = [
        (i, "http://a.test", build_plain_page(generate_text(i, 600)))
        for i in range(10, 410)
    ]
    result_df = extract_main_text(
        pages(spark, rows), BoilerplateConfig(shard_bytes=100_000)
    )
    assert {row.page_id: row.text for row in result_df.collect()} == {
        i: generate_text(i, 600) for i, _, _ in rows
    }
    shuffle_bytes = get_shuffle_write_bytes(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert 0 < shuffle_bytes < sum(len(page.encode()) for _, _, page in rows)


@pytest.mark.parametrize("shard_bytes", [1, 2000])
@pytest.mark.parametrize("min_pages", [2, 3])
def test_matches_single_shingles_across_shards_despite_hash_collisions(
    spark, shard_bytes, min_pages
):
    # Each phrase is exactly one shingle and appears on two or three pages. With shard_bytes=1
    # there are far fewer hash values than shingles, so nearly all of them collide.
    rows, expected = [], {}
    for i in range(10, 70):
        phrase, n_pages = (
            (generate_text(100 + i // 5, 8), 2)
            if i % 5 < 2
            else (generate_text(200 + i // 5, 8), 3)
        )
        comment = f"<div class=d>a{i} {phrase} b{i}</div>"
        rows.append(
            (i, "http://a.test", f"<div class=b>{generate_text(i, 60)}</div>{comment}")
        )
        expected[i] = (
            f"{generate_text(i, 60)} a{i} "
            + f"{phrase} " * (n_pages < min_pages)
            + f"b{i}"
        )
    actual = texts(
        spark, rows, min_pages=min_pages, min_run_words=1, shard_bytes=shard_bytes
    )
    assert actual == expected


def test_preserves_duplicate_article_with_shorter_unique_comments(spark):
    rows = [
        (i, "http://a.test", build_plain_page(generate_text(i, 40)))
        for i in range(10, 20)
    ]
    for i in (20, 21):
        comment = f"<div class=d>{generate_text(i, 30)}</div>"
        rows.append(
            (i, "http://a.test", build_plain_page(generate_text(9, 200), extra=comment))
        )
    assert texts(spark, rows)[20] == f"{generate_text(9, 200)} {generate_text(20, 30)}"


def test_detects_template_despite_empty_pages_and_duplicate_rows(spark):
    rows = [
        (i, "http://a.test", f"<p>{generate_text(i, 40)}<p>{LEGAL}")
        for i in range(10, 15)
    ]
    rows += rows[:1] * 20 + [(i, "http://a.test", "") for i in range(20, 40)]
    assert texts(spark, rows) == {
        i: generate_text(i, 40) * (i < 20) for i, _, _ in rows
    }


@pytest.mark.parametrize(
    "names", [("id=a", "id=b", "id=c"), ("class=c1", "class=c2", "class=c3")]
)
def test_removes_multiple_unmarked_templates_when_none_has_a_majority(spark, names):
    articles = {i: [generate_text(i, 40), OFFER][: 1 + (i < 14)] for i in range(10, 40)}
    articles[40] = articles[20]
    rows = []
    for i, article in articles.items():
        header = generate_text(100 + i % 3, 15)
        footer = f"{generate_text(200 + i % 3, 50)} {i}"
        parts = zip(names, (header, "<p>".join(article), footer))
        rows.append(
            (
                i,
                "http://a.test",
                "".join(f"<div {attr}>{text}</div>" for attr, text in parts),
            )
        )
    actual = texts(spark, rows, shard_bytes=5000)
    assert actual == {i: " ".join(article) for i, article in articles.items()}


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p class=x>{}<p class=x>{}<p class=x>{}</div>",
        "<article><div>{}</div><div>{}</div><div>{}</div></article>",
        "<section><p>{}</section><section><p>{}<p>{}</section>",
    ],
)
def test_preserves_quotation_in_multi_element_article(spark, layout):
    parts = {
        i: (generate_text(i, 60), generate_text(i + 50, 30), LEGAL * (i < 13))
        for i in range(10, 20)
    }
    rows = [(i, "http://a.test", layout.format(*part)) for i, part in parts.items()]
    assert texts(spark, rows) == {
        i: " ".join(part).strip() for i, part in parts.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "http://a.test", None),
        (2, "http://a.test", ""),
        (None, "not a url", "<p>🙂 é"),
        (3, "http://b.test", f"<p>{LEGAL}"),
        (3, "http://b.test", f"<p>{LEGAL}"),
        (3, None, long_text),
    ]
    expected = ["", "", "🙂 é", LEGAL, LEGAL, long_text]
    result_df = extract_main_text(pages(spark, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected)
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, _, page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    actual = queries.main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
