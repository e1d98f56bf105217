"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns, words
from tests.support import assert_rows_equal, frame, records
from tickbars.llm import queries
from tickbars.llm.html_extraction import infer_templates, extract_main_text, nest
from tickbars.llm.main_text import Template, main_blocks
from tickbars.llm.markup import Page
from tickbars.schemas import LONG, STRING, schema

PAGE_SCHEMA = schema(page_id=LONG, url=STRING, html=STRING)

# Layouts whose markup identifies each section, so extraction needs only a single page.
SEMANTIC_LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{body}
        <aside>{other}</aside><footer>{other}</footer></article>
        <section id="comments"><article>{comments}</article></section></main>
        <form><label>Your name</label><button>Send</button></form>""",
    "labelled": """<div class="page has-sidebar"><div id=cookie-notice>{other}</div>
        <div class="post"><h1>{title}</h1><div class="entry">{body}
        <div class="ad-slot">{other}</div></div></div>
        <div class='sidebar'><p>{other}</div><div class="comment-list">{comments}</div>""",
    "one form": """<form><table><tr><td class="menu">{links}
        <td><h1>{title}</h1>{body}</table></form>""",
}

# Layouts whose boilerplate can only be detected by comparing pages from the same host.
NON_SEMANTIC_LAYOUTS = {
    "soup": """<div><p>A welcome that never changes and is longer than some of the articles are.
        </div><div>{links}</div><div><h1>{title}</h1>{body}<p>Follow us for more.</p></div>
        <div><p>{other}</p></div><div><h3>What readers say</h3>{comments}</div>""",
    "boxes": """<div class=q1>{other}</div><div class=z><h1>{title}</h1>{body}
        <div class=k><h4>See also</h4><p>{other}</p></div><div class=v>{links}</div></div>""",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return a random page's HTML and main text. Its comments may be longer than its article."""

    def make_sentence(n_words: int) -> str:
        return " ".join(words(rng, n_words))

    title, *paragraphs = make_sentence(5), *(
        make_sentence(40) for _ in range(rng.choice([1, 3, 6]))
    )
    comments = (
        f"<div><p>{make_sentence(30)}</p></div>"
        for _ in range(rng.choice([0, 0, 1, 3]))
    )
    page = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        other=make_sentence(8),
        links="".join(f'<a href="/{word}">{word}</a> ' for word in words(rng, 60)),
        comments="".join(comments),
    )
    head = f"<head><title>{title}</title></head>"
    return f"<html>{head}<body>{page}", "\n\n".join([title, *paragraphs])


def extract_text_blocks(source: str) -> list[str]:
    return main_blocks(Page(source), Template())


def test_extracts_articles_from_recorded_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<br?>", "", b))
            for b in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)


def test_extracts_articles_from_all_layouts_and_edge_cases(spark, without_broadcasts):
    rng, cases = random.Random(0), []
    for layout_id, layout in enumerate(
        [*SEMANTIC_LAYOUTS.values(), *NON_SEMANTIC_LAYOUTS.values()]
    ):
        for i in range(30):
            cases.append(
                (f"https://Host{layout_id}.test/{i}", *generate_page(rng, layout))
            )
    for layout_id, layout in enumerate(SEMANTIC_LAYOUTS.values()):
        duplicate_page = generate_page(rng, layout)
        for url in (None, "", f"lone{layout_id}.test"):
            cases.append((url, *generate_page(rng, layout)))
        cases += [
            (f"http://copies{layout_id}.test/{i}", *duplicate_page) for i in range(8)
        ]
        cases += [
            (f"http://host{layout_id}.test/again/{i}", *duplicate_page)
            for i in range(20)
        ]
    long_text = "word " * 300_000 + "end"
    cases += [
        ("host0.test", None, ""),
        ("host0.test", "", ""),
        ("x.test", long_text, long_text),
    ]

    rows = [dict(zip(PAGE_SCHEMA.names, (i, *case))) for i, case in enumerate(cases)]
    pages_df = frame(
        spark, [*rows, *rows[:9], {**rows[0], "page_id": None}], PAGE_SCHEMA
    )
    expected = [(i, url, text, len(text)) for i, (url, _, text) in enumerate(cases)]
    assert_rows_equal(extract_main_text(with_conflicting_columns(pages_df)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(extract_main_text(frame(spark, [], PAGE_SCHEMA)), [])


def test_infers_nested_equivalence_classes_from_occurrence_vectors(spark):
    pages = [f"<h2>Books</h2><ul>{f'<li>title {n}</li>' * n}</ul>" for n in range(1, 6)]
    rows = [
        {"page_id": i, "url": "http://a.test", "html": page}
        for i, page in enumerate(pages)
    ]
    tokens = {
        row["token"]: row
        for row in records(infer_templates(frame(spark, rows, PAGE_SCHEMA)))
    }
    page = Page(pages[0])
    root, heading, item_list, item = (tokens[element.role] for element in page.elements)
    static_block, dynamic_block = (tokens.get(block.token) for block in page.blocks)
    assert (
        root["vector"] == heading["vector"] == static_block["vector"] != item["vector"]
    )
    assert item["parent"] == item_list["token"] and dynamic_block is None
    assert all(row["valid"] for row in tokens.values())
    assert (heading["chars"], item["chars"]) == (0, 21)


@pytest.mark.parametrize(
    ("sequence", "intact"),
    [
        ([1, 3, 4, 9, 3, 4, 2], {10, 20}),
        ([1, 3, 2, 4], {10}),
        ([1, 3, 4, 4, 3, 2], {10}),
    ],
)
def test_interleaved_or_reordered_classes_are_not_intact(sequence, intact):
    nesting = nest(sequence, {1: 10, 2: 10, 3: 20, 4: 20})
    assert {class_id for class_id, *_, is_intact in nesting if is_intact} == intact


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1D518; &amp;amp;", ["a&b <i> é𝔘 &amp;"]),
        (
            "<P>one\n\t two&nbsp;<b>th</b>ree<br>four<p>five</div>",
            ["one two three four", "five"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2 <a href=x>and</a> 3 > 2<p hidden>no</p><p',
            ["1 < 2 and 3 > 2"],
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><h2>d</h2><pre>e\n f</pre>g",
            [*"abcd", "e f", "g"],
        ),
        ("<article><p>text<table><tr><td>a<td>b<tr><td>c</table>", ["text", *"abc"]),
        ("<div>one<br> <br>two<br>lines</div>", ["one", "two lines"]),
        (
            "<h2>t</h2><div><div class=s><p>a</div><div class=s><p>bb</div></div>",
            ["t", "a", "bb"],
        ),
        (
            "<div><h1>t</h1><p>the story</div><div><p>a longer remark</div>",
            ["t", "the story"],
        ),
        ('<p class="siteHeader">no<p id=ad300>no<p class="c3ad7">yes', ["yes"]),
        ("<nav>only a menu</nav>", []),
    ],
)
def test_converts_markup_to_plain_text_blocks(source, blocks):
    assert extract_text_blocks(source) == blocks


def test_parses_pathological_markup_in_linear_time():
    assert extract_text_blocks(f"&#{'9' * 5000}; &#{'0' * 5000}65;") == ["\ufffd A"]
    assert extract_text_blocks("<div>" * 20_000 + "deep" + "</span></p>" * 20_000) == [
        "deep"
    ]
    assert extract_text_blocks("text" + "<a x='" * 50_000) == ["text"]
    assert extract_text_blocks("text" + "<script " * 50_000) == ["text"]


TAGS = "div p article main h1 li td nav form script b a".split()


@given(
    st.lists(
        st.sampled_from([*(f"<{s}{t}>" for s in ("", "/") for t in TAGS), *"<>&'x "])
    )
)
def test_blocks_are_stripped_and_non_empty_for_arbitrary_markup(fragments):
    assert all(
        block == block.strip() != ""
        for block in extract_text_blocks("".join(fragments))
    )
