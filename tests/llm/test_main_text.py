import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.filters.main_text import (
    content_threshold,
    extract_main_text,
    gaussian_smoothing,
    main_text,
)
from millrace.llm.queries import page_texts, read_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_by_key,
    documents,
    generate_text,
)

ONE = generate_text(1, 60)
TWO = generate_text(2, 90)
NOISE = generate_text(3, 200)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End</p>"
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 8 + "</ul>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section id='comments'><article>{NOISE}</article></section></main><footer>{NOISE}</footer>",
    "named": f"<div class='cookieNotice'>{NOISE}</div><div class='page has-sidebar'>"
    f"<div>{BODY}</div><div id='sidebar2'><p>{NOISE}</div><div class='comment-list'><p>{NOISE}",
    "unnamed": f"<div>{MENU}</div><div><b>Buy</b> <i>now</i></div><div>{BODY}</div>"
    f"<div>{MENU}</div><div><span>All rights</span> <span>reserved</span></div>",
    "table": f"<table><tr><td>{MENU}Log in<td>{BODY}<tr><td>Imprint</table>",
    "interrupted": f"<div>{NOISE}</div><article><div class='ad'>{NOISE}</div>{BODY}{MENU}"
    f"<aside>{NOISE}</aside><form><p>{NOISE}</form><p hidden>{NOISE}</article>",
    "wrapped": f"<form><div class='text-sidebar-wrap'><article>{BODY}</article><p>{NOISE}</form>",
    "split": f"<div><h1>Title</h1><p>{ONE}<p>Short.</div><div>{MENU}</div><div><p>{TWO}<p>End",
    "unnamed comments": f"<div class='a1'>{BODY}</div><div class='a2'><h3>3 responses</h3>"
    + f"<div class='a3'><b>Reader</b><p>{NOISE}</p></div>" * 3,
    "unnamed notice and sidebar": f"<div class='a1'>{NOISE}</div><div class='a2'>{BODY}</div>"
    f"<div class='a3'><h3>About us</h3><p>{NOISE}</p></div><div class='a4'>{NOISE}</div>",
    "teasers": f"<article class='a1'>{BODY}</article><div><article><h2>Other</h2><p>{NOISE}",
    "headline above the body": f"<div><h1>Site</h1></div>{MENU}<div class='a1'><div><h1>Title</h1>"
    f"</div><div class='a2'><p>{ONE}</div><div class='a3'><p>Short.<p>{TWO}<p>End</div></div>",
    "no paragraphs": f"<div class='a1'><h1>Title</h1>{ONE}<br>Short.<br>{TWO}<br>End</div>"
    f"<div class='a2'>{NOISE}</div>",
    "rows": f"<div class='row'><div class='text first'><h1>Title</h1><p>{ONE}<p>Short.</div></div>"
    f"<div class='a1'><p>{NOISE}</div><div class='row'><div class='text'><p>{TWO}<p>End",
}
MALFORMED_HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div",
    ">",
    "<![x",
    "<!--",
    "&#",
    "9" * 5000,
    "<td>",
    "<li hidden>",
    "a ",
]
MALFORMED_HTML_FRAGMENTS += [
    "<svg>",
    "</svg>",
    "<a href>",
    "<main>",
    "</main>",
    "<br/>",
    "<article>",
    "</div>",
    "<?",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>x='</p>no'</script></head>"
    )
    page = (
        f"<!DOCTYPE html><html>{head}<body class='nav'>{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page) == f"Title {ONE} Short. {TWO} End"


@pytest.mark.parametrize("sizes", [(2000, 300), (300, 2000), (2000, 40, 2000)])
def test_keeps_short_section_adjacent_to_long_section(sizes):
    paragraphs = [
        generate_text(seed, num_words) for seed, num_words in enumerate(sizes)
    ]
    sections = "".join(
        f"<section><p>{paragraph}</p></section>" for paragraph in paragraphs
    )
    assert main_text(f"{MENU}{sections}<div class='a1'><p>{NOISE}</div>") == " ".join(
        paragraphs
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t c </p>", "a &lt; b é😀 c"),
        (
            "<p>un<b>bro</b>ken<br>next<!-- no --> <a href=x>link</a></p>",
            "unbroken next link",
        ),
        (
            "<article><header><h1>Own</h1></header><ul><li>a<li>b</ul></article>",
            "Own a b",
        ),
        ("<article><p><b>left<br><p>open</article><footer>no", "left open"),
        (
            "<main><h2 id='comments'>On comments</h2><p>x <span class=ad>y</span>",
            "On comments x",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU}</nav>{MENU}", ""),
    ],
)
def test_converts_html_to_normalized_text(page, text):
    assert main_text(page) == text


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)).map("".join))
def test_normalizes_whitespace_for_malformed_html(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def test_smoothing_fills_density_gap_and_suppresses_isolated_spike():
    density = gaussian_smoothing(
        np.array([0, 0, 3, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0.0]), 1.0
    )
    is_content = density >= content_threshold(density)
    assert is_content[6:11].all() and not is_content[:5].any()


def test_null_empty_deeply_nested_and_very_long_pages(spark):
    pages = [
        None,
        "",
        "<div>" * 50_000 + "deep",
        f"<p>{ONE}" * 20_000,
        "<p>same",
        "<p>same",
    ]
    result_df = extract_main_text(documents(spark, pages), html="text")
    expected = ["", "", "deep", " ".join([ONE] * 20_000), "same", "same"]
    assert collect_by_key(result_df, "text") == dict(enumerate(expected))
    assert_extra_columns_preserved(result_df)
    assert extract_main_text(documents(spark, []), html="text").collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    expected = {}
    for page_id, page in collect_by_key(
        read_table(spark, input_dir, "pages"), "html", key="page_id"
    ).items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = text, len(text)
    assert (
        collect_by_key(page_texts(spark, input_dir), "text", "n_chars", key="page_id")
        == expected
    )
