"""HTML extraction tests. The pages are synthetic and not part of the classifier's training set."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from strongroom.llm.decision_tree import classify, fit_tree
from strongroom.llm.html_blocks import extract_text_blocks
from strongroom.llm.html_extraction import (
    compute_block_features,
    extract_main_text,
    labelled_blocks,
    train_block_classifier,
)
from strongroom.llm.jobs import page_texts
from tests.llm.support import (
    PAGE_COLUMNS,
    to_multiset,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import make_df, count_shuffles

ONE = prose(1, 40)
TWO = prose(2, 25)
OTHER = prose(3, 50)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("home", "news", "sport")
)
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}<p>Yes.<p>{TWO}</p>"

LAYOUTS = {
    "semantic": f"""<header>{OTHER}</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>{OTHER}</footer></article><section id="comments"><article>{OTHER}</article>
        </section></main><aside><article>{OTHER}</article></aside><p>{OTHER}</p>""",
    "class names": f"""<body class="sidebar"><div class="page has-sidebar"><div class="cookie-bar">
        {OTHER}</div><div class="post-body">{ARTICLE_HTML}<div class="ad_slot">{OTHER}</div></div>
        <div class="sidebar"><div class="content">{OTHER}</div></div><div>{OTHER}</div></div>""",
    "no hints": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div>
        <div>All rights reserved</div>""",
    "form around the page": f"""<form><div>Sign in</div><article>{ARTICLE_HTML}<form><p>{OTHER}</form>
        <ul>{NAV_LINKS_HTML}</ul></article></form>""",
    "title in a header": f"""<article><header><h1>The title</h1></header><p class="notice">{OTHER}
        <p>{ONE}<br>Yes.<div hidden><div>{OTHER}</div>{OTHER}</div><p>{TWO}<button>Like""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_classifier_finds_content_in_unseen_layouts(layout):
    blocks = extract_text_blocks(LAYOUTS[layout])
    predictions = classify(
        train_block_classifier(labelled_blocks()),
        np.array(compute_block_features(blocks)),
    )
    content = [
        block.text
        for block, is_content in zip(blocks, predictions, strict=True)
        if is_content
    ]
    assert content == ["The title", ONE, "Yes.", TWO]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p> a &amp;&nbsp;&#233;\n\t<b>b</b>c &lt;i&gt; &amp &am",
            ["a & é bc <i> & &am"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<p>b</div></div></p>c<![odd[ d ]]>", ["a", "b", "c"]),
        ('a<span style="display: none">b<span>c</span>d</span> e < f', ["a e < f"]),
        ("a&#" + "9" * 5000 + ";&#xD800;", ["a��"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unread", "unbalanced", "hidden", "bad references", "deep"],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_unclosed_link_ends_at_block_boundary():
    blocks = extract_text_blocks('<p>one <a href="/">two three</p><p><a name="x">four')
    assert [(block.words, block.linked_words) for block in blocks] == [(3, 2), (1, 0)]


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = fit_tree(features[:300], labels[:300], max_depth=4, min_leaf=2)
    assert (classify(tree, features[300:]) == labels[300:]).mean() > 0.97


def test_job_extracts_exact_article_text_without_shuffle(spark, data_dirs):
    expected = Counter()
    for page in read_rows(data_dirs["small"], "pages"):
        (article,) = re.findall("<article>(.*)</article>", page["html"], re.DOTALL)
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    texts_df = page_texts(spark, data_dirs["small"])
    assert to_multiset(texts_df) == expected
    assert count_shuffles(texts_df) == 0


def test_handles_edge_case_rows(spark):
    long_text = " ".join(["😀"] * 1_000_000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav>a"),
        (3, "u", f"<p>{long_text}"),
    ]
    rows += [(4, "u", "<article>a")] * 2
    assert to_multiset(
        extract_main_text(
            with_conflicting_columns(make_df(spark, rows, **PAGE_COLUMNS))
        )
    ) == {
        (1, None, "", 0): 1,
        (None, "u", "", 0): 1,
        (2, "u", "", 0): 1,
        (3, "u", long_text, len(long_text)): 1,
        (4, "u", "a", 1): 2,
    }
    assert extract_main_text(make_df(spark, [], **PAGE_COLUMNS)).isEmpty()
