"""Main text of hand-made pages, with and without markup that names the article."""

import pytest

from busgrid.llm.html_text import ContentModel, PageTree, extract_main_text, fit_content_model
from tests.llm.rows import prose

PAGE_SCHEMA = "page_id long, url string, html string, text string, name string"


def page(i, body=None):
    """A made-up page: menu, advert, article, comments and footer around its paragraphs."""
    links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in prose(i, 6).split())
    body = body or f"<article><h1>{prose(i, 5)}</h1><p>{prose(i, 40)}</p><p>{prose(i + 500, 50)}</p></article>"
    return (
        f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul>{links}</ul></nav>"
        f'<div class="ad">{prose(i + 900, 8)}</div>{body}'
        f'<section class="comments"><h3>Comments</h3><p>{prose(i + 700, 20)}</p></section>'
        f"<footer>&copy; {prose(i, 3)}</footer></body></html>"
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [(i, f"https://site.test/{i}", page(i), None, "x") for i in range(400)]
    return fit_content_model(spark.createDataFrame(pages, PAGE_SCHEMA))


def test_articles_with_other_markup(spark, model):
    texts = [prose(1000, 30), prose(1001, 45)]
    own = [
        f"<article><p>{texts[0]}<p>{texts[1]}</article>",
        f'<div class="post-content"><p>{texts[0]}</p><p>{texts[1]}</p></div>',
        f"<main><div>{texts[0]}</div><div>{texts[1]}</div></main>",
        f"<article><ul><li>{texts[0]}<li>{texts[1]}</ul></article>",
    ]
    pages = spark.createDataFrame([(i, "u", page(i, body), None, "x") for i, body in enumerate(own)], PAGE_SCHEMA)
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, model).collect()}
    assert found == dict.fromkeys(range(len(own)), "\n".join(texts))


def test_characters_and_white_space(model):
    text = model.main_text(f"<article><p>Fish &amp; chips&nbsp;&#233;  <b>to</b>\n day{prose(3, 20)}</p></article>")
    assert text == f"Fish & chips é to day{prose(3, 20)}"


def test_unknown_declarations_are_comments(spark, model):
    for odd in ("<![x]>", "<![-- c --]>", "<![ >", "<![if !IE]>", "<![endif]>", "<![CDATA[ x ]]>", "<!x>"):
        html = f"<article><p>{prose(8, 20)}</p>{odd}<p>{prose(9, 20)}</p></article>"
        assert model.main_text(html) == f"{prose(8, 20)}\n{prose(9, 20)}", odd
        assert model.main_text(html + odd[:-1]) == f"{prose(8, 20)}\n{prose(9, 20)}", odd
    pages = spark.createDataFrame([(1, "u", page(1) + "<![x]>", None, "x")], PAGE_SCHEMA)
    assert extract_main_text(pages, fit_content_model(pages)).count() == 1


def test_tags_left_out_or_open(model):
    story = f"<article><p>{prose(8, 30)}</p></article>"
    for start in (
        "<html><head><title>T</title>",
        "<title>T</title>",
        "<head><meta charset=utf-8><script src=x></script>",
        "<body><div><button>Menu</div>",
        "<body><button>Menu<button>Login</button>",
        "<body><button>Menu",
        "<body><button><div>Menu</div> more</button>",
        "<body><div><svg><g><path/></g></div>",
        "<body><div><template><div>no</div></div></template></div>",
    ):
        assert model.main_text(start + story) == prose(8, 30), start


def test_awkward_pages(spark, model):
    deep = "<div>" * 3000 + prose(5, 30)
    bodies = [None, "", "   ", "<", "<p", "</div></p>", "<!-- open", "<script>x", deep, "<article>" + prose(6, 50_000)]
    rows = [(i, None, html, "old text", "x") for i, html in enumerate(bodies)] + [(None, "u", None, None, None)] * 2
    found = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA), model).collect()
    assert len(found) == len(rows)
    text = {r["page_id"]: r["text"] for r in found}
    assert all(text[i] == "" for i in (0, 1, 2, 5, 6, 7, None))
    assert text[9] == prose(6, 50_000)
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA), model).collect() == []


def test_marginals_equal_sums_over_all_labellings():
    """Messages give the same beliefs as adding up every labelling of a small page."""
    from itertools import product

    from busgrid.llm.html_text import describe

    model = ContentModel({})
    nodes = describe(PageTree("<div><p>one two</p><ul><li>three</ul></div><p>four").nodes)
    total, content = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes) - 1):
        labels = (0, *labels)
        weight = 1.0
        for node, y in zip(nodes[1:], labels[1:], strict=True):
            weight *= model.below[labels[node.parent]][y]
            for name in node.features:
                weight *= 2.718281828459045 ** model.feature.get(name, model.unseen)[y]
        total += weight
        content = [c + weight * y for c, y in zip(content, labels, strict=True)]
    assert model.marginals(nodes) == pytest.approx([c / total for c in content])
