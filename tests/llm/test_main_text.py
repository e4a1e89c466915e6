"""Tests for wrapper induction and main text extraction. Inline sites are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from platerank.llm.main_text import extract_main_text, page_texts
from platerank.llm.markup import read_page
from platerank.llm.wrappers import from_json, induce_wrapper, to_json
from tests.llm.corpus import assert_rows_equal, random_text, read_stored_rows
from tests.support import make_df

PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

STANDALONE_PAGES = {
    None: "",
    "": "",
    "just  text\n& more": "just text & more",
    "<nav><a href=x>Home</a></nav><footer>Imprint</footer>": "",
    "<P>a &lt;b&gt; &amp;amp;&nbsp;&#233;&#x1F600; 1 < 2<p title='>'>un<b>br</b>oken<br>line": (
        "a <b> &amp; é😀 1 < 2\nunbroken\nline"
    ),
    "<script>a='</p>'</script><style>p{}</style><!-- <p>no --><p>yes<p hidden>no<p>cut <a hr": (
        "yes\ncut"
    ),
    "<body class='has-sidebar'><form><main><h1>T</h1><p>Body <span class=ad>Buy <span>it</span>!"
    "</span>text<button>Go</button></main><div id=cookieNotice>We use cookies</div></form>": (
        "T\nBody text"
    ),
    "<header><h1>Site</h1></header><article><header><h1>T</h1><p>By A</header><p>One<ul><li>x<li>y"
    "</ul><table><tr><td>1<td>2</table><form>Mail</form><article>Nice!</article></article>"
    f"<section class='comments'><p>{random_text(1, 300)}</section>"
    "<aside>More</aside>": "T\nOne\nx\ny\n1\n2",
    "<article><h1>T</h1><p>One<h2 id=side-effects>Side effects</h2><p>Two<h2>"
    "<span id=Related_work>Related work</span></h2><p>Three": (
        "T\nOne\nSide effects\nTwo\nRelated work\nThree"
    ),
    "<div>" * 5000 + "deep": "deep",
    f"<p>&#{'9' * 5000};": "\ufffd",
    "<h2>h</h2><p>long" * 20_000: "\n".join(["h\nlong"] * 20_000),
}


def wrapper_of(*sources):
    return induce_wrapper(
        [from_json(to_json(read_page(source).layout)) for source in sources]
    )[0]


def non_semantic_page(page_id):
    """Return HTML and expected text for a page of mostly boilerplate with no semantic markup."""
    rng = random.Random(page_id)
    blocks = [random_text(rng.random(), 30) for _ in range(rng.randrange(2, 6))]
    body = "".join(f"<{rng.choice(['p', 'p', 'h2'])}>{block}</h2>" for block in blocks)
    menu = "".join(
        f"<a href=/{i}>{random_text(rng.random(), 9)}</a><br>" for i in range(20)
    )
    comments = "".join(
        f"<div><p>{random_text(rng.random(), 20)}</div>" for _ in range(page_id % 3)
    )
    source = (
        f"<div class=k>{menu}</div><div class=m><p>{random_text('terms', 400)}</div>"
        f"<div class=n><h1>Title {page_id}</h1><div class=o>{body}<div class=r>Tell a friend</div>"
        f"</div></div><div class=q>{comments}</div><div class=s>{random_text(page_id % 4, 25)}</div>"
    )
    return source, "\n".join([f"Title {page_id}", *blocks])


def run_extraction(spark, rows, **options):
    conflicting_cols = (
        lit(1).alias(name) for name in ("text", "host", "blocks", "layout", "kept")
    )
    return extract_main_text(
        make_df(spark, PAGES, rows).select("*", *conflicting_cols), **options
    )


def test_wrapper_generalizes_mismatches_to_fields_optionals_and_repetitions():
    wrapper = wrapper_of(
        "<h1>A</h1><dl><dt>a<dd>b</dl><p>one",
        "<h1>B</h1><h2>sub</h2><dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h</dl><p>one<p>two",
    )
    assert str(wrapper) == (
        "<html><h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</>(<p>#text</>)+</>"
    )


def test_wrapper_matches_all_training_pages():
    rng = random.Random(1)

    def random_element(depth):
        tag = rng.choice(["div", "section", "blockquote"])
        inner = "".join(
            random_element(depth - 1) for _ in range(rng.randrange(5) * (depth > 0))
        )
        return f"<{tag}>{inner or '#text'}</{tag}>"

    for _ in range(200):
        sources = [
            "".join(random_element(1) for _ in range(rng.randrange(7)))
            for _ in range(3)
        ]
        pattern = re.sub(r"\.\^[^>]*", "", str(wrapper_of(*sources)))
        for source in sources:
            assert re.fullmatch(
                pattern, re.sub(r"</\w+>", "</>", f"<html>{source}</html>")
            )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in read_stored_rows(sample_dir, "pages", *PAGES):
        parts = re.split(
            "<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("options", [{}, {"layouts_per_wrapper": 12}])
def test_removes_boilerplate_without_semantic_markup(
    spark, too_large_to_broadcast, options
):
    pages = [non_semantic_page(page_id) for page_id in range(300)]
    rows = [
        (i, f"https://Site.example.org:80/{i}", source)
        for i, (source, _) in enumerate(pages)
    ]
    result = run_extraction(spark, rows, **options).select("page_id", "text")
    assert_rows_equal(result, [(i, text) for i, (_, text) in enumerate(pages)])


PAGE_TEMPLATES = [
    "<div>{menu}</div><div><p>{notice}</div><div><h1>{title}</h1>{body}</div>{said}<div><p>{foot}",
    "<div>{menu}</div><h1>{title}</h1><div>{body}</div><div><p>{foot}</div>",
    "<div>{menu}</div><div>{notice}</div><h1>{title}</h1>{body}{said}<div>{foot}</div>",
    "<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{foot}<tr><td>{foot}",
    "<div id=top>{menu}</div><div class=post><div class=post-header><h1>{title}</h1>By Ann</div>"
    "{body}<div class=advert>{other}</div></div><div id=sidebar>{other}</div>",
    "<header><h1>Site</h1>{menu}</header><main><article><h1>{title}</h1>{body}{said}</article>",
]


def render_page(seed, template):
    rng = random.Random(seed)
    blocks = [random_text(rng.random(), 40) for _ in range(rng.randrange(2, 7))]
    comments = (
        f"<div><b>Ann</b><p>{random_text(rng.random(), 20)}</div>"
        for _ in range(seed % 4)
    )
    links = (f"<li><a href=/{i}>{random_text(rng.random(), 2)}</a>" for i in range(6))
    source = template.format(
        menu=f"<ul>{''.join(links)}",
        title=f"Title {seed}",
        body="".join(f"<p>{block}</p>" for block in blocks),
        said=f"<div><h3>Replies</h3>{''.join(comments)}</div>",
        notice=random_text("notice", 30),
        foot=random_text("foot", 20),
        other=random_text(rng.random(), 30),
    )
    return source, "\n".join([f"Title {seed}", *blocks])


@pytest.mark.parametrize("hosts", [1, 6, 42])
def test_handles_plain_divs_tables_and_multiple_templates_per_host(spark, hosts):
    pages = [
        render_page(i // 6 + 1000 * (i % 6), PAGE_TEMPLATES[i % 6]) for i in range(168)
    ]
    rows = [
        (i, f"//host{i % hosts}/{i}", source) for i, (source, _) in enumerate(pages)
    ]
    expected = [(i, text) for i, (_, text) in enumerate(pages)]
    assert_rows_equal(run_extraction(spark, rows).select("page_id", "text"), expected)


def make_site(host, container_tag, page_specs):
    """Yield an input row and expected output for each ``(story, extra_html, extra_blocks)``.

    ``extra_html`` follows the article body, and ``extra_blocks`` is its expected text.
    """
    for page_id, (story, extra_html, extra_blocks) in enumerate(page_specs):
        body = [random_text(f"{story} {i}", 40) for i in range(3)]
        source = (
            f"<div class=ad>{random_text(page_id, 9)}</div><{container_tag}><h1>Title {story}</h1>"
            f"<p>{'<p>'.join(body)}</p>{extra_html}<div class=x>Tell a friend</div>"
        )
        url = f"//{host}/{page_id}"
        yield (page_id, url, source), (
            url,
            "\n".join([f"Title {story}", *body, *extra_blocks]),
        )


@pytest.mark.parametrize("box", ["article", "div class=story"])
def test_preserves_article_text_repeated_across_pages(spark, box):
    quote_page = (
        "copied",
        "<blockquote>Said so</blockquote><ul><li>x</ul>",
        ["Said so", "x"],
    )
    stories = [f"story {i}" for i in range(20)]
    plain_pages = [(i, "", []) for i in stories]
    tables = [
        (i, f"<table><tr><th>{i}<td>yes<td>no</table>", [i, "yes", "no"])
        for i in stories
    ]
    recipes = [(i, f"<h2>Method</h2><ol><li>{i}</ol>", ["Method", i]) for i in stories]
    signoff_pages = [(i, "<h4>Thanks for reading</h4>", []) for i in stories]
    rows, expected = zip(
        *make_site("twice", box, plain_pages + [quote_page] * 2),
        *make_site("often", box, plain_pages + [quote_page] * 40),
        *make_site("tables", box, tables),
        *make_site("recipes", box, recipes),
        *make_site("signed", box, signoff_pages),
    )
    assert_rows_equal(run_extraction(spark, rows).select("url", "text"), expected)


def test_duplicate_pages_do_not_affect_extraction(spark):
    infobox_page = (
        "copied",
        "<div class=facts>Founded in 1901</div>",
        ["Founded in 1901"],
    )
    pages = list(
        make_site("host", "article", [infobox_page, *((i, "", []) for i in range(20))])
    )
    rows, expected = zip(*pages, *pages[:1] * 500)
    assert_rows_equal(run_extraction(spark, rows).select("url", "text"), expected)


def test_handles_edge_case_and_duplicate_pages(spark):
    rows = [
        (None, f"//host{i}" if i else None, source)
        for i, source in enumerate(STANDALONE_PAGES)
    ] * 4
    assert_rows_equal(
        run_extraction(spark, rows).select("url", "text"),
        [(r[1], STANDALONE_PAGES[r[2]]) for r in rows],
    )


def test_respects_element_roles_and_end_tags_at_any_depth(spark):
    rows, expected = [], []
    for depth in (3, 79, 5000):
        open_tags = "<div>" * depth
        close_tags = "</div>" * depth
        blocks = [random_text(i, 8) for i in range(depth)]
        pages = {
            f"{open_tags}<nav>Menu</nav><article><h1>T</h1><p>One</article><footer>Imprint": "T\nOne",
            f"<div class=sidebar>{open_tags}Menu{close_tags}More menu</div><p>One": "One",
            f"<article><p>One{open_tags}<aside>More</aside>Two{close_tags}<p>Three": "One\nTwo\nThree",
            f"<article>{open_tags}One{close_tags}{open_tags}Two{close_tags}": "One\nTwo",
            "".join(f"<div><p>{block}" for block in blocks)
            + "<footer>Imprint": "\n".join(blocks),
        }
        for source, text in pages.items():
            expected.append((len(rows), text))
            rows.append((len(rows), f"//host{len(rows)}", source))
    assert_rows_equal(run_extraction(spark, rows).select("page_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()
