"""Tests for separating articles from boilerplate. All sites, articles and comments are synthetic."""

import pytest

from daybook.llm.html_extraction import extract_main_text
from daybook.llm.html_tree import parse
from daybook.llm.wrappers import extract_main_blocks
from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class='ad-slot'>{advert}</div><footer>{advert}</footer></article>"
        "<section id=comments><article><p>{comments}</p></article></section></main>"
        "<aside>{advert}</aside><form><label>Search</label><button>Go</button></form>"
    ),
    "unnamed": (
        "<div>We use cookies to run this site, and by staying you agree to that.</div>"
        "<div>{menu}</div><div><div><h1>{title}</h1>{body}<p>Please support our work.</p></div>"
        "<div><h3>Readers say</h3><p>{comments}</p></div></div><div>{advert}</div>"
    ),
    "meaningless names": (
        "<div class=x1>{menu}</div><div class=k><h1>{title}</h1><div class=q>{body}"
        "<div class=z>Tell your friends about this story</div></div>"
        "<div class=w>{advert}</div></div>"
    ),
    "tables": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><p>Since 1999",
    "unclosed advert": "<div class=ad><article><h2 class=header>{title}</h2>{body}</article>",
    "one big form": "<form><div class='with-sidebar'><h1>{title}</h1>{body}</div>{menu}</form>",
    "misleading names": (
        "<div class='page has-sidebar'><article class='post category-social'><h1>{title}</h1>{body}"
        "</article></div><div class=comments><p>{comments}</p></div><div>{advert}</div>"
    ),
}


def generate_site_pages(
    layout: str, n_pages: int, seed: int = 0
) -> list[tuple[str, list[str]]]:
    """Generate (HTML page, expected article blocks) pairs for the given layout."""
    generator, pages = TextGenerator(seed), []
    for _ in range(n_pages):
        blocks = [
            generator.text(5),
            *(generator.text(40) for _ in range(generator.randint(2, 6))),
        ]
        page = LAYOUTS[layout].format(
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            menu=f"<ul>{''.join(f'<li><a href=/x>{word}</a>' for word in generator.words(6))}</ul>",
            advert=generator.text(10),
            comments=generator.text(250),
        )
        pages.append((f"<html><head><title>t</title></head><body>{page}", blocks))
    return pages


def extract_blocks(*pages: str) -> list[list[str]]:
    return extract_main_blocks([parse(page) for page in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout):
    pages, articles = zip(*generate_site_pages(layout, 8))
    assert extract_blocks(*pages) == list(articles)


def test_static_text_is_boilerplate_only_when_repeated_across_pages():
    (page, article), (other_page, _) = generate_site_pages("meaningless names", 2)
    assert extract_blocks(page) == [[*article, "Tell your friends about this story"]]
    assert extract_blocks(page, other_page)[0] == article


def test_preserves_headline_shared_by_two_articles():
    (page, article), (other_page, other_article) = generate_site_pages("semantic", 2)
    assert (
        extract_blocks(page, other_page.replace(other_article[0], article[0]))[0]
        == article
    )


def test_duplicated_and_revised_articles_are_not_treated_as_boilerplate():
    [(page, article)] = generate_site_pages("semantic", 1)
    assert extract_blocks(*[page] * 6) == [article] * 6
    revisions = [page.replace(article[-1], f"revision {n}") for n in range(6)]
    assert extract_blocks(*revisions) == [
        [*article[:-1], f"revision {n}"] for n in range(6)
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a &amp;lt; b&nbsp;&#233;&#xE9; 1 < 2", ["a &lt; b éé 1 < 2"]),
        (
            "<P>in<b>li</b>ne\n text<br>next<p>open<p><i>last",
            ["inline text next", "open", "last"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<p>shown</p><p hidden>no</p><div style='display: none'>no</div></div></p>",
            ["shown"],
        ),
        ("<h1>t</h1><div>the main text</div><div>b</div>", ["t", "the main text", "b"]),
        ("<p>text<!-- never closed <p>no", ["text"]),
        ("<p>text<a href='never closed", ["text"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<h2>a</h2><p>b</p>" * 5_000, ["a", "b"] * 5_000),
    ],
    ids=range(9),
)
def test_parses_markup_leniently(page, blocks):
    assert extract_blocks(page) == [blocks]


@pytest.mark.parametrize(
    "page",
    [
        "<p>one <span hidden>no <span>no</span> no</span>two <ins class='ad-slot'>no</ins>",
        "<p>one <svg><svg></svg><text>no</text></svg><video><source>no</video> two",
        "<p>one <svg/><img class=ad><input hidden><span class=comment>two</span>",
        "<script src=/a/>no</script><script src='b'/><p>one two",
        "<div><button>no</div><p>one two<button>no</button>",
        "<p><span hidden>no<p>one two",
        "<div><template><div>no</div><p>no</p></template>one two</div>",
    ],
)
def test_skipped_elements_close_at_end_tag_or_with_parent(page):
    assert extract_blocks(page) == [["one two"]]


@pytest.mark.parametrize("depth", [120, 5_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    pages, articles = zip(*generate_site_pages("semantic", 3))
    nested_pages = [page.replace("<body>", "<div>" * depth) for page in pages]
    assert extract_blocks(*nested_pages) == list(articles)


@pytest.mark.parametrize("n_boxes", [0, 100])
def test_aligns_long_article_with_short_articles(n_boxes):
    generator = TextGenerator()
    pages = []
    articles = []
    for n_sections in (2, 3, 80, 2, 4):
        title, credit, *section_blocks = (
            generator.text(12) for _ in range(2 + 2 * n_sections)
        )
        body = ("<h2>{}</h2><p>{}</p>" * n_sections).format(*section_blocks)
        empty_divs = "".join(
            f"<div class={'b' * n}></div>" for n in range(1, n_boxes + 1)
        )
        footer = f"<div class=credit>{credit}</div><div class=z>Tell your friends</div>"
        pages.append(
            f"<article><h1>{title}</h1>{body}{empty_divs * (n_sections == 80)}{footer}"
        )
        articles.append([title, *section_blocks, credit])
    assert extract_blocks(*pages) == articles


def test_decodes_character_references_of_any_length():
    page = f"&#{'9' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000};"
    assert extract_blocks(page) == [["\ufffd A \ufffd"]]


def extract_blocks_from_one_host(spark, pages: list[str]) -> list[list[str]]:
    rows = [
        (page_id, f"https://a.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        create_documents_df(spark, rows, "page_id long, url string, html string")
    )
    return [row.blocks for row in sorted(result_df.collect())]


def test_removes_boilerplate_from_rare_layouts_using_all_host_pages(spark):
    donation_notice = "<p>Please support our work.</p><div class='ad-slot'>"
    pages_with_notice = [
        (
            page.replace("<div class='ad-slot'>", donation_notice)
            + "<div class=extra></div>",
            article,
        )
        for page, article in generate_site_pages("semantic", 6, seed=2)
    ]
    host_pages = [
        *generate_site_pages("semantic", 480),
        *generate_site_pages("meaningless names", 6, seed=1),
        *pages_with_notice,
    ]
    pages, articles = zip(*host_pages)
    assert extract_blocks_from_one_host(spark, pages) == list(articles)


def test_duplicates_and_revisions_count_once_across_page_groups(spark):
    [(page, article)] = generate_site_pages("meaningless names", 1)
    revisions = [page.replace(article[-1], f"revision {n // 2}") for n in range(100)]
    assert extract_blocks_from_one_host(spark, revisions) == [
        extract_blocks(revision)[0] for revision in revisions
    ]


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    expected = [
        (0, None, ""),
        (0, None, ""),
        (None, "not a url", "plain"),
        (1, "https://a.example", ""),
    ]
    pages = [(*row[:2], html) for row, html in zip(expected, (None, None, "plain", ""))]
    for host_index, layout in enumerate(LAYOUTS):
        for page, article in generate_site_pages(
            layout, 200 if layout == "unnamed" else 5
        ):
            url = f"HTTPS://user@Host{host_index}.example:80/{len(pages)}"
            expected.append((len(pages), url, " ".join(article)))
            pages.append((len(pages), url, page))
    pages_df = with_conflicting_columns(
        create_documents_df(spark, pages, "page_id long, url string, html string")
    )
    result_df = extract_main_text(pages_df.selectExpr("*", "'old' AS text"))
    assert collect_sorted_rows(result_df.select("page_id", "url", "text")) == sort_rows(
        expected
    )
