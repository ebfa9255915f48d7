# All HTML pages in this file, including the malformed ones, are synthetic test data.
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusml.llm import jobs
from corpusml.llm.html_tree import Page
from corpusml.llm.page_text import Template, extract_page_text
from corpusml.llm.site_templates import extract_main_text, learn_templates
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import generate_text, with_conflicting_columns


def extract_page_texts(spark, rows, **kwargs):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **kwargs).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><p>a &amp;lt; b&#233;<b>c</b>\n d<br>e<p>f",
            "a &lt; béc d e\n\nf",
        ),
        (
            "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>g",
            "\n\n".join("abcdefg"),
        ),
        (
            "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><form>no</form><footer>no",
            "yes",
        ),
        (
            "<div id=cookieBar>no</div><p class=shadow>yes<span hidden>no</span><div class='x comments'>no",
            "yes",
        ),
        (
            "<div>no</div><article><header><h1>T</h1></header><p><b>yes<br></article><p>no",
            "T\n\nyes",
        ),
        (
            "<article><h1>T</h1><div class=ad>no</div>yes</article><article><h2>teaser</h2></article>",
            "T\n\nyes",
        ),
        ("<form><div class=has-sidebar><main><p>yes</p></main></div></form>", "yes"),
        (
            "<form><div><a href=/>Home</a> <a href=/b>Blog</a></div><h1>T</h1><p>yes</form>",
            "T\n\nyes",
        ),
        ("<p>yes</p><div id=comments><article><p>no no no</p></article></div>", "yes"),
        ("<p>cut <a href='x", "cut"),
    ],
)
def test_extracts_text_from_single_page(html, expected):
    assert extract_page_text(Page(html), Template()) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> </ul> <article> <h1> <nav> </x> <x> < > <!-- &# =' a".split()
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text(Page(" ".join(fragments)), Template())
    assert text == "" or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_removes_repeated_boilerplate_per_host_without_markup_hints(
    spark, many_partitions
):
    def build_page(page_id: int) -> str:
        return (
            f"<div class=c{page_id}><div>Home</div> <div>About</div></div><div>Offer {page_id % 4}</div>"
            f"<div><h1>Title {page_id}</h1><p>{generate_text(page_id, 30)}</p><p>Follow us</p></div><p>Imprint</p>"
        )

    rows = [
        (
            n,
            f"http{'s' * (n % 2)}://{('one', 'ONE')[n % 2]}.example:80/{n}",
            build_page(n),
        )
        for n in range(12)
    ]
    *same_host, other_host = extract_page_texts(
        spark, [*rows, (12, "http://two.example", build_page(12))], use_markup=False
    )
    assert same_host == [
        f"Title {page_id}\n\n{generate_text(page_id, 30)}" for page_id in range(12)
    ]
    assert other_host.startswith("Home\n\nAbout")


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a>{menu}</div><div class=b>{title}{first}{advert}{second}</div><div class=c>{remark}</div>",
        "{menu}<div class=a>{title}<div class=b>{first}{second}</div><div class=c><h3>Voices</h3>{remark}</div></div>",
        "<table><tr><td>{menu}<td>{title}{first}{second}<td>{remark}{advert}</table>",
        "{menu}{title}{first}{second}<div><h3>Voices</h3>{remark}</div>{advert}",
        "{menu}<div><section>{title}{first}</section><section>{advert}{second}</section></div>{remark}",
        "{menu}{title}<div><div>{plain}</div><div>{plain}</div></div>{advert}",
    ],
)
def test_extracts_main_text_without_semantic_class_names(spark, layout):
    def build_page(n: int) -> str:
        return layout.format(
            menu=f"<ul><li><a href=/>Home</a><li><a href=/{n}>{generate_text(n + 100, 2)}</a></ul>",
            title=f"<h1>Title {n}</h1>",
            first=f"<p>{generate_text(n, 40)}</p>",
            second=f"<p><em>{generate_text(n, 40)}</em></p>",
            plain=generate_text(n, 40),
            advert=f"<div>Offer {n % 3}</div>",
            remark=f"<div><p>{generate_text(n + 200, 25)}</p></div>",
        )

    texts = extract_page_texts(
        spark, [(n, f"//a.example/{n}", build_page(n)) for n in range(9)]
    )
    assert texts == [
        f"Title {n}\n\n{generate_text(n, 40)}\n\n{generate_text(n, 40)}"
        for n in range(9)
    ]


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate(spark):
    texts = [
        (
            f"{generate_text(n, 9)}\n\nA shared licence line"
            if n < 8
            else generate_text(n, 9)
        )
        for n in range(20)
    ]
    rows = [
        (n, "//a.example", "<article><p>{}".format(text.replace("\n\n", "<p>")))
        for n, text in enumerate(texts)
    ]
    rows += [
        (20 + n, "//b.example", f"<div>Visit {n}</div><article><p>Same story")
        for n in range(15)
    ]
    assert extract_page_texts(spark, rows) == texts + ["Same story"] * 15


def test_removes_low_frequency_boilerplate_outside_articles_on_large_host(
    spark, many_partitions
):
    def build_page(n: int) -> str:
        article_html = f"<h1>Title {n}</h1><p>{generate_text(n, 20)}</p>"
        if n < 3:
            return f"<article>{article_html}<div>A shared quote</div></article>"
        return f"<div>Section {(n - 3) // 4}</div>{article_html}"

    rows = [(n, "//a.example", build_page(n)) for n in range(1003)]
    article_texts = [
        f"Title {n}\n\n{generate_text(n, 20)}" + "\n\nA shared quote" * (n < 3)
        for n in range(1003)
    ]
    extra_rows = [
        (None, "//a.example", build_page(3)),
        (2000, "//b.example", build_page(3)),
    ]
    expected = [article_texts[3], *article_texts, f"Section 0\n\n{article_texts[3]}"]
    assert extract_page_texts(spark, rows + extra_rows) == expected

    templates = learn_templates(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )
    assert extract_page_texts(
        spark, [(1, "//a.example", "<div>Section 7</div><p>New")], templates=templates
    ) == ["New"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None, "<p>no id"),
        (1, "not a url", None),
        (2, "http://a.example", ""),
        *[(3, "http://a.example", "<div>again</div>")] * 4,
        (4, "http://a.example", "<div>" * 20_000 + long_text),
        (5, "http://a.example", f"&#{'9' * 5000};"),
    ]
    assert extract_page_texts(spark, rows) == [
        "no id",
        "",
        "",
        *["again"] * 4,
        long_text,
        "�",
    ]
    assert extract_page_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<br?>", " ", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = jobs.read(spark, medium_data, "pages").collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert sorted(jobs.page_texts(spark, medium_data).collect()) == sorted(expected)
