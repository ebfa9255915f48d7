"""Extract the article text from a page, given the subtrees that recur across its site.

Recurring subtrees identify a site template regardless of naming, but miss reader comments, ads that
differ on every page, and boilerplate on sites with few pages. Markup heuristics cover those cases.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Set
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from corpusml.llm.html_tree import BLOCK_TAGS, Element, Page

# Tags that never contain article text, and class, id or role keywords that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sidebar signup social sponsor "
    "sponsored subscribe topbar".split()
)
# Tags for article prose, for blocks a site may embed in every article, and for possible link lists.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 ol p pre ul".split())
_EMBEDDED_BLOCK_TAGS = frozenset("div figure ol p section table ul".split())
_LIST_TAGS = frozenset("div ol section table ul".split())

MAX_LINK_DENSITY = 0.8

_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Template(NamedTuple):
    """A site's subtree digests by frequency: recurring, on a sizable share of pages, and on nearly all pages."""

    recurring: Set[int] = frozenset()
    common: Set[int] = frozenset()
    ubiquitous: Set[int] = frozenset()


def extract_page_text(page: Page, template: Template, use_markup: bool = True) -> str:
    """Return the page text without the site template and, if ``use_markup``, boilerplate detected by markup.

    Articles quote each other and share license lines, so stricter thresholds apply within the article:
    a paragraph must be ubiquitous to count as template, and a container must be common. The article
    is never removed entirely.
    """
    boilerplate = _find_boilerplate_by_markup(page) if use_markup else set()
    landmarks = _find_article_by_markup(page, boilerplate)
    article = _with_descendants(
        page, (landmarks or _infer_article(page, template, boilerplate)).__contains__
    )
    protected = _with_ancestors(article)
    recurring = {
        e
        for e in page.elements
        if e.digest in template.recurring and e.tag in BLOCK_TAGS
    }
    embedded = {
        e
        for e in recurring
        if e.digest in template.ubiquitous and e.tag in _EMBEDDED_BLOCK_TAGS
    }

    removed = recurring - protected
    if use_markup:
        removed |= boilerplate
        removed |= _find_surrounding_boilerplate(page, article, protected, removed)
        embedded |= _find_embedded_boilerplate(
            page, {e for e in recurring if e.digest in template.common}
        )
    content = (
        article if landmarks and use_markup else set(page.elements)
    ) - _with_descendants(page, removed.__contains__)
    return _render_text(
        page, content - _with_descendants(page, embedded.__contains__)
    ) or _render_text(page, content)


def _find_surrounding_boilerplate(
    page: Page, article: Set[Element], protected: Set[Element], removed: Set[Element]
) -> set[Element]:
    """Return blocks around the article to remove entirely, such as comments under a recurring heading.

    If the article has its own heading, blocks outside its container are treated as boilerplate.
    Otherwise a block is removed only if it contains template content or other boilerplate.
    """
    if not any(element.tag == "p" for element in article):
        return set()
    titles = {element for element in page.elements if element.tag == "h1"} - removed
    containers = {element.parent for element in article}
    blocks = {
        element
        for element in page.elements
        if element.parent in protected and element.tag in BLOCK_TAGS
    }
    candidates = _with_ancestors(removed)
    if titles & article:
        candidates |= {block for block in blocks if block.parent not in containers}
    return (blocks & candidates) - protected - _with_ancestors(titles)


def _find_embedded_boilerplate(page: Page, recurring: Set[Element]) -> set[Element]:
    """Return link lists, and small recurring blocks among the paragraphs of a non-recurring parent."""
    parents = {
        element.parent for element in page.elements if element.tag == "p"
    } - recurring
    blocks = {
        e
        for e in recurring
        if e.tag == "div" and e.parent in parents and 2 * e.n_chars < e.parent.n_chars
    }
    link_lists = {
        e
        for e in page.elements
        if e.n_link_chars > MAX_LINK_DENSITY * e.n_chars and e.tag in _LIST_TAGS
    }
    return (blocks | link_lists) - _with_ancestors(
        element for element in page.elements if element.tag == "h1"
    )


def _render_text(page: Page, elements: Set[Element]) -> str:
    runs_by_block = groupby(
        (run for run in page.runs if run.element in elements), lambda run: run.block
    )
    blocks = (
        " ".join("".join(run.text for run in runs).split()) for _, runs in runs_by_block
    )
    return "\n\n".join(filter(None, blocks))


def _find_boilerplate_by_markup(page: Page) -> set[Element]:
    """Return elements whose tag or attributes indicate boilerplate, along with their descendants."""
    landmarks = {element for element in page.elements if _is_landmark(element)}
    in_landmark = _with_descendants(page, landmarks.__contains__)
    titles = [element for element in page.elements if element.tag == "h1"]
    # Exempt layout wrappers: they have names such as "has-sidebar", and some sites wrap the whole page in a form.
    wrappers = _with_ancestors(title for title in titles if title in in_landmark)
    wrappers |= _with_ancestors(
        element for element in landmarks if element.tag != "article"
    )
    if not landmarks:
        half_page_chars = _count_non_link_chars(page.elements[0]) / 2
        wrappers = {
            element
            for element in _with_ancestors(titles)
            if _count_non_link_chars(element) > half_page_chars
        }

    def is_boilerplate(element: Element) -> bool:
        if element.tag in _BOILERPLATE_TAGS or (
            element.tag == "header" and element not in in_landmark
        ):
            return True
        return element not in wrappers and (
            element.tag == "form" or _infer_role(element.attributes) == "furniture"
        )

    return _with_descendants(page, is_boilerplate)


def _find_article_by_markup(page: Page, boilerplate: Set[Element]) -> set[Element]:
    """Return the articles that contain an ``h1``, falling back to all articles and then to the main region."""
    landmarks = {
        e
        for e in page.elements
        if e.n_chars and _is_landmark(e) and e not in boilerplate
    }
    articles = {element for element in landmarks if element.tag == "article"}
    titled_articles = articles & _with_ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    return titled_articles or articles or landmarks


def _infer_article(
    page: Page, template: Template, boilerplate: Set[Element]
) -> set[Element]:
    """Return the prose in the container with the most text. Identically styled siblings count as one container."""

    def get_container_key(element: Element) -> Hashable:
        parent = element.parent
        is_styled = parent.tag == "section" or "class" in parent.attributes
        return (parent.parent, parent.tag, parent.attributes) if is_styled else parent

    prose = [
        element
        for element in page.elements
        if element.tag in _PROSE_TAGS and element not in boilerplate
    ]
    char_counts: Counter[Element] = Counter()
    for element in prose:
        if element.digest not in template.ubiquitous and element.tag not in _LIST_TAGS:
            char_counts[element.parent] += _count_non_link_chars(element)
    best_candidate = max(
        prose, key=lambda element: char_counts[element.parent], default=None
    )
    return {
        element
        for element in prose
        if get_container_key(element) == get_container_key(best_candidate)
    }


def _is_landmark(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or _infer_role(element.attributes) == "main"
    )


def _count_non_link_chars(element: Element) -> int:
    return element.n_chars - element.n_link_chars


@lru_cache(maxsize=4096)
def _infer_role(attributes: str) -> str | None:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if values.get("role") in ("main", "article"):
        return "main"
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    has_boilerplate_keyword = any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _NAME_WORD.findall(names)
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    return "furniture" if has_boilerplate_keyword or is_hidden else None


def _with_descendants(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    result: set[Element] = set()
    for element in page.elements:
        if element.parent in result or predicate(element):
            result.add(element)
    return result


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result: set[Element] = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
