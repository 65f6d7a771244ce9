"""Tokenize HTML into tags and text runs. Accepts any string and tolerates unclosed or unmatched tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Token kinds other than plain tag names. The contents of a boilerplate (FURNITURE) element are not tokenized.
WORDS = "words"
LINKED_WORDS = "linked words"
FURNITURE = "furniture"
INLINE = "inline"
# Token position relative to the marked-up article, if there is one, and to the headline container.
INSIDE, OUTSIDE = "inside", "outside"
WITH_HEADLINE = "with headline"
APART = "apart"
NO_HEADLINE = "no headline"
# The headline container is the smallest ancestor of the headline with a third of the page's words, or with at
# least this many (more than a subtitle and a byline contain).
_HEADLINE_CONTAINER_WORDS = 80

# HTML tags grouped by function.
TEXT_BLOCKS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 hgroup blockquote pre figure figcaption address".split()
)
LIST_BLOCKS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th details summary hr".split()
)
LAYOUT_BLOCKS = frozenset(
    "html head body main article section div center fieldset".split()
)
_BOILERPLATE_BLOCKS = frozenset(
    "nav menu header footer aside form dialog search".split()
)
_CONTROL_TAGS = frozenset(
    "button select label datalist svg canvas audio video object template noscript".split()
)
_BLOCKS = TEXT_BLOCKS | LIST_BLOCKS | LAYOUT_BLOCKS | _BOILERPLATE_BLOCKS
TAG_KINDS = _BLOCKS | {"a", INLINE, FURNITURE}
_ROOT_TAGS = ("html", "body")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd tr td th".split())

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice
    notices notification pager pagination popup promo recommended related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names with these prefixes describe the page or its topic rather than the element, e.g. "has-sidebar", "tag-social".
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe|noframes)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+) (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
# Numeric character references far too long to be valid, which may exceed Python's int conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A run of ``size`` words or a single tag, at character ``offset``. ``text`` is None for block-level tags."""

    by_markup: str | None
    by_headline: str
    kind: str
    size: int
    text: str | None
    offset: int

    @property
    def place(self) -> str:
        """The position relative to the article markup, falling back to the position relative to the headline."""
        return self.by_markup or self.by_headline


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    block_depth: int = 0
    is_furniture: bool = False
    marks: str | None = None
    is_linked: bool = False
    n_words: int = 0
    holds: frozenset[str] = frozenset()


def _create_element(
    name: str, raw_attrs: str, parent: _Element, depth: int
) -> _Element:
    element = _Element(name, parent, depth if name in _BLOCKS else parent.block_depth)
    element.is_linked = name == "a" or parent.is_linked and name not in LAYOUT_BLOCKS
    element.is_furniture = name in _BOILERPLATE_BLOCKS or name in _CONTROL_TAGS
    element.marks = name if name in ("article", "main") else None
    if raw_attrs:
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        # Ignore the id of a heading, since it usually repeats the heading text.
        name_keys = (
            ("class", "role")
            if name[0] == "h" and name[1:].isdigit()
            else ("class", "role", "id")
        )
        names = (
            x
            for key in name_keys
            for x in attrs.get(key, "").split()
            if not x.startswith(_MODIFIER_PREFIXES)
        )
        element.is_furniture |= not _BOILERPLATE_NAMES.isdisjoint(
            re.findall("[a-z]+", " ".join(names))
        )
        element.is_furniture |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if attrs.get("role") in ("article", "main"):
            element.marks = attrs["role"]
    if element.marks or name == "h1":
        element.holds = frozenset([element.marks or name])
    return element


def _parse_html(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None, int, int]]]:
    """Return the elements in document order and an ``(element, text, n_words, offset)`` event per text run or tag."""
    elements, events, cursor = [_Element("")], [], 0
    stack = elements.copy()
    depths_by_tag = defaultdict(list)

    def add_text(stop: int) -> None:
        text = html[cursor:stop]
        text = (
            unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        events.append((stack[-1], text, n_words := len(text.split()), cursor))
        stack[-1].n_words += n_words

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop().name].pop()

    for markup in _MARKUP.finditer(html):
        if markup.start() > cursor:
            add_text(markup.start())
        cursor = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        block_depth = stack[-1].block_depth
        if not markup["closing"]:
            block = stack[block_depth].name
            if (
                block == "p"
                and name in _BLOCKS
                and name != "br"
                or block == name
                and name in _CLOSED_BY_SIBLING
            ):
                pop_to_depth(block_depth)
            elements.append(
                element := _create_element(name, markup["rest"], stack[-1], len(stack))
            )
            if name not in _VOID_TAGS and not (
                markup["rest"].endswith("/") and name != "a"
            ):
                depths_by_tag[name].append(len(stack))
                stack.append(element)
        elif depths_by_tag[name] and (
            name in _BLOCKS
            or name in _CONTROL_TAGS
            or depths_by_tag[name][-1] > block_depth
        ):
            element = stack[depths_by_tag[name][-1]]
            pop_to_depth(depths_by_tag[name][-1])
        else:
            elements.append(element := _Element(name, stack[-1]))
        events.append((element, None, 0, markup.start()))
    if cursor < len(html):
        add_text(len(html))
    return elements, events


def _classify_boilerplate(page: _Element, descendants: list[_Element]) -> None:
    """Flag boilerplate elements in place, then aggregate word counts and landmarks over the remaining elements."""
    initial_stats = [
        (element, element.n_words, element.holds) for element in (page, *descendants)
    ]

    def aggregate_subtrees(elements: list[_Element]) -> None:
        for element, n_words, landmarks in initial_stats:
            element.n_words, element.holds = n_words, landmarks
        for element in reversed(elements):
            element.parent.n_words += element.n_words
            element.parent.holds |= element.holds

    aggregate_subtrees(descendants)
    for element in descendants:
        # An element that wraps the article or contains its headline is not boilerplate, regardless of its name.
        if element.is_furniture and (element.holds or element.name == "header"):
            has_headline = "h1" in element.holds and (
                "article" in element.holds or 2 * element.n_words > page.n_words
            )
            is_article_header = element.parent.marks and "article" not in element.holds
            element.is_furniture = not (
                has_headline or is_article_header or "main" in element.holds
            )
        element.is_furniture = (
            element.parent.is_furniture
            or element.is_furniture
            and element.name not in _ROOT_TAGS
        )
    aggregate_subtrees([element for element in descendants if not element.is_furniture])


def _find_marked_articles(page: _Element, free: list[_Element]) -> list[_Element]:
    """Return the articles with a headline, falling back to all articles and then to the main elements.

    A fallback must contain at least a quarter of the page's words, which excludes teasers.
    """
    articles, mains = (
        [element for element in free if element.marks == role]
        for role in ("article", "main")
    )
    if with_headline := [element for element in articles if "h1" in element.holds]:
        return with_headline
    fallbacks = (
        group
        for group in (articles, mains)
        if 4 * sum(element.n_words for element in group) >= page.n_words
    )
    return next(fallbacks, [])


def _find_headline_containers(page: _Element, free: list[_Element]) -> list[_Element]:
    min_words = min(page.n_words / 3, _HEADLINE_CONTAINER_WORDS)
    containers = [
        node
        for node in free
        if "h1" in node.holds and node.name != "h1" and node.n_words >= min_words
    ]
    parents = {node.parent for node in containers}
    return [node for node in containers if node not in parents]


def _expand_to_descendants(
    roots: list[_Element], free: list[_Element]
) -> set[_Element]:
    expanded = set(roots)
    for element in free:
        if element.parent in expanded:
            expanded.add(element)
    return expanded


def tokenize_page(html: str) -> list[Token]:
    """Return the tokens of a page in document order, skipping scripts, styles, the title and HTML comments."""
    (page, *descendants), events = _parse_html(html)
    _classify_boilerplate(page, descendants)
    content = [element for element in descendants if not element.is_furniture]
    tokens = []
    article_nodes, headline_nodes = (
        _expand_to_descendants(find(page, content), content)
        for find in (_find_marked_articles, _find_headline_containers)
    )
    for element, text, n_words, offset in events:
        container = element if text is not None else element.parent
        if container.is_furniture:
            continue
        by_markup = (
            INSIDE if container in article_nodes else OUTSIDE if article_nodes else None
        )
        by_headline = (
            WITH_HEADLINE
            if container in headline_nodes
            else APART if headline_nodes else NO_HEADLINE
        )
        if text is not None:
            kind = LINKED_WORDS if container.is_linked else WORDS
            size = n_words
        else:
            is_block = element.name in _BLOCKS
            kind = (
                FURNITURE
                if element.is_furniture
                else element.name if is_block or element.name == "a" else INLINE
            )
            size, text = 1, None if is_block else ""
        tokens.append(Token(by_markup, by_headline, kind, size, text, offset))
    return tokens
