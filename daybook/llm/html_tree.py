"""A lenient, linear-time parser for the block structure of an HTML page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# Beyond this depth, an element is replaced by its children if it has the same kind as an ancestor
# at or past the limit and its height exceeds ``INNER_LEVELS``. This bounds recursion over a tree.
MAX_DEPTH = 100
INNER_LEVELS = 50

# Block-level elements: prose and layout containers. All other elements are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu"
    " nav section summary table tbody td tfoot th thead tr".split()
)

# Elements with no readable text. The content of raw text elements is not parsed as markup either.
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Inline elements that are skipped when they are hidden or marked as adverts.
_INLINE_TAGS = frozenset("a b em i ins label small span strong sup".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup related replies share sidebar social subscribe widget".split()
)

# Prefixes of names that describe an element's features or an article's topic, not its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "without-")
_TOPIC_PREFIXES = ("category-", "tag-", "topic-")

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")

# Eight digits already exceed every code point, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass
class Block:
    """A run of text between block boundaries. ``n_linked`` counts its characters inside links."""

    place: int
    text: str
    n_linked: int

    @property
    def n_plain(self) -> int:
        return len(self.text) - self.n_linked


@dataclass
class Element:
    """A block-level element. ``label`` is its tag plus its first class, falling back to its id."""

    tag: str
    label: str
    furniture: bool = False
    children: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    height: int = 0


@dataclass
class _SkippedElement:
    """An open element whose text is skipped, inside a ``parent`` tag at ``depth`` in the tree."""

    tag: str
    parent: str
    depth: int
    n_open: int = 1

    def ends_with(self, tag: str | None, is_end_tag: bool, depth: int) -> bool:
        """Track a tag and the resulting ``depth``; return whether this element or its parent ends."""
        if tag == self.tag:
            self.n_open += -1 if is_end_tag else 1
        is_next_sibling = depth == self.depth and tag == self.parent and not is_end_tag
        return not self.n_open or depth < self.depth or is_next_sibling


def parse(page: str) -> Element:
    """Parse HTML into a tree. Unclosed elements end with their parent; stray end tags are ignored."""
    root = Element("body", "body")
    stack, open_counts = [root], Counter()
    text_parts = []
    n_linked = 0
    in_link = False
    skipped = None
    for token_index, (text, is_end_tag, tag, attributes) in enumerate(_tokenise(page)):
        if text and not skipped:
            text_parts.append(html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text)))
            n_linked += in_link * len(text_parts[-1].strip())
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            text_parts.append(" ")
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS or tag is None:
            if content := " ".join("".join(text_parts).split()):
                stack[-1].blocks.append(
                    Block(token_index, content, min(n_linked, len(content)))
                )
            text_parts, n_linked = [], 0
            if is_end_tag:
                _close_element(stack, open_counts, tag)
                in_link = False
            elif tag:
                _open_element(stack, open_counts, _build_element(tag, attributes))
        if skipped:
            skipped = (
                None if skipped.ends_with(tag, is_end_tag, len(stack)) else skipped
            )
        elif not is_end_tag and _should_skip(tag, attributes):
            skipped = _SkippedElement(tag, stack[-1].tag, len(stack))
    while len(stack) > 1:
        _pop_element(stack, open_counts)
    if root.height > MAX_DEPTH:
        _limit_depth(root)
    return root


def _tokenise(page: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield each tag with its preceding text. The name is empty for comments and None at EOF."""
    position = 0
    while markup := _MARKUP.search(page, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield page[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if tag in _RAW_TEXT_TAGS and not slash and not _SELF_CLOSING.search(attributes):
            end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, position)
            position = end_tag.start() if end_tag else len(page)
    yield page[position:], False, None, ""


def _build_element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(tag, tag, tag in _BOILERPLATE_TAGS)
    names, is_hidden = _parse_attributes(attributes)
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or _has_name_keyword(tag, names, _BOILERPLATE_WORDS)
    )
    return Element(
        tag, ".".join([tag, *_NAME_WORD.findall("".join(names[:1]))]), is_boilerplate
    )


def _should_skip(tag: str | None, attributes: str) -> bool:
    if tag in _INLINE_TAGS and attributes:
        names, is_hidden = _parse_attributes(attributes)
        skip = is_hidden or _has_name_keyword(tag, names, _ADVERT_WORDS)
    else:
        skip = tag in _SKIPPED_TAGS
    return skip and not _SELF_CLOSING.search(attributes)


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    return (
        names,
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None,
    )


def _has_name_keyword(tag: str, names: list[str], keywords: frozenset[str]) -> bool:
    ignored_prefixes = _MODIFIER_PREFIXES + (
        _TOPIC_PREFIXES if tag == "article" else ()
    )
    candidates = (name for name in names if not name.startswith(ignored_prefixes))
    return any(
        word.lower() in keywords
        for name in candidates
        for word in _NAME_WORD.findall(name)
    )


def _open_element(stack: list[Element], open_counts: Counter, element: Element) -> None:
    while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
        element.tag, ()
    ):
        _pop_element(stack, open_counts)
    stack[-1].children.append(element)
    stack.append(element)
    open_counts[element.tag] += 1


def _close_element(stack: list[Element], open_counts: Counter, tag: str) -> None:
    if open_counts[tag]:
        while stack[-1].tag != tag:
            _pop_element(stack, open_counts)
        _pop_element(stack, open_counts)


def _pop_element(stack: list[Element], open_counts: Counter) -> None:
    closed = stack.pop()
    open_counts[closed.tag] -= 1
    stack[-1].height = max(stack[-1].height, closed.height + 1)


def _limit_depth(root: Element) -> None:
    """Flatten the middle levels of deep trees, preserving all text and its boilerplate context."""
    stack = [(child, root, 1, frozenset()) for child in reversed(root.children)]
    root.children = []
    while stack:
        element, parent, depth, ancestor_kinds = stack.pop()
        children, element.children = element.children, []
        kind = element.tag, element.furniture
        if kind in ancestor_kinds and element.height > INNER_LEVELS:
            parent.blocks += element.blocks
        else:
            parent.children.append(element)
            parent, ancestor_kinds = element, (
                ancestor_kinds | {kind} if depth >= MAX_DEPTH else ancestor_kinds
            )
        stack += [
            (child, parent, depth + 1, ancestor_kinds) for child in reversed(children)
        ]
