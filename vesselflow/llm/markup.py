"""Strip HTML markup in one linear pass, producing one line of text per block."""

import re
from dataclasses import dataclass
from html import unescape

# Elements grouped by their function in a page, following the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Class and id tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

# Classes that describe an element's topic or state rather than its purpose, like "tag-social" or "comments-open".
_MODIFIER = re.compile(
    r"(?:category|has|no|tag|topic|with|without)[-_].*|.*[-_](?:closed|disabled|enabled|free|open)"
)

# Headings that start the boilerplate after an article, and lines that label an advert.
_TRAILER_HEADING = re.compile(
    r"(?:\d+ |reader |user )?comments?(?: \(\d+\))?:?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)
ADVERT_LABELS = frozenset(["advertisement", "sponsored", "sponsored content"])

# A container that starts with an advert label is treated as an advert if it has at most this many lines.
ADVERT_LINES = 3

# Start tags mapped to the open elements they implicitly close. Every block closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# As in a browser, an unterminated tag, comment or script extends to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <({"|".join(RAW_TEXT_TAGS)})(?=[\s/>])(?![^>]*+(?<=/)).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    | <[!?/][^>]*+>?
    | (.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with text statistics for its subtree, which are complete once it is closed."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    unseen: bool = False
    embedded: bool = False
    furniture: bool = False
    trailer_heading: str = ""
    opens_with_advert_label: bool = False
    block: "Element | None" = None
    article: "Element | None" = None
    n_lines: int = 0
    n_chars: int = 0
    has_headline: bool = False
    has_content_mark: bool = False


@dataclass
class Line:
    """The text of one block and its count of non-link characters."""

    text: str
    n_plain: int
    block: Element


def strip_markup(html: str) -> tuple[list[Line], list[Element]]:
    """Return the page's visible lines, with character references decoded, and its elements, in document order."""
    builder = _TreeBuilder()
    for _, slash, tag, attributes, text in map(re.Match.groups, _TOKEN.finditer(html)):
        if text:
            builder.add_text(text)
        elif slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.end_line()
    builder.close_up_to(builder.elements[0])
    return builder.lines, builder.elements


class _TreeBuilder:
    """Builds the element tree, tolerating missing or unmatched end tags."""

    def __init__(self):
        self.current = Element("#page")
        self.current.block = self.current
        self.elements = [self.current]
        self.lines = []
        self.n_open = {}
        self.parts, self.linked = [], []

    def add_text(self, text: str) -> None:
        if not self.current.unseen:
            # Truncate long references to avoid Python's int conversion limit; eight digits are still out of range.
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.parts.append(text)
            if self.n_open.get("a"):
                self.linked.append(text)

    def end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            block = self.current.block
            n_plain = max(0, len(text) - len(" ".join(" ".join(self.linked).split())))
            self.lines.append(Line(text, n_plain, block))
            block.n_lines, block.n_chars = block.n_lines + 1, block.n_chars + n_plain
            block.has_headline |= block.tag == "h1"
            if block.parent and block.n_lines == 1:
                _mark_boilerplate_by_label(block, text)
        self.parts, self.linked = [], []

    def open(self, tag: str, attributes: str) -> None:
        if tag in RAW_TEXT_TAGS:
            return
        if tag == self.current.tag == "a":
            self.close(tag)
        if not _is_inline(tag, self.current):
            self.end_line()
            while tag != "br" and self.current.block.tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.close_up_to(self.current.block.parent)
        is_anchor_target = tag == "a" and "href" not in attributes.lower()
        is_self_closing = tag in VOID_TAGS or (
            tag == "svg" and attributes.endswith("/")
        )
        if not (is_anchor_target or is_self_closing):
            self.current = _build_element(tag, attributes, self.current)
            self.elements.append(self.current)
            self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if self.n_open.get(tag):
            element = self.current
            while element.tag != tag:
                element = element.parent
            self.close_up_to(element.parent)
        elif tag in ("p", "br"):
            self.end_line()

    def close_up_to(self, ancestor: Element) -> None:
        if self.current.block is not ancestor.block:
            self.end_line()
        while (closed := self.current) is not ancestor:
            self.current = parent = closed.parent
            self.n_open[closed.tag] -= 1
            closed.furniture |= (
                closed.opens_with_advert_label and closed.n_lines <= ADVERT_LINES
            )
            closed.has_content_mark |= closed.article is closed and closed.has_headline
            parent.n_lines, parent.n_chars = (
                parent.n_lines + closed.n_lines,
                parent.n_chars + closed.n_chars,
            )
            parent.has_headline |= closed.has_headline
            parent.has_content_mark |= closed.has_content_mark


def _is_inline(tag: str, parent: Element) -> bool:
    """Return whether the element is inline. This includes icons, controls and their descendants."""
    return tag in INLINE_TAGS or tag in NON_TEXT_TAGS or parent.embedded


def _mark_boilerplate_by_label(block: Element, first_line: str) -> None:
    """Flag a block as boilerplate based on its first line, for pages with uninformative class names."""
    if block.tag == "h1":
        return
    if block.tag in HEADING_TAGS and _TRAILER_HEADING.fullmatch(first_line):
        block.furniture, block.parent.trailer_heading = True, block.tag
    elif first_line.lower() in ADVERT_LABELS:
        block.furniture = True
        block.parent.opens_with_advert_label |= not block.parent.n_lines


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return lower-case tokens from the element's class, itemprop, id and aria-label attributes."""
    labels = [*attrs.get("class", "").split(), attrs.get("itemprop", "")]
    # Heading ids and long ARIA labels are usually derived from the text and do not describe the layout.
    if tag not in HEADING_TAGS:
        labels.append(attrs.get("id", ""))
    if (
        tag in ("div", "section")
        and len(aria_words := attrs.get("aria-label", "").split()) <= 2
    ):
        labels += aria_words
    return {
        part.lower()
        for label in labels
        if not _MODIFIER.fullmatch(label)
        for part in _NAME_PART.findall(label)
    }


def _build_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    name_tokens = _extract_name_tokens(tag, attrs) if attrs else set()
    boilerplate_hints = (
        name_tokens & BOILERPLATE_NAMES
        | {tag} & BOILERPLATE_TAGS
        | {role} & BOILERPLATE_ROLES
    )
    if parent.article or name_tokens & {"article", "entry", "post"}:
        boilerplate_hints.discard("header")
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(raw_attrs)
    )
    # Trailing boilerplate ends at the next heading of the same or a higher level.
    if tag in HEADING_TAGS and tag <= parent.trailer_heading:
        parent.trailer_heading = ""
    inline = _is_inline(tag, parent)
    element = Element(
        tag, parent, classes, embedded=parent.embedded or tag in NON_TEXT_TAGS
    )
    element.furniture = bool(
        boilerplate_hints or parent.trailer_heading
    ) and tag not in ("html", "body")
    element.unseen = bool(
        parent.unseen
        or element.embedded
        or hidden
        or (inline and boilerplate_hints - {"comment"})
    )
    element.block = parent.block if inline else element
    is_article = "article" in (tag, role) or (
        attrs.get("itemprop") == "articleBody" and not parent.article
    )
    element.article = element if is_article else parent.article
    element.has_content_mark = "main" in (tag, role)
    return element
