"""Lenient HTML parser that converts a page into a stream of block tags and text blocks.

Inline tags are stripped. Each element is labeled ``tag.names/role``: the class names distinguish
elements with the same tag, and the role is the purpose indicated by the markup. A container with
no class names is labeled by its first child, e.g. ``div.^p+`` for a run of paragraphs.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

from platerank.llm.wrappers import SLOT, Term, append_and_fold

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
SUSPECT = "suspect"
_EXCLUDED_ROLE_SUFFIXES = (f"/{FURNITURE}", f"/{SUSPECT}")

# HTML elements grouped by display type and semantic role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | set("p pre blockquote ul ol dl figure address".split())
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside caption center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main menu nav section summary table td th tr".split()
)
_TEXT_TAGS = PROSE_TAGS | set("caption dd dt figcaption li table td th tr".split())
_CONTAINER_TAGS = frozenset("center div section table td tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_TAG_ROLES = {"article": ARTICLE, "main": MAIN, "form": SUSPECT} | dict.fromkeys(
    ("aside", "dialog", "footer", "header", "menu", "nav", *_CONTROL_TAGS), FURNITURE
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|dialog|foot(?:er)?|gdpr|header|masthead|menu(?:bar)?|modal"
    r"|nav(?:bar|igation)?|newsletter|notice|pagination|popup|promo|related|repl(?:y|ies)|search"
    r"|shar(?:e|ing)|side(?:bar)?|social|sponsor(?:ed)?|subscribe|toolbar|widget)"
    r"[0-9]*(?![a-z0-9])"
)
# Modifier classes such as "has-sidebar", which describe the page rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|with|without|no)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|id|role|itemprop|style|hidden)\b", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ParsedPage(NamedTuple):
    """A page's folded token stream. Slot members are indices into ``blocks`` and ``link_chars``."""

    layout: Term
    blocks: list[str]
    link_chars: list[int]


def get_tag(term: Term) -> str:
    """Return the tag name from a term's label."""
    return term.label.partition("/")[0].partition(".")[0]


def get_kind(term: Term) -> str:
    """Return the label without its trailing ``+``, so terms match however often the first child repeats."""
    return term.label.removesuffix("+")


def get_role(term: Term) -> str:
    """Return the role from a term's label, or an empty string if it has none."""
    return "" if term.is_group else term.label.partition("/")[2]


def is_plain(term: Term) -> bool:
    """Return whether a term is a slot, or a paragraph, heading, list or table with no class names."""
    return term.label == SLOT or term.label.partition(".^")[0] in _TEXT_TAGS


def _build_label(tag: str, source: str, block_tag: str) -> str:
    role, class_names = _TAG_ROLES.get(tag, ""), []
    if source and _RELEVANT_ATTRIBUTE_PATTERN.search(source):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(source)
        }
        # Ids in headings are anchors generated from the heading text, so they do not indicate a role.
        if block_tag in _HEADING_TAGS:
            attrs.pop("id", None)
        hints = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        hints = _MODIFIER_CLASS_PATTERN.sub(
            "", re.sub("(?<=[a-z])(?=[A-Z])", "-", hints).lower()
        )
        class_names = [
            re.sub(r"[^a-z-]", "", name)
            for name in (attrs.get("class") or hints).lower().split()
        ]
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "").lower()
        ):
            role = FURNITURE
        elif role not in (FURNITURE, MAIN) and _BOILERPLATE_PATTERN.search(hints):
            role = SUSPECT
        elif attrs.get("role") in (ARTICLE, MAIN):
            role = attrs["role"]
        elif attrs.get("itemprop") == "articleBody":
            role = role or MAIN
    return ".".join([tag, *class_names[:2]]) + (f"/{role}" if role else "")


class _PageParser:
    def __init__(self) -> None:
        self.page = ParsedPage(Term("html"), [], [])
        self.open_terms = [self.page.layout]
        self.open_tags = [""]
        self.open_counts: dict[str, int] = defaultdict(int)
        self.pending: list[str] = []
        self.linked, self.in_link = 0, False
        # Tag, nesting level and block depth of the inline boilerplate element being skipped.
        self.muted_tag = ""
        self.muted_nesting = 0
        self.muted_depth = 0

    def text(self, text: str) -> None:
        if self.muted_nesting:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.pending.append(text)
        self.linked += len(text) * self.in_link

    def end_block(self) -> None:
        if not self.pending:
            return
        if block := " ".join("".join(self.pending).split()):
            append_and_fold(
                self.open_terms[-1].children,
                Term(SLOT, members=[len(self.page.blocks)]),
            )
            self.page.blocks.append(block)
            self.page.link_chars.append(min(self.linked, len(block)))
        self.pending, self.linked = [], 0

    def inline_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_closing and "href" in attributes.lower()
        if tag in _VOID_TAGS or attributes.endswith("/") or tag in ("html", "body"):
            return
        if self.muted_nesting:
            self.muted_nesting += (tag == self.muted_tag) * (-1 if is_closing else 1)
        elif not is_closing and _build_label(
            tag, attributes, self.open_tags[-1]
        ).endswith(_EXCLUDED_ROLE_SUFFIXES):
            self.muted_tag, self.muted_nesting, self.muted_depth = (
                tag,
                1,
                len(self.open_tags),
            )

    def start_element(self, tag: str, attributes: str) -> None:
        while self.open_tags[-1] == "p" or self.open_tags[
            -1
        ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.close_innermost()
        self.open_terms.append(Term(_build_label(tag, attributes, tag)))
        self.open_tags.append(tag)
        self.open_counts[tag] += 1

    def end_element(self, tag: str) -> None:
        if self.open_counts[tag]:
            while self.close_innermost() != tag:
                pass

    def close_innermost(self) -> str:
        if len(self.open_tags) <= self.muted_depth:
            self.muted_nesting = 0
        if (element := self.open_terms.pop()).children:
            if element.label in _CONTAINER_TAGS:
                first_child = element.children[0]
                element.label += (
                    ".^" if first_child.is_group else f".^{get_tag(first_child)}"
                )
                element.label += "+" * first_child.repeated
            append_and_fold(self.open_terms[-1].children, element)
        self.in_link = False
        self.open_counts[self.open_tags[-1]] -= 1
        return self.open_tags.pop()


def read_page(source: str) -> ParsedPage:
    """Parse HTML into a layout and text blocks, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    leading_text, *tokens = _TOKEN_PATTERN.split(source.removeprefix("\ufeff"))
    parser.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(1, 5))
    ):
        tag = tag and tag.lower()
        if tag in ("br", "hr"):
            parser.end_block()
        elif tag in _BLOCK_TAGS:
            parser.end_block()
            if closing_slash:
                parser.end_element(tag)
            else:
                parser.start_element(tag, attributes)
        elif tag:
            parser.inline_tag(tag, bool(closing_slash), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    while len(parser.open_tags) > 1:
        parser.close_innermost()
    return parser.page
