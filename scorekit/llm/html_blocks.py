"""Parse HTML into blocks of visible text, each annotated with its position in the page layout.

The parser runs in linear time and tolerates unclosed and unmatched tags.
"""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple


class BlockRole(IntEnum):
    """A block's role according to the page's markup. ``FURNITURE`` means boilerplate."""

    UNKNOWN = 0
    MAIN = 1
    ARTICLE = 2
    HEADER = 3
    FURNITURE = 4


class Block(NamedTuple):
    """A block of whitespace-normalized text.

    ``slot`` is a hash of the block's ancestor containers. ``kinship`` is the number of ancestors it
    shares with the page's headline, or 0 if the markup declares an article or has no headline.
    ``container`` distinguishes elements with the same slot. Paragraphs, lists and descendants of a
    declared article inherit the container of their enclosing element.
    """

    text: str
    slot: int
    role: BlockRole
    kinship: int = 0
    container: int = -1


# HTML tags grouped by their effect on text. All other tags are treated as inline.
_HIDDEN_TAGS = (
    "script style title textarea noscript template svg iframe object select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p br hr pre blockquote ul ol li dl dt dd figure figcaption caption summary hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """html head body main article header section div center address details fieldset
    table thead tbody tfoot tr td th""".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "a": {"a"}}

# Keywords in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination footer foot
    contentinfo copyright sidebar aside complementary widget related recommended share social notice
    cookie cookies consent gdpr popup modal newsletter subscribe signup login ad ads advert adverts
    advertisement sponsor sponsored promo banner comment comments reply replies""".split()
)
_HEADER_KEYWORDS = frozenset(["header", "masthead"])
# A class such as "has-sidebar" or "tag-cookies" indicates an article wrapper, not boilerplate.
_WRAPPER_KEYWORDS = frozenset("has with no and tag category layout".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | (?P<unseen>{"|".join(_HIDDEN_TAGS)})(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)
            (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
          | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class _Element(NamedTuple):
    tag: str
    start: int
    slot: int
    role: BlockRole
    region: BlockRole
    in_link: bool
    container: int


@dataclass(slots=True)
class _RawBlock:
    """An intermediate block. ``shared_depth`` counts ancestors shared with the previous block."""

    slot: int
    role: BlockRole
    is_headline: bool
    shared_depth: int
    container: int
    text: str = ""
    is_links: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return the blocks in page order, with HTML entities decoded and whitespace collapsed.

    A block is ``FURNITURE`` if it is marked up as boilerplate, is outside a declared article, or is
    mostly links on a page with no declared article. Other blocks are ``ARTICLE`` or ``UNKNOWN``.
    """
    parser = _BlockParser(page, wrappers=frozenset())
    blocks = parser.blocks()
    if parser.around_headline and all(
        block.role == BlockRole.FURNITURE for block in blocks
    ):
        # Reparse: the article is inside apparent boilerplate, such as a form around the whole page.
        return _BlockParser(page, parser.around_headline).blocks()
    return blocks


class _BlockParser:
    """Single-pass parser. Elements at the offsets in ``wrappers`` are not treated as boilerplate."""

    def __init__(self, page: str, wrappers: frozenset[int]) -> None:
        self.around_headline = frozenset()
        self._wrappers = wrappers
        self._stack = [
            _Element("", -1, 0, BlockRole.UNKNOWN, BlockRole.UNKNOWN, False, -1)
        ]
        self._n_open = Counter()
        self._lowest = 0
        self._parts: list[tuple[str, _Element]] = []
        self._draft: _RawBlock | None = None
        self._drafts: list[_RawBlock] = []
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            self._text(page[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._open(markup["tag"].lower(), markup["attributes"], markup.start())
        self._text(page[offset:])
        self._end_block()

    def blocks(self) -> list[Block]:
        roles = {block.role for block in self._drafts if not block.is_links}
        declared_role = max(
            roles & {BlockRole.MAIN, BlockRole.ARTICLE}, default=BlockRole.UNKNOWN
        )
        content_role = BlockRole.ARTICLE if declared_role else BlockRole.UNKNOWN
        shared_depths = [0] * len(self._drafts) if declared_role else self._kinships()
        return [
            (
                Block(
                    block.text, block.slot, content_role, shared_depth, block.container
                )
                if block.role == declared_role
                and (declared_role or block.is_headline or not block.is_links)
                else Block(block.text, block.slot, BlockRole.FURNITURE)
            )
            for block, shared_depth in zip(self._drafts, shared_depths, strict=True)
        ]

    def _kinships(self) -> list[int]:
        depths = [block.shared_depth for block in self._drafts]
        for index, block in enumerate(self._drafts):
            if block.is_headline and block.role == BlockRole.UNKNOWN:
                preceding_depths = reversed([*accumulate(depths[index:0:-1], min)])
                return [
                    *preceding_depths,
                    max(depths),
                    *accumulate(depths[index + 1 :], min),
                ]
        return [0] * len(depths)

    def _text(self, raw: str) -> None:
        if not raw:
            return
        text, element = _unescape(raw), self._stack[-1]
        self._parts.append((text, element))
        if self._draft is None and text.strip():
            self._draft = _RawBlock(
                element.slot,
                element.role,
                self._n_open["h1"] > 0,
                self._lowest,
                element.container,
            )
            self._lowest = len(self._stack)

    def _open(self, tag: str, attributes: str, start: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and self._n_open["p"]:
            self._close("p")
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        parent = self._stack[-1]
        element = _create_child_element(
            parent, tag, attributes, start, start in self._wrappers
        )
        if element.role != parent.role:
            self._end_block()
        if (
            tag == "h1"
            and parent.role == BlockRole.FURNITURE
            and not self.around_headline
        ):
            self.around_headline = frozenset(ancestor.start for ancestor in self._stack)
        self._stack.append(element)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        role = self._stack[-1].role
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
        self._lowest = min(self._lowest, len(self._stack))
        if tag in _BLOCK_TAGS or role != self._stack[-1].role:
            self._end_block()

    def _end_block(self) -> None:
        block, parts = self._draft, self._parts
        self._draft, self._parts = None, []
        if block:
            block.text = " ".join("".join(part for part, _ in parts).split())
            n_link_chars = sum(
                len(" ".join(part.split()))
                for part, element in parts
                if element.in_link
            )
            block.is_links = 3 * n_link_chars > 2 * len(block.text)
            self._drafts.append(block)


def _create_child_element(
    parent: _Element, tag: str, attributes: str, start: int, is_wrapper: bool
) -> _Element:
    label, declared_role = _classify_element(tag, attributes)
    if is_wrapper and declared_role == BlockRole.FURNITURE:
        declared_role = BlockRole.UNKNOWN
    slot = zlib.crc32(label, parent.slot)
    region = (
        max(parent.region, declared_role)
        if declared_role <= BlockRole.ARTICLE
        else parent.region
    )
    role = max(parent.role, declared_role)
    # The main region can be nested in any wrapper, and a heading in an article header is its title.
    if declared_role == BlockRole.MAIN or (
        role == BlockRole.HEADER and region and tag in _HEADING_TAGS
    ):
        role = region
    is_new_container = (
        tag in _BLOCK_TAGS
        and tag not in _PROSE_TAGS
        and parent.region != BlockRole.ARTICLE
    )
    container = start if is_new_container else parent.container
    return _Element(
        tag, start, slot, role, region, parent.in_link or tag == "a", container
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[bytes, BlockRole]:
    """Return the label an element contributes to the slot hash, and its declared role."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = re.sub(r"\d+", "", attrs.get("class", ""))
    is_container = tag in _BLOCK_TAGS and (classes or tag not in _PROSE_TAGS)
    label = f"/{tag}.{classes}".encode() if is_container else b""
    if tag in ("html", "body"):
        return b"", BlockRole.UNKNOWN
    if tag == "main" or attrs.get("role") == "main":
        return label, BlockRole.MAIN
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    parts = [re.findall("[a-z]+", name) for name in names]
    words = {
        word for part in parts if _WRAPPER_KEYWORDS.isdisjoint(part) for word in part
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Skip keyword matching for headings, whose ids are usually generated from their text.
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or (words & _BOILERPLATE_KEYWORDS and tag not in _HEADING_TAGS)
    ):
        return label, BlockRole.FURNITURE
    if tag == "header" or (
        words & _HEADER_KEYWORDS and tag in _BLOCK_TAGS and tag not in _HEADING_TAGS
    ):
        return label, BlockRole.HEADER
    return label, BlockRole.ARTICLE if tag == "article" else BlockRole.UNKNOWN


def _unescape(raw: str) -> str:
    if "&" not in raw:
        return raw
    # Replace oversized numeric references, which can exceed Python's int conversion limit.
    # No code point needs that many digits.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))
