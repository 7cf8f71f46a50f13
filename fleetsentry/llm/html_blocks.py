"""Parse an HTML page into text blocks with features from their markup and DOM position."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from fleetsentry.llm.html_hints import (
    ADVERT_LABEL_PATTERN,
    ADVERT_WORDS,
    APPENDIX_HEADING_PATTERN,
    HEADINGS,
    LAYOUT_WORDS,
    ContentSignal,
    extract_hints,
)
from fleetsentry.llm.html_tokens import tokenize

# HTML elements grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    tag: str
    link_share: float
    parent: int
    """Index of the block element's parent."""
    distance: int
    """DOM tree distance from the previous block."""
    claim: ContentSignal
    article: int
    """Index of the innermost enclosing article element, or 0 if there is none."""
    in_boilerplate: bool


@dataclass
class _Element:
    tag: str
    number: int
    first_block: int
    claim: ContentSignal = ContentSignal.NONE
    article: int = 0
    unseen: bool = False
    in_link: bool = False
    boilerplate: frozenset[str] = frozenset()
    inline_boilerplate: frozenset[str] = frozenset()
    """Boilerplate keywords of the inline elements from the nearest block ancestor to this one."""
    holds_main: bool = False
    holds_article: bool = False
    holds_title: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    for token in tokenize(html.removeprefix("\N{BYTE ORDER MARK}")):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.attributes is None:
            parser.close_tag(token.name)
        else:
            parser.open_tag(*token)
    return parser.finish()


class _BlockParser:
    """Tracks the stack of open elements and flushes buffered text at each block boundary."""

    def __init__(self):
        root = _Element("", 0, 0)
        self._open = [root]
        self._open_blocks = [root, root]
        self._open_counts: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._marked: list[tuple[_Element, int]] = []
        self._pieces: list[str] = []
        self._chars = self._link_chars = self._marked_chars = 0
        self._n_elements = self._last_depth = self._least_depth = 0
        # Parent and tag of the heading that opened the current comments or recommendations section.
        self._appendix: tuple[_Element, str] | None = None

    def open_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in _BLOCK_TAGS:
            to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (
                self._open_blocks[-1].tag in to_close
                and self._open[-1].tag not in _IGNORED_TAGS
            ):
                self.close_tag(self._open_blocks[-1].tag)
            self._end_block()
        if tag not in _VOID_TAGS:
            element = self._describe(tag, attributes)
            self._open.append(element)
            self._open_counts[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def close_tag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.unseen or element.inline_boilerplate & ADVERT_WORDS:
            return
        n_chars = len("".join(text.split()))
        self._pieces.append(text)
        self._chars += n_chars
        self._link_chars += n_chars * element.in_link
        self._marked_chars += n_chars * bool(element.inline_boilerplate)

    def finish(self) -> list[Block]:
        """Close any open elements, flag blocks inside boilerplate elements and return all blocks.

        Headings are not flagged just for being inside an article's header.
        """
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        offsets = [0, *accumulate(len(block.text) for block in self._blocks)]
        max_end = 0
        for element, end in sorted(self._marked, key=lambda entry: entry[0].number):
            if self._is_wrapper(
                element, 2 * (offsets[end] - offsets[element.first_block]) > offsets[-1]
            ):
                continue
            is_article_header = (
                element.claim > ContentSignal.NONE and element.boilerplate == {"header"}
            )
            for block in self._blocks[max(max_end, element.first_block) : end]:
                block.in_boilerplate |= not (
                    is_article_header and block.tag in HEADINGS
                )
            max_end = max(max_end, end)
        return self._blocks

    def _is_wrapper(self, element: _Element, has_most_text: bool) -> bool:
        """Return whether an element wraps the main content despite its boilerplate keywords."""
        if element.holds_main or (element.holds_title and element.tag == "article"):
            return True
        title_elsewhere = self._open[0].holds_title and not element.holds_title
        wraps_article = element.holds_article and element.boilerplate <= LAYOUT_WORDS
        wraps_title = element.holds_title and element.tag != "header"
        return has_most_text and (
            wraps_title or (wraps_article and not title_elsewhere)
        )

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        hints = extract_hints(tag, attributes)
        self._n_elements += 1
        opens_article = tag == "article" or (
            hints.claim == ContentSignal.ARTICLE and not parent.article
        )
        # Ignore inline hints in code, where syntax highlighters use classes such as "comment".
        skip_inline_hints = (
            tag in _BLOCK_TAGS or self._open_counts["pre"] or self._open_counts["code"]
        )
        inline_words = (
            frozenset()
            if skip_inline_hints
            else parent.inline_boilerplate | hints.boilerplate
        )
        return _Element(
            tag,
            self._n_elements,
            len(self._blocks) + bool(self._chars),
            claim=max(hints.claim, parent.claim),
            article=self._n_elements if opens_article else parent.article,
            unseen=parent.unseen or tag in _IGNORED_TAGS or hints.hidden,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            boilerplate=hints.boilerplate,
            inline_boilerplate=inline_words,
            holds_main=hints.claim == ContentSignal.MAIN,
            holds_article=opens_article,
            holds_title=tag == "h1",
        )

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            self._least_depth = min(self._least_depth, len(self._open_blocks))
        self._open.pop()
        self._open_counts[element.tag] -= 1
        parent = self._open[-1]
        parent.holds_main |= element.holds_main
        parent.holds_article |= element.holds_article
        parent.holds_title |= element.holds_title
        if element.boilerplate:
            self._marked.append((element, len(self._blocks)))
        if self._appendix and self._appendix[0] is element:
            self._appendix = None
        return element.tag

    def _end_block(self) -> None:
        if self._open[-1].unseen:
            return
        if self._chars:
            parent, element = self._open_blocks[-2:]
            text = " ".join("".join(self._pieces).split())
            depth = len(self._open_blocks)
            if element.tag in HEADINGS:
                self._follow_heading(parent, element.tag, text)
            all_boilerplate = (
                self._marked_chars == self._chars and element.tag not in HEADINGS
            )
            block = Block(
                text,
                element.tag,
                link_share=self._link_chars / self._chars,
                parent=parent.number,
                distance=depth + self._last_depth - 2 * self._least_depth,
                claim=element.claim,
                article=element.article,
                in_boilerplate=bool(
                    all_boilerplate
                    or self._appendix
                    or ADVERT_LABEL_PATTERN.fullmatch(text)
                ),
            )
            self._blocks.append(block)
            self._last_depth = self._least_depth = depth
        self._pieces = []
        self._chars = self._link_chars = self._marked_chars = 0

    def _follow_heading(self, parent: _Element, tag: str, text: str) -> None:
        """Start or end an appendix (a comments or recommendations section) at a heading.

        It ends when its parent closes, at an <h1>, or at a sibling heading of equal or higher rank.
        """
        if self._appendix:
            appendix_parent, appendix_tag = self._appendix
            if tag == "h1" or (appendix_parent is parent and tag <= appendix_tag):
                self._appendix = None
        if (
            not self._appendix
            and tag != "h1"
            and APPENDIX_HEADING_PATTERN.fullmatch(text)
        ):
            self._appendix = parent, tag
