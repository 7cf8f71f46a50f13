"""A linear-time HTML tokenizer that tolerates malformed markup.

The standard library's parser raises on some malformed declarations and takes quadratic time on
others. Both kinds occur in web crawl data.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-z]))[^>]*>?
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# End tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """An HTML tag. `attributes` is keyed by lowercase name, or is None for an end tag."""

    name: str
    attributes: dict[str, str] | None


def tokenize(html: str) -> Iterator[Tag | str]:
    """Yield tags and entity-decoded text, skipping comments, declarations and raw text elements."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        name = (match["name"] or "").lower()
        attributes = match["attributes"]
        if match["end"]:
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        elif name:
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            yield Tag(
                name,
                {key.lower(): value.strip("\"'") for key, value in reversed(pairs)},
            )
            if attributes.endswith("/") and not (pairs and pairs[-1][1].endswith("/")):
                yield Tag(name, None)
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
