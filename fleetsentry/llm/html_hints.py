"""Content and boilerplate heuristics based on HTML tags, attributes and common phrases."""

import re
from enum import IntEnum
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag names, roles and class or id keywords that indicate boilerplate or content.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
LAYOUT_WORDS = frozenset("form header hidden menu nav navbar sidebar widget".split())
_OTHER_BOILERPLATE_WORDS = frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr login masthead
    menubar modal navigation newsletter notice pager pagination popup related replies reply respond
    search share sharing signup social subscribe toolbar topbar""".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | LAYOUT_WORDS | _OTHER_BOILERPLATE_WORDS
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Boilerplate keywords that often appear in compound names, such as "commentlist" or "sitefooter".
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    r"\b(?:comment(?!a[rt][yio])|cookie|related)|(?:footer|menu|sidebar)\b"
)
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)((has|with|without|no|is|tag|category)[-_]|(has|no)side)\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Headings of comment and recommendation sections, and advert labels, in English, German, French
# and Spanish.
APPENDIX_HEADING_PATTERN = re.compile(
    r"""(\d+\ |no\ |readers?\ |user\ )?(comments|kommentare|commentaires|comentarios)(\ \(\d+\))?:?
      | \d+\ (comment|responses?|reply|replies)
      | (leave|add|post)\ a\ (comment|reply)
      | related\ (articles|posts|stories)
      | you\ (may|might)\ also\ like""",
    re.VERBOSE | re.IGNORECASE,
)
ADVERT_LABEL_PATTERN = re.compile(
    r"advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)


class ContentSignal(IntEnum):
    """How strongly the enclosing markup indicates that a block is main content."""

    NONE = 0
    CLASS_NAME = 1
    MAIN = 2
    ARTICLE = 3


class Hints(NamedTuple):
    """Content, boilerplate and visibility hints extracted from a start tag."""

    claim: ContentSignal
    boilerplate: frozenset[str]
    """The matched boilerplate keywords."""
    hidden: bool


def extract_hints(tag: str, attributes: dict[str, str]) -> Hints:
    """Extract hints from a tag's name, role, classes, id, microdata and ARIA attributes."""
    role = attributes.get("role", "").lower()
    has_names = (attributes or "-" in tag) and tag not in ("html", "body")
    words = _extract_hint_words(tag, attributes) if has_names else set()
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        signal = ContentSignal.ARTICLE
    elif "main" in (tag, role):
        signal = ContentSignal.MAIN
    else:
        signal = (
            ContentSignal.CLASS_NAME if words & _CONTENT_WORDS else ContentSignal.NONE
        )
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return Hints(signal, _BOILERPLATE_WORDS & {tag, role, *words}, bool(hidden))


def _extract_hint_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # Skip heading ids, which are usually generated from the heading text.
    keys = ("class",) if tag in HEADINGS else ("class", "id", "itemprop", "itemtype")
    custom_tag = tag if "-" in tag else ""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join([custom_tag, *(attributes.get(k, "") for k in keys)])
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    words.update(_COMPOUND_BOILERPLATE_PATTERN.findall(" ".join(words)))
    words.add(attributes.get("aria-label", "").lower())
    if attributes.get("aria-hidden") == "true":
        words.add("hidden")
    if any(f"{key}-".startswith("data-ad-") for key in attributes):
        words.add("ad")
    return words
