"""A lenient HTML parser that splits a page into text blocks and infers each block's content role from the markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Elements that don't start a new text block.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby "
    "s samp select small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling of the same type.
OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
# Elements, ARIA roles, and class or id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that make a class name describe the page instead of the element, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = set("category has is no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numeric character references far outside the Unicode range, which may exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_RE = re.compile(r"""([^\s="']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")


class ContentRole(IntEnum):
    """The role of text in a page, from least to most likely to be main content. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class TextBlock(NamedTuple):
    """A block of text. ``tags`` lists the tags since the previous block; ``n_linked`` counts words inside links."""

    words: list[str]
    tags: list[str]
    role: ContentRole
    n_linked: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the non-empty text blocks in document order, with character references decoded.

    Scripts, styles and comments are skipped, line breaks become whitespace, and unmatched or missing end tags
    are tolerated. Boilerplate inside a block, such as a button, is excluded from it.
    """
    blocks, fragments, tags, n_linked = [], [], [], 0
    open_elements = [("", ContentRole.UNMARKED)]
    open_counts = Counter()
    block_role = ContentRole.UNMARKED
    parts = [
        *_MARKUP_RE.split(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", html)),
        None,
        "/",
        "html",
        "",
    ]
    for text, end_slash, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text and open_elements[-1][1] >= block_role:
            fragments.append(unescape(text))
            n_linked += len(text.split()) if open_counts["a"] else 0
        if tag is None:
            continue
        tag = tag.lower()
        closes_sibling = (
            not end_slash
            and open_elements[-1][0] in OPTIONAL_END_TAGS & {tag, "p"}
            and tag not in INLINE_TAGS
        )
        tag_to_close = (
            open_elements[-1][0] if closes_sibling else tag if end_slash else None
        )
        while open_counts[tag_to_close]:
            closed_tag = open_elements.pop()[0]
            open_counts[closed_tag] -= 1
            if closed_tag == tag_to_close:
                break
        if not (
            end_slash
            or tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            open_elements.append(
                (tag, _classify_element(tag, attributes, open_elements[-1][1]))
            )
            open_counts[tag] += 1
        if tag == "br":
            fragments.append(" ")
        elif tag not in INLINE_TAGS:
            if words := "".join(fragments).split():
                blocks.append(TextBlock(words, tags, block_role, n_linked))
                tags = []
            fragments = []
            n_linked = 0
            block_role = open_elements[-1][1]
            tags.append(f"<{end_slash}{tag} ")
    return blocks


def _classify_element(
    tag: str, attributes: str, parent_role: ContentRole
) -> ContentRole:
    """Infer an element's content role from its tag, its attributes and its parent's role.

    Children of boilerplate are also boilerplate, except ``main``, which implies its ancestors are just wrappers.
    """
    if tag == "main":
        return max(parent_role, ContentRole.MAIN)
    if parent_role == ContentRole.FURNITURE or tag in BOILERPLATE_TAGS:
        return ContentRole.FURNITURE
    if tag in ("html", "body") or not (attributes or tag in ("article", "header")):
        return parent_role
    attr_values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    tag_and_role = {tag, attr_values.get("role")}
    identifiers = [
        re.findall("[a-z]+", name)
        for name in f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    ]
    words = {
        word
        for name_words in identifiers
        if MODIFIER_WORDS.isdisjoint(name_words)
        for word in name_words
    }
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    in_article = parent_role > ContentRole.UNMARKED or words & {
        "article",
        "entry",
        "post",
    }
    is_page_header = "header" in tag_and_role | words and not in_article
    if (
        is_hidden
        or is_page_header
        or tag_and_role & BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
        and tag not in INLINE_TAGS
    ):
        return ContentRole.FURNITURE
    return max(
        parent_role,
        (
            ContentRole.ARTICLE
            if "article" in tag_and_role
            else ContentRole.MAIN if "main" in tag_and_role else parent_role
        ),
    )
