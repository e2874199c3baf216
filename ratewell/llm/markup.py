"""Extract text, title, meta tags and links from HTML. All patterns run in linear time, even on malformed markup."""

import re
from html import unescape
from typing import NamedTuple

# Matches the rest of a tag after its name. Quoted values may contain ">"; an unclosed tag runs to the end of input.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\Z)"""
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# Elements that start a new line, followed by the URL attribute of each linking element.
_BLOCK_ELEMENTS = """address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] header hr li
    main nav ol option p pre section table td th title tr ul"""
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}

_HIDDEN_CONTENT_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript){_TAG_NAME_END_PATTERN}.*?(?:</\1{_TAG_NAME_END_PATTERN}{_TAG_TAIL_PATTERN}|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE_PATTERN = re.compile(
    rf"<title{_TAG_NAME_END_PATTERN}{_TAG_TAIL_PATTERN}([^<]*)", re.IGNORECASE
)
_META_OR_LINK_PATTERN = re.compile(
    rf"<(meta|{'|'.join(_LINK_ATTRIBUTES)}){_TAG_NAME_END_PATTERN}({_TAG_TAIL_PATTERN})([^<]*)",
    re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_BLOCK_TAG_PATTERN = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_ELEMENTS.split())}){_TAG_NAME_END_PATTERN}{_TAG_TAIL_PATTERN}",
    re.IGNORECASE,
)
_TAG_PATTERN = re.compile(rf"<[a-zA-Z/!?]{_TAG_TAIL_PATTERN}")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{20,}+;?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML into a :class:`Page`.

    The text has one line per block element and excludes scripts, styles and comments. Link URLs are not resolved.
    """
    html = _HIDDEN_CONTENT_PATTERN.sub("", html).replace("\n", " ")
    metas, links = [], []
    for tag, tag_tail, anchor_text in _META_OR_LINK_PATTERN.findall(html):
        tag = tag.lower()
        attributes = {
            key.lower(): _safe_unescape(double_quoted or single_quoted or unquoted)
            for key, double_quoted, single_quoted, unquoted in reversed(
                _ATTRIBUTE_PATTERN.findall(tag_tail)
            )
        }
        if tag == "meta":
            metas.append(attributes)
        elif url := attributes.get(_LINK_ATTRIBUTES.get(tag)):
            link = {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            links.append(
                link | {"text": _clean_text(anchor_text)} if tag == "a" else link
            )
    lines = map(
        _clean_text,
        _TAG_PATTERN.sub("", _BLOCK_TAG_PATTERN.sub("\n", html)).split("\n"),
    )
    title_match = _TITLE_PATTERN.search(html)
    return Page(
        "\n".join(filter(None, lines)),
        title_match and _clean_text(title_match[1]),
        metas,
        links,
    )


def _clean_text(text: str) -> str:
    return " ".join(_safe_unescape(text).split())


def _safe_unescape(text: str) -> str:
    """Decode HTML entities, first replacing invalid, overlong numeric references that could make ``unescape`` raise."""
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
