"""A lenient HTML tokenizer that tolerates malformed markup as a browser does."""

import html as standard_html
import re
from collections.abc import Iterator
from enum import Enum, auto

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TAG = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*"[^"]*+" | =\s*'[^']*+' | = )*+) >?
           | !-- .*? (?: --> | \Z)
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Eight digits already exceed the maximum code point, and int() rejects thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The content of these elements isn't parsed as markup or rendered as part of the page.
_RAW_TEXT_END_TAGS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in ("script", "style", "title", "textarea", "noscript", "iframe")
}


class Token(Enum):
    START = auto()
    END = auto()
    TEXT = auto()
    RAW = auto()


def tokens(html: str) -> Iterator[tuple[Token, str, str]]:
    """Tokenize HTML into ``(token type, tag name, data)`` tuples.

    ``data`` is a start tag's attribute string, decoded text or raw content.
    """
    position = 0
    while tag := _TAG.search(html, position):
        if tag.start() > position:
            yield Token.TEXT, "", unescape(html[position : tag.start()])
        position = tag.end()
        closing, name, attr_text = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            yield Token.END, name, ""
        elif name in _RAW_TEXT_END_TAGS and not attr_text.endswith("/"):
            end = _RAW_TEXT_END_TAGS[name].search(html, position)
            yield Token.RAW, name, html[position : end.start()]
            position = end.end()
        else:
            yield Token.START, name, attr_text
    if position < len(html):
        yield Token.TEXT, "", unescape(html[position:])


def parse_attributes(attr_text: str) -> dict[str, str]:
    """Parse and decode a start tag's attributes, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(attr_text))
    return {name.lower(): unescape("".join(values)) for name, *values in matches}


def unescape(text: str) -> str:
    """Decode HTML character references. Invalid code points become U+FFFD."""
    return (
        standard_html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    return " ".join(text.split())
