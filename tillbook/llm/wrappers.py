"""Wrapper induction: infer union-free regular expressions over a site's HTML (Crescenzi et al.).

Each page is parsed into a pattern of nested tags, with a slot for each text block. Two patterns are
generalised by aligning their token streams. Tag mismatches are resolved as repeated groups where
possible, and as optional elements otherwise. Different text at the same position shares a slot, as
do class names and ids that vary between pages.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from tillbook.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    Token,
    parse_attributes,
    normalize_whitespace,
    tokens,
)

# Non-tag labels: slots for plain text and link text, and two kinds of group.
TEXT, LINKS, PROSE, GROUP = "#text", "#links", "#prose", "#group"

# Tags that make up body text and may appear in any order.
PROSE_TAGS = frozenset(
    "#text #links #prose p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure".split()
)

LANDMARKS = ("article", "main")

# Keywords in a tag name, class, id or role that indicate boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer foot contentinfo copyright
    aside sidebar side complementary widget related recommended share sharing social
    notice cookie cookies consent gdpr alert popup modal dialog hidden
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    form search login signup subscribe newsletter
    comment comments reply replies respond discussion""".split()
)
# Boilerplate keywords that could also be an article's topic, and those that indicate user comments.
_AMBIGUOUS_NAMES = frozenset("side search discussion foot".split())
_COMMENT_NAMES = frozenset("comment comments reply replies respond".split())
# Layout keywords: containers that may hold the article, and other page regions.
_CONTAINER_NAMES = frozenset("form wrap wrapper container content layout page".split())
_LAYOUT_NAMES = _CONTAINER_NAMES | set(
    "area bar block bottom box inner left list main primary right secondary site slot top".split()
)

# Semantic markers derived from an element's names. They are appended to its label, regardless of
# which names the wrapper retains.
SURROUNDS = "!surrounds"
MAY_SURROUND = "!hint"
BY_READERS = "!readers"
MAY_WRAP = "!wraps"

# Modifier classes, such as ``has-sidebar``, describe the page rather than the element.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Maps each start tag to the open elements it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

# Inline elements, matched by tag or class, whose text is not part of the surrounding sentence.
_IGNORED_LABEL = re.compile(
    r"^(button|select|svg|template|object|audio|video)(\.|$)|\.(hidden|ad|ads|advert)(\.|$)"
)

# Patterns are traversed recursively, so nesting between the outer and inner levels is flattened.
_OUTER_LEVELS, _INNER_LEVELS = 64, 32

# A prose tag with more distinct labels than this is using them as identifiers rather than styles.
_STYLES_PER_TAG = 8

_TANDEM_REPEAT = re.compile(r"(.+?)\1+", re.DOTALL)


class Block(NamedTuple):
    """A text block, with its index in the page (``number``) and link text length (``linked``)."""

    page: int
    number: int
    text: str
    linked: int


@dataclass(slots=True)
class Pattern:
    """A pattern tree node: an element (``tag.class``), a group or a slot.

    A slot holds its matched ``blocks``. In a finished wrapper it holds summary statistics instead:
    ``recurs`` is the fraction of text repeated on other pages, and ``usual`` is the typical length
    of the remainder. ``number`` identifies the slot within its wrapper while pages are counted.
    """

    label: str
    parts: list["Pattern"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    recurs: float | None = None
    usual: float = 0.0
    blocks: list[Block] = field(default_factory=list)
    number: int | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        if self.label not in (PROSE, GROUP):
            body = f"<{self.label}>{body}</{self.tag}>" if self.parts else self.label
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_lists(self) -> list:
        parts = [part.to_lists() for part in self.parts]
        return [
            self.label,
            parts,
            self.optional,
            self.repeated,
            self.recurs,
            self.usual,
        ]

    @staticmethod
    def from_lists(serialized: list) -> "Pattern":
        label, parts, *rest = serialized
        return Pattern(label, [Pattern.from_lists(part) for part in parts], *rest)


def page_pattern(html: str, page: int = 0) -> Pattern:
    """Parse HTML into a pattern that matches only this page, omitting elements without text."""
    parser = _PageParser(page)
    for kind, name, data in tokens(html):
        if kind is Token.TEXT:
            parser.text(data)
        elif kind is Token.START:
            parser.start(name, data)
        elif kind is Token.END:
            parser.end(name)
    return parser.finish()


def generalise(one: Pattern, other: Pattern) -> Pattern:
    """Merge two patterns with the same tag into one that covers both, without mutating either."""
    if one.label == PROSE:
        return replace(
            _prose_group([one, other]), optional=one.optional or other.optional
        )
    if len(one.parts) == len(other.parts) and all(
        map(_is_similar, one.parts, other.parts)
    ):
        parts = list(map(generalise, one.parts, other.parts))
    else:
        parts = list(
            _align_parts(_collapse_repeats(one.parts), _collapse_repeats(other.parts))
        )
    return Pattern(
        (
            one.label
            if one.label == other.label
            else _common_label(one.label, other.label)
        ),
        parts,
        one.optional or other.optional,
        one.repeated or other.repeated,
        other.recurs if one.recurs is None else one.recurs,
        one.usual + other.usual,
        one.blocks + other.blocks,
        other.number if one.number is None else one.number,
    )


def generalise_all(patterns: Sequence[Pattern]) -> Pattern:
    if len(patterns) == 1:
        return patterns[0]
    mid = len(patterns) // 2
    return generalise(generalise_all(patterns[:mid]), generalise_all(patterns[mid:]))


@lru_cache(maxsize=2**12)
def marks(label: str) -> frozenset[str]:
    return frozenset(name for name in label.split(".") if name.startswith("!"))


def _common_label(one: str, other: str) -> str:
    return ".".join(name for name in one.split(".") if name in other.split("."))


def _skeleton(pattern: Pattern) -> tuple:
    """Return a match key for an element whose names vary: its markers and leading tags."""
    tags = [marks(pattern.label), pattern.tag]
    while pattern.parts and pattern.tag not in PROSE_TAGS - {PROSE}:
        pattern = pattern.parts[0]
        tags += [pattern.tag] * (pattern.label not in (PROSE, GROUP))
    return tuple(tags)


def _signature(pattern: Pattern) -> tuple[str, ...]:
    """Return an element's match key: its classes, or its leading tokens if it has none."""
    labels = [pattern.label]
    if pattern.tag not in PROSE_TAGS:
        while pattern.parts and "." not in pattern.label:
            pattern = pattern.parts[0]
            labels += [pattern.label] * (pattern.label not in (PROSE, GROUP))
    return tuple(labels)


def _is_similar(one: Pattern, other: Pattern) -> bool:
    return one.label == other.label and _signature(one) == _signature(other)


def _align_parts(
    left: list[Pattern], right: list[Pattern], attempt: int = 0
) -> Iterator[Pattern]:
    """Align parts by signature, then by label, then by skeleton. Unmatched parts become optional."""
    key_funcs = _signature, attrgetter("label"), _skeleton
    keys = [list(map(key_funcs[attempt], side)) for side in (left, right)]
    for opcode, *bounds in SequenceMatcher(None, *keys).get_opcodes():
        left_span, right_span = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            yield from map(generalise, left_span, right_span)
        elif opcode == "replace" and attempt + 1 < len(key_funcs):
            yield from _align_parts(left_span, right_span, attempt + 1)
        else:
            yield from (replace(part, optional=True) for part in left_span + right_span)


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    collapsed = []
    for is_prose, run in groupby(parts, lambda part: part.tag in PROSE_TAGS):
        collapsed += (
            [_prose_group(list(run))]
            if is_prose
            else _collapse_tandem_repeats(list(run))
        )
    return collapsed


def _prose_group(run: list[Pattern]) -> Pattern:
    """Build a union-free ``(a? b?)+`` group matching paragraphs, headings and lists in any order."""
    members = [
        member
        for part in run
        for member in (part.parts if part.label == PROSE else [part])
    ]
    label_counts = Counter(
        tag for tag, _ in {(member.tag, member.label) for member in members}
    )
    by_label: dict[object, list[Pattern]] = {}
    for member in members:
        key = (
            marks(member.label)
            if label_counts[member.tag] > _STYLES_PER_TAG
            else member.label
        )
        by_label.setdefault((member.tag, key), []).append(member)
    is_mixed = len(by_label) > 1
    members = [
        replace(generalise_all(group), optional=is_mixed) for group in by_label.values()
    ]
    return Pattern(PROSE, members, all(part.optional for part in run), repeated=True)


def _collapse_tandem_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a sequence into a single repeated group."""
    symbols: dict[tuple, str] = {}
    encoded = "".join(
        symbols.setdefault(_signature(part), chr(len(symbols))) for part in parts
    )
    last_index, collapsed, start = (
        {symbol: i for i, symbol in enumerate(encoded)},
        [],
        0,
    )
    while start < len(parts):
        if last_index[encoded[start]] > start and (
            match := _TANDEM_REPEAT.match(encoded, start)
        ):
            period, end = len(match[1]), match.end()
            members = [
                generalise_all(parts[start + n : end : period]) for n in range(period)
            ]
            repeat_unit = members[0] if period == 1 else Pattern(GROUP, members)
            collapsed.append(replace(repeat_unit, repeated=True))
        else:
            collapsed.append(parts[start])
            end = start + 1
        start = end
    return collapsed


@lru_cache(maxsize=2**12)
def _element_label(name: str, rest: str) -> str:
    """Build a label from an element's tag, classes, role, id and semantic markers.

    Digits in attribute values and heading anchors are dropped because they vary between pages.
    """
    attrs = parse_attributes(rest)
    if re.fullmatch("h[1-6]", name):
        attrs.pop("id", None)
    names = f"{attrs.get('class', '')} {attrs.get('role', '')}"
    element_id = attrs.get("id", "")
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        names += " hidden"
    clean_names = re.sub(r"[\d.!]+", "", f"{names} {element_id}").split()
    return ".".join(
        [
            name.replace(".", "-"),
            *clean_names,
            *_semantic_markers(name, names, element_id),
        ]
    )


def _semantic_markers(tag: str, names: str, element_id: str) -> list[str]:
    """Derive boilerplate markers from an element's tag, class and role names, and id.

    Classes describe an element's purpose. An id is a weaker signal, as it is often a section title.
    """
    role_words, id_words = (
        set(map(str.lower, _NAME_PARTS.findall(text)))
        for text in (f"{tag} {_MODIFIER_CLASS.sub('', names)}", element_id)
    )
    if _BOILERPLATE_NAMES.isdisjoint(words := role_words | id_words):
        return []
    if id_words <= _BOILERPLATE_NAMES | _LAYOUT_NAMES and (
        tag != "section" or id_words & _COMMENT_NAMES
    ):
        role_words = words
    markers = [
        (
            SURROUNDS
            if role_words & _BOILERPLATE_NAMES - _AMBIGUOUS_NAMES
            else MAY_SURROUND
        )
    ]
    if words & _COMMENT_NAMES:
        return [*markers, BY_READERS]
    return [*markers, MAY_WRAP] if words & _CONTAINER_NAMES else markers


class _PageParser:
    """Builds a tree of a page's block elements and collects the text between their tags."""

    def __init__(self, page: int):
        self._page, self._count = page, 0
        self._open, self._names = [Pattern(GROUP)], [""]
        self._open_counts: Counter[str] = Counter()
        self._heights = [0]
        self._tall: set[int] = set()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muting: list[str] = []
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if not self._muting:
            self._pieces.append(text)
            self._linked += self._in_link and len(normalize_whitespace(text))

    def start(self, name: str, rest: str) -> None:
        is_void = name in VOID_TAGS or name == "svg" and rest.endswith("/")
        if name in BLOCK_TAGS or "-" in name:
            self._end_block()
            if not is_void:
                while self._names[-1] == "p" or self._names[
                    -1
                ] in _IMPLIED_END_TAGS.get(name, ()):
                    self._close()
                self._open.append(Pattern(_element_label(name, rest)))
                self._names.append(name)
                self._heights.append(1)
                self._open_counts[name] += 1
        elif self._muting:
            self._muting += [name] * (name == self._muting[0] and not is_void)
        elif name == "a":
            self._in_link = "href" in rest.lower()
        elif (
            not is_void
            and name not in ("html", "body")
            and _IGNORED_LABEL.search(_element_label(name, rest))
        ):
            self._muting, self._muted_depth = [name], len(self._open)

    def end(self, name: str) -> None:
        if name in BLOCK_TAGS or "-" in name:
            self._end_block()
            if self._open_counts[name]:
                while self._close() != name:
                    pass
        elif self._muting[-1:] == [name]:
            self._muting.pop()
        elif name == "a":
            self._in_link = False

    def finish(self) -> Pattern:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        if text := normalize_whitespace("".join(self._pieces)):
            block = Block(self._page, self._count, text, min(self._linked, len(text)))
            slot = Pattern(
                LINKS if 2 * block.linked > len(text) else TEXT, blocks=[block]
            )
            self._open[-1].parts.append(slot)
            self._count += 1
        self._pieces, self._linked = [], 0

    def _close(self) -> str:
        element = self._open.pop()
        name = self._names.pop()
        height = self._heights.pop()
        self._open_counts[name] -= 1
        if height > _INNER_LEVELS and len(self._open) > _OUTER_LEVELS:
            self._tall.add(id(element))
        elif self._tall and len(self._open) == _OUTER_LEVELS:
            self._flatten(element)
        if element.parts:
            self._open[-1].parts.append(element)
            self._heights[-1] = max(self._heights[-1], height + 1)
        if len(self._open) < self._muted_depth:
            self._muting = []
        self._in_link &= name not in ("li", "td", "nav")
        return name

    def _flatten(self, element: Pattern) -> None:
        """Unwrap descendants that exceed the height limit.

        Landmarks and elements with semantic markers are preserved as siblings.
        """
        stack = [(part, element) for part in reversed(element.parts)]
        element.parts = []
        while stack:
            part, parent = stack.pop()
            if id(part) not in self._tall:
                parent.parts.append(part)
                continue
            if marks(part.label) or part.tag in LANDMARKS and parent is element:
                parent = Pattern(part.label)
                element.parts.append(parent)
            stack += [(child, parent) for child in reversed(part.parts)]
        element.parts = [part for part in element.parts if part.parts or part.blocks]
        self._tall.clear()
