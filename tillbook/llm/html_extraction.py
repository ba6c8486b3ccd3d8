"""Main content extraction from web pages using per-host wrapper induction.

All pages of a host are generalised into a wrapper. Each slot records how much of its text recurs
across pages (template text) and how much page-specific text it holds on average. Every page is
then aligned with its host's wrapper, and the region holding the page-specific text is extracted as
the article. If a page doesn't fit, the wrapper is extended for that page, so no content is lost.

Markup also identifies boilerplate elements, which are removed unless they contain the article.
If an element's name could also be a section topic, slot statistics decide, and page-specific
prose is kept.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillbook.llm.tasks import CHUNK_BYTES, chunks, map_batches, map_groups
from tillbook.llm.text import utf8
from tillbook.llm.wrappers import (
    BY_READERS,
    GROUP,
    LANDMARKS,
    LINKS,
    MAY_SURROUND,
    MAY_WRAP,
    PROSE,
    PROSE_TAGS,
    TEXT,
    Block,
    Pattern,
    generalise,
    generalise_all,
    marks,
    page_pattern,
)
from tillbook.operators.groups import union_all
from tillbook.operators.lookup import join_lookup
from tillbook.sources.scratch import materialize

_ARTICLE_PATTERN = re.compile("article|entry|post|story")
_TABLE_TAGS = frozenset("caption thead tbody tfoot tr th td".split())
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

_MIN_PAGES_FOR_TEMPLATE = 2
_TEMPLATE_SHARE = 0.6

# Article scoring multipliers for template text, text in a list of records (such as comments or
# teasers), and text under a headline.
_TEMPLATE_WEIGHT = 0.1
_RECORD_WEIGHT = 0.25
_HEADLINE_WEIGHT = 3

# Larger sites are more likely to repeat an article on several pages. Text still counts as
# page-specific with one copy per _PAGES_PER_COPY pages that fill its slot, up to MAX_COPIES.
_PAGES_PER_COPY, MAX_COPIES = 24, 8

# Approximate number of shapes or partial wrappers merged per call.
_MERGE_FAN_IN = 64

_OUTLINES_SCHEMA = "host string, digest binary, shape string, texts array<array<long>>"

# Counts per slot and text: pages containing the text, pages where it comes first in the slot, and
# its total and linked characters across all pages.
_COUNT_COLUMNS = ("pages", "opens", "length", "linked")


def infer_wrappers(pages: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Infer a wrapper from each host's pages, returning ``host, wrapper`` (JSON), ``expression``.

    Pages are deduplicated by text within each host. Only shapes and hashes are shuffled, and no
    step gathers all of a host's pages. Text on more than ``max_copies`` pages is template text.
    """

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        for batch in batches:
            for chunk in chunks(batch["html"]):
                htmls = (
                    raw.decode(errors="replace")
                    for raw in batch["html"][chunk].to_pylist()
                )
                columns = [
                    batch["host"][chunk],
                    *map(pa.array, zip(*map(_build_outline, htmls)), types),
                ]
                yield pa.record_batch(columns, ["host", "digest", "shape", "texts"])

    def annotate_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["merged"]):
                results = []
                for row in batch[chunk].to_pylist():
                    counts = row["counts"] or []
                    wrapper = _annotate_wrapper(
                        row["merged"], counts, row["page_count"], max_copies
                    )
                    serialized = {
                        "wrapper": _serialize_pattern(wrapper),
                        "expression": str(wrapper),
                    }
                    results.append({"host": row["host"], **serialized})
                yield pa.RecordBatch.from_pylist(results)

    host_pages = _with_host(pages).filter("host != ''").select("host", "html")
    outlines = materialize(
        map_batches(host_pages, build_outlines, _OUTLINES_SCHEMA)
        .groupBy("host", "digest")
        .agg(F.min(F.struct("shape", "texts")).alias("page"))
        .select("host", "digest", "page.*")
    )
    merged = _merge_shapes_by_host(outlines)
    page_counts = outlines.groupBy("host").agg(
        F.count_if(F.size("texts") > 0).alias("page_count")
    )
    slot_counts = _slot_counts(outlines, merged, max_copies)
    host_stats = merged.join(page_counts, "host").join(slot_counts, "host", "left")
    schema = "host string, wrapper string, expression string"
    return materialize(map_batches(host_stats, annotate_wrappers, schema))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` holds the article's blocks in page order, one per line, decoded and with whitespace
    collapsed. It is empty for null or empty HTML and for pages without an article. Long pages are
    not truncated. Pages without a host or wrapper are extracted from their markup alone. Ties go to
    the first candidate. Duplicate rows and null ids are preserved, empty input gives empty output,
    and other columns are ignored. By default the wrappers are inferred from ``pages``.
    """

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["html"]):
                pairs = zip(
                    batch["html"][chunk].to_pylist(),
                    batch["wrapper"][chunk].to_pylist(),
                )
                texts = [
                    main_text(raw.decode(errors="replace"), _load_wrapper(wrapper))
                    for raw, wrapper in pairs
                ]
                yield batch[chunk].select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )

    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    pages_with_wrappers = join_lookup(
        _with_host(pages), wrappers, "host", "page_id", "left"
    )
    schema = pages.select("page_id", "url").schema.toNullable().add("text", "string")
    return map_batches(pages_with_wrappers, extract_texts, schema.toDDL())


def infer_wrapper(htmls: Sequence[str], max_copies: int = MAX_COPIES) -> Pattern:
    """Infer a wrapper from in-memory pages, keeping the first page for each distinct text."""
    unique_pages = {}
    for digest, shape, texts in map(_build_outline, htmls):
        if texts:
            unique_pages.setdefault(digest, (shape, texts))
    if not unique_pages:
        return Pattern(GROUP)
    merged = _merge_shapes([shape for shape, _ in unique_pages.values()])
    counts = defaultdict(Counter)
    for shape, texts in unique_pages.values():
        for slot, text_hash, *stats in _page_counts(merged, shape, texts):
            counts[slot, text_hash].update(dict(zip(_COUNT_COLUMNS, stats)))
    rows = ({"slot": slot, **stats} for (slot, _), stats in counts.items())
    return _annotate_wrapper(merged, rows, len(unique_pages), max_copies)


def main_text(html: str, wrapper: Pattern) -> str:
    """Extract the article text of a single page using its host's wrapper."""
    article = _find_article(_strip_boilerplate(generalise(wrapper, page_pattern(html))))
    drop_template = (
        sum(part.own for part in article) > sum(part.length for part in article) / 2
    )
    blocks = [
        block for part in article for block in _iter_content_blocks(part, drop_template)
    ]
    if list_blocks := [block for part in article for block in _iter_list_blocks(part)]:
        titles = {
            block
            for part in article
            for h1 in _find_by_tag(part, "h1")
            for block in _iter_content_blocks(h1)
        }
        positions = [block.number for block in blocks if block not in titles] or [0]
        first, last = min(positions), max(positions)
        blocks = {
            *blocks,
            *(block for block in list_blocks if first < block.number < last),
        }
    return "\n".join(block.text for block in sorted(blocks))


def _merge_shapes_by_host(outlines: DataFrame) -> DataFrame:
    """Tree-reduce each host's shapes in salted groups, returning ``host, merged``."""

    def merge_group(group: pa.Table) -> pa.Table:
        shape = pa.array([_merge_shapes(sorted(group["shape"].to_pylist()))])
        return group.select(keys).slice(0, 1).append_column("shape", shape)

    keys = ["host", "groups", "salt"]
    schema = "host string, groups long, salt long, shape string"
    shapes = materialize(outlines.select("host", "shape").distinct())
    shape_counts = materialize(shapes.groupBy("host").agg(F.count("*").alias("groups")))
    pending = join_lookup(
        shapes.withColumn("salt", F.xxhash64("shape")), shape_counts, "host", "salt"
    )
    finished = []
    while not finished or not pending.isEmpty():
        regrouped = pending.withColumn(
            "groups", F.ceil(F.col("groups") / _MERGE_FAN_IN)
        )
        salted = regrouped.withColumn("salt", F.pmod("salt", "groups"))
        partial = materialize(map_groups(salted, keys, merge_group, schema))
        finished.append(
            partial.filter("groups = 1").selectExpr("host", "shape AS merged")
        )
        pending = partial.filter("groups > 1")
    return union_all(finished)


def _slot_counts(outlines: DataFrame, merged: DataFrame, max_copies: int) -> DataFrame:
    """Return ``host, counts``, with ``_COUNT_COLUMNS`` aggregated by slot and page frequency."""

    def count_slot_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["shape"], CHUNK_BYTES // 8):
                rows = [
                    (page["host"], *row)
                    for page in batch[chunk].to_pylist()
                    for row in _page_counts(
                        page["merged"], page["shape"], page["texts"]
                    )
                ]
                if rows:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows))), ["host", *numeric_columns]
                    )

    numeric_columns = ["slot", "text", *_COUNT_COLUMNS]
    schema = ", ".join(["host string", *(f"{name} long" for name in numeric_columns)])
    pages_sum, *other_sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return (
        map_batches(
            join_lookup(outlines, merged, "host", "digest"), count_slot_texts, schema
        )
        .groupBy("host", "slot", "text")
        .agg(pages_sum, *other_sums)
        .groupBy("host", "slot", F.least("pages", F.lit(max_copies + 1)).alias("pages"))
        .agg(*other_sums)
        .groupBy("host")
        .agg(F.collect_list(F.struct("slot", *_COUNT_COLUMNS)).alias("counts"))
    )


def _build_outline(html: str) -> tuple[bytes, str, list[list[int]]]:
    """Return the page's text digest, its shape, and each block's hash, length and link length."""

    def to_shape(pattern: Pattern) -> list:
        return [pattern.label, [to_shape(part) for part in pattern.parts]]

    page = page_pattern(html)
    blocks = [block for slot in _iter_slots(page) for block in slot.blocks]
    digest = xxh3_128_digest("\n".join(block.text for block in blocks).encode())
    texts = [
        [xxh3_64_intdigest(b.text.encode()) - 2**63, len(b.text), b.linked]
        for b in blocks
    ]
    return digest, json.dumps(to_shape(page), separators=",:"), texts


def _merge_shapes(shapes: Sequence[str]) -> str:
    return _serialize_pattern(
        generalise_all([_deserialize_pattern(shape) for shape in shapes])
    )


def _page_counts(
    merged: str, shape: str, texts: list[list[int]]
) -> Iterator[tuple[int, ...]]:
    """Yield each text's slot, hash and ``_COUNT_COLUMNS``, aligning the page as extraction does."""
    page = _deserialize_pattern(shape)
    for index, slot in enumerate(_iter_slots(page)):
        slot.blocks = [Block(0, index, "", 0)]
    for slot in _iter_slots(generalise(_number_slots(merged), page)):
        if slot.number is not None:
            sizes: dict[int, tuple[int, int]] = {}
            for text_hash, length, link_length in (
                texts[block.number] for block in slot.blocks
            ):
                totals = sizes.get(text_hash, (0, 0))
                sizes[text_hash] = (totals[0] + length, totals[1] + link_length)
            for position, (text_hash, size) in enumerate(sizes.items()):
                yield slot.number, text_hash, 1, int(position == 0), *size


def _annotate_wrapper(
    merged: str, counts: Iterable[Mapping[str, int]], page_count: int, max_copies: int
) -> Pattern:
    """Return the wrapper with each slot's ``recurs`` and ``usual`` set from ``_COUNT_COLUMNS``."""
    wrapper = _deserialize_pattern(merged)
    rows_by_slot = defaultdict(list)
    for row in counts:
        rows_by_slot[row["slot"]].append(row)
    for index, slot in enumerate(_iter_slots(wrapper)):
        if rows := rows_by_slot[index]:
            copy_limit = min(
                ceil(sum(row["opens"] for row in rows) / _PAGES_PER_COPY), max_copies
            )
            content_rows = [row for row in rows if row["pages"] <= copy_limit]
            length = sum(row["length"] for row in content_rows)
            if page_count >= _MIN_PAGES_FOR_TEMPLATE:
                slot.recurs = round(1 - length / sum(row["length"] for row in rows), 2)
            slot.usual = round(
                (length - sum(row["linked"] for row in content_rows)) / page_count
            )
    return wrapper


@dataclass(slots=True, eq=False)
class _Region:
    """A page's content and text statistics within one wrapper element.

    ``own`` is the length of the page-specific text, excluding template and link text. ``body``
    also excludes headlines.
    """

    tag: str
    parts: list["_Region"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    length: int = 0
    linked: int = 0
    own: int = 0
    body: int = 0
    weight: float = 0.0
    is_template: bool = False
    label: str = ""
    has_headline: bool = False
    has_landmark: bool = False
    has_records: bool = False

    @property
    def is_titled(self) -> bool:
        return self.has_headline or self.has_landmark

    @property
    def claim(self) -> float:
        return self.weight * (_HEADLINE_WEIGHT if self.is_titled else 1)

    @property
    def is_own_text(self) -> bool:
        return 2 * self.own > self.length and not self.has_records


# A boilerplate element's region, and the boilerplate elements on the path from the root to it.
_ExcludedRegion = tuple[_Region, tuple[Pattern, ...]]


def _strip_boilerplate(aligned: Pattern) -> _Region:
    """Remove elements marked as boilerplate, except those that contain the article."""
    reader = _RegionReader()
    page = reader.page(aligned)
    if candidates := [
        excluded for excluded in reader.set_aside if _contains_article(*excluded, page)
    ]:
        _, marked_path = max(candidates, key=lambda candidate: candidate[0].claim)
        return _RegionReader(set(map(id, marked_path))).page(aligned)
    return page


def _contains_article(
    region: _Region, marked_path: tuple[Pattern, ...], rest: _Region
) -> bool:
    """Return whether a boilerplate element is a likelier article than the ``rest`` of the page."""
    is_user_generated = any(
        BY_READERS in marks(pattern.label) for pattern in marked_path
    )
    if not region.body or is_user_generated and not region.has_headline:
        return False
    if not all(MAY_WRAP in marks(pattern.label) for pattern in marked_path):
        return region.is_titled and not rest.is_titled and region.weight > rest.weight
    signals, rest_signals = ((r.has_landmark, r.has_headline) for r in (region, rest))
    is_candidate = (
        region.is_titled or region.tag == "form"
    ) and signals >= rest_signals
    return not rest.body or is_candidate and region.claim > rest.claim


@dataclass
class _RegionReader:
    """Builds an aligned page's region tree, excluding boilerplate elements not in ``spared``."""

    spared: set[int] = field(default_factory=set)
    set_aside: list[_ExcludedRegion] = field(default_factory=list)

    def page(self, aligned: Pattern) -> _Region:
        return _build_element_region(aligned, self._regions(aligned, None, ()), None)

    def _regions(
        self, pattern: Pattern, landmark: str | None, marked_path: tuple
    ) -> list[_Region]:
        if pattern.blocks:
            return [_slot_region(pattern)]
        tag = pattern.tag
        is_marked = marks(pattern.label) and id(pattern) not in self.spared
        inner_landmark = tag if tag in LANDMARKS else landmark
        marked_path = (*marked_path, pattern) if is_marked else marked_path
        parts = [
            child
            for part in pattern.parts
            for child in self._regions(part, inner_landmark, marked_path)
        ]
        if not parts or tag in (PROSE, GROUP):
            return parts
        region = _build_element_region(pattern, parts, inner_landmark)
        if not is_marked:
            region.label = region.label.partition(".!")[0]
            return [region] if region.parts else []

        self.set_aside.append((region, marked_path))
        if MAY_SURROUND in marks(pattern.label):
            return [region] if region.is_own_text and not region.has_landmark else []
        is_article_header = "header" in pattern.label and (
            landmark or _ARTICLE_PATTERN.search(pattern.label)
        )
        return (
            [*_find_by_tag(region, "h1" if region.has_headline else "h2")]
            if is_article_header
            else []
        )


def _slot_region(slot: Pattern) -> _Region:
    length = _length(slot.blocks)
    link_length = sum(block.linked for block in slot.blocks)
    is_template = (slot.recurs or 0) >= _TEMPLATE_SHARE
    content_length = 0 if is_template else length - link_length
    weight = slot.usual + max(content_length, _TEMPLATE_WEIGHT * (length - link_length))
    return _Region(
        slot.label,
        [],
        slot.blocks,
        length,
        link_length,
        content_length,
        content_length,
        weight,
        is_template,
    )


def _build_element_region(
    pattern: Pattern, parts: list[_Region], landmark: str | None
) -> _Region:
    """Build an element's region, keeping ambiguously named children only within an article."""
    tag = pattern.tag
    unambiguous = [part for part in parts if MAY_SURROUND not in part.label]
    if (
        len(unambiguous) < len(parts)
        and landmark != "article"
        and not _is_body_text(unambiguous)
    ):
        parts = unambiguous
    region = _Region(tag, parts, label=pattern.label, has_landmark=tag in LANDMARKS)
    for part in parts:
        region.length += part.length
        region.linked += part.linked
        region.own += part.own
        region.body += part.body * (tag != "h1")
        region.weight += part.weight
        region.has_headline |= (
            part.has_headline or tag == "h1" and bool(landmark or part.own)
        )
        region.has_landmark |= part.has_landmark
        region.has_records |= part.has_records
    if pattern.repeated and tag == "div" and len(parts) > 1 and not region.has_headline:
        region.weight *= _RECORD_WEIGHT
        region.has_records = True
    return region


def _is_body_text(parts: list[_Region]) -> bool:
    return any(part.tag in ("h1", "p", "section") and part.own for part in parts)


def _find_article(region: _Region) -> list[_Region]:
    """Descend while one child dominates, then keep the parts from the headline to the last text."""
    while region.tag != "article" and region.parts:
        best = max(
            region.parts, key=lambda p: (p.has_landmark and p.has_headline, p.claim)
        )
        sibling_score = sum(part.claim for part in region.parts) - best.claim
        has_continuation = any(
            p.tag == "p" and p.own or _is_continuation(p, best) for p in region.parts
        )
        in_article = region.has_headline or has_continuation and not best.has_landmark
        is_only_landmark = (
            best.has_landmark and sum(p.has_landmark for p in region.parts) == 1
        )
        is_dominant = is_only_landmark or best.claim >= 2 * sibling_score
        if (
            best.tag in PROSE_TAGS
            or in_article
            and not best.has_headline
            or not is_dominant
        ):
            return _trim_to_article(region.parts, best)
        region = best
    return region.parts


def _is_continuation(part: _Region, best: _Region) -> bool:
    """Return whether ``part`` continues ``best`` with page-specific text under the same label."""
    return (
        part is not best
        and part.label == best.label
        and part.is_own_text
        and not best.is_titled
    )


def _trim_to_article(parts: list[_Region], best: _Region) -> list[_Region]:
    def is_article_part(part: _Region) -> bool:
        is_content_prose = part.tag in PROSE_TAGS and (part.own > 0 or best.own == 0)
        continues_article = (
            is_body_text and part.is_own_text or _is_continuation(part, best)
        )
        return (
            is_content_prose
            or continues_article
            or part.has_headline
            or part.weight >= best.weight / 3
        )

    is_body_text = _is_body_text(parts) and not best.is_titled
    article_indices = [
        index for index, part in enumerate(parts) if is_article_part(part)
    ]
    headline_indices = [index for index in article_indices if parts[index].has_headline]
    first = (
        min(headline_indices[0], parts.index(best))
        if headline_indices
        else article_indices[0]
    )
    return parts[first : article_indices[-1] + 1] if best.weight else []


def _iter_content_blocks(
    region: _Region, drop_template: bool = False
) -> Iterator[Block]:
    """Yield the region's blocks, skipping link lists and, optionally, template containers."""
    is_container = region.tag not in PROSE_TAGS and region.tag not in _TABLE_TAGS
    is_menu = (
        is_container or region.tag in ("ul", "ol")
    ) and 2 * region.linked > region.length
    if region.has_headline or not (
        is_menu or is_container and drop_template and not region.own
    ):
        yield from region.blocks
        for part in region.parts:
            yield from _iter_content_blocks(part, drop_template)


def _iter_list_blocks(region: _Region, in_list: bool = False) -> Iterator[Block]:
    """Yield non-template blocks in lists. Link lists between paragraphs are content, not menus."""
    if in_list and not region.is_template:
        yield from region.blocks
    for part in region.parts if in_list or region.linked else ():
        yield from _iter_list_blocks(part, in_list or region.tag in ("ul", "ol"))


def _find_by_tag(region: _Region, tag: str) -> Iterator[_Region]:
    if region.tag == tag:
        yield region
    else:
        for part in region.parts:
            yield from _find_by_tag(part, tag)


@lru_cache(maxsize=2**10)
def _load_wrapper(wrapper: str | None) -> Pattern:
    return _deserialize_pattern(wrapper) if wrapper else Pattern(GROUP)


@lru_cache(maxsize=2**10)
def _number_slots(merged: str) -> Pattern:
    wrapper = _deserialize_pattern(merged)
    for index, slot in enumerate(_iter_slots(wrapper)):
        slot.number = index
    return wrapper


def _deserialize_pattern(serialized: str) -> Pattern:
    return Pattern.from_lists(json.loads(serialized))


def _serialize_pattern(pattern: Pattern) -> str:
    return json.dumps(pattern.to_lists())


def _iter_slots(pattern: Pattern) -> Iterator[Pattern]:
    if pattern.label in (TEXT, LINKS):
        yield pattern
    for part in pattern.parts:
        yield from _iter_slots(part)


def _length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    return pages.select("page_id", "url", host, utf8("html").alias("html"))
