"""Extract the main text of web pages using per-host wrapper induction.

A wrapper records which text is constant across a site's pages, which slots contain links, which
parts are repeated records such as comments, and the average amount of prose in every other slot.
The region with the most expected prose is selected as the article, so it is found even on a page
where it happens to be shorter than an advert.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import wrappers
from tripflow.llm.batches import Batches, Columns, map_chunks
from tripflow.llm.documents import text_bytes, text_or_empty
from tripflow.llm.html_tokens import HEADING_TAGS, TEXT_TAG, Node, parse_page
from tripflow.llm.wrappers import Term
from tripflow.operators.lookup import join_lookup

# Buckets per host in each round of the tree aggregation that merges page wrappers.
_MERGE_BUCKET_COUNTS = (4096, 64, 1)
_MAX_BROADCAST_HOSTS = 500
_WRAPPERS_PER_BATCH = 64

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_RECORD_TAGS = frozenset({"article", "blockquote", "div", "li"})
_ARTICLE_BONUS = 4
_RECORD_WEIGHT = 0.1
_MIN_TEMPLATE_PAGES = 3
_TEMPLATE_WEIGHT = 1e-6
_MENU_LINK_SHARE = 0.6
_DOMINANT_SHARE = 0.6
_LOOSE_PROSE_SHARE = 0.1


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    Text blocks are joined with newlines, with character references decoded and whitespace
    collapsed. `host_wrappers` defaults to `infer_wrappers(pages)`. Content not covered by a wrapper
    is scored from the page alone, so single pages and unknown hosts still yield their article. Null
    or empty HTML produces empty text, pages without a parseable URL are grouped as one host, and
    duplicate rows are preserved. Pages are parsed in full regardless of length or nesting depth.
    """
    wrappers_df = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _host_column(),
        _html_column(),
    )
    joined = join_lookup(
        rows, wrappers_df, "host", "pages", "left", _MAX_BROADCAST_HOSTS
    )
    return map_chunks(joined, _extract_chunk, "page_id long, url string, text string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON `wrapper` per `host` by merging all its `pages` in a deterministic order."""

    def build_page_wrappers(chunk: pa.RecordBatch) -> Columns:
        serialized = (
            wrappers.to_json(_build_content_wrapper(page, page))
            for page in _parse_pages(chunk)
        )
        return [chunk["host"], chunk["lane"], [1] * len(chunk), list(serialized)]

    schema = "host string, lane long, pages long, wrapper string"
    rows = pages.select(
        _host_column(), F.xxhash64("url", "html").alias("lane"), _html_column()
    )
    # Deduplicate identical pages: they are not evidence of a template and would skew one bucket.
    rows = map_chunks(rows, build_page_wrappers, schema).distinct()
    for num_buckets in _MERGE_BUCKET_COUNTS:
        rows = (
            rows.withColumns(
                {"order": F.col("lane"), "lane": F.pmod("lane", F.lit(num_buckets))}
            )
            .repartition("host", "lane")
            .sortWithinPartitions("host", "lane", "order")
            .mapInArrow(
                partial(_merge_bucket_wrappers, is_last=num_buckets == 1), schema
            )
        )
    return rows.drop("lane")


def extract_page_text(page: Node, wrapper: Term) -> str:
    """Match a page against its site's wrapper and return the article text."""
    min_template_pages = max(_MIN_TEMPLATE_PAGES, wrapper.pages / 2)
    region = _find_main_region(_match_node(page, wrapper, page, min_template_pages))
    blocks = _drop_trailing_records(list(_iter_blocks(region)))
    # If every page of a site shows the same article, all blocks are template text, so keep them.
    content_blocks = [block for block in blocks if not block.is_template]
    return "\n".join(block.node.text for block in content_blocks or blocks)


def _host_column() -> Column:
    host_pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]{0,255})"
    return F.regexp_extract(F.lower(text_or_empty("url")), host_pattern, 1).alias(
        "host"
    )


def _html_column() -> Column:
    return text_bytes("html").alias("text")


def _parse_pages(chunk: pa.RecordBatch) -> Iterator[Node]:
    return (
        parse_page(html.decode("utf-8-sig", "replace"))
        for html in chunk["text"].to_pylist()
    )


def _build_content_wrapper(node: Node, page: Node) -> Term:
    """Build a wrapper that omits the contents of boilerplate, which are never extracted."""
    return wrappers.build_page_wrapper(
        node, lambda element: _is_boilerplate(element, page)
    )


def _merge_bucket_wrappers(batches: Batches, is_last: bool) -> Batches:
    """Merge each sorted bucket into one wrapper, streaming the rows to bound memory use."""

    def merge_rows(first_row: dict, remaining_rows: Iterator[dict]) -> dict:
        terms = (wrappers.from_json(row["wrapper"]) for row in remaining_rows)
        if (second_term := next(terms, None)) is None:
            return first_row
        wrapper = wrappers.generalise(
            wrappers.from_json(first_row["wrapper"]), second_term
        )
        wrapper = reduce(wrappers.generalise, terms, wrapper)
        wrapper_json = wrappers.to_json(
            wrappers.compacted(wrapper) if is_last else wrapper
        )
        return first_row | {"pages": wrapper.pages, "wrapper": wrapper_json}

    rows = (row for batch in batches for row in batch.drop_columns("order").to_pylist())
    merged_rows = (
        merge_rows(next(group), group)
        for _, group in groupby(rows, itemgetter("host", "lane"))
    )
    for batch_rows in batched(merged_rows, _WRAPPERS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows))


_load_wrapper_cached = lru_cache(maxsize=128)(wrappers.from_json)


def _extract_chunk(chunk: pa.RecordBatch) -> Columns:
    texts = [
        extract_page_text(
            page,
            (
                _load_wrapper_cached(wrapper)
                if wrapper
                else _build_content_wrapper(page, page)
            ),
        )
        for page, wrapper in zip(_parse_pages(chunk), chunk["wrapper"].to_pylist())
    ]
    return [chunk["page_id"], chunk["url"], texts]


class _Match(NamedTuple):
    """A node matched to a wrapper term, weighted by the expected prose length of its slots."""

    node: Node
    term: Term
    weight: float
    children: Sequence["_Match"] = ()
    is_template: bool = False
    is_record: bool = False


def _match_node(
    node: Node, term: Term, page: Node, min_template_pages: float
) -> _Match:
    terms_by_node_id = {}
    for aligned_terms, aligned_nodes, _ in wrappers.align_siblings(
        term.children, node.children
    ):
        if aligned_terms and aligned_nodes:
            terms_by_node_id |= dict.fromkeys(
                map(id, aligned_nodes), wrappers.merge_repeated_terms(aligned_terms)
            )
    children = []
    for child in _iter_content_children(node, page):
        child_term = terms_by_node_id.get(id(child)) or _build_content_wrapper(
            child, page
        )
        if child.tag == TEXT_TAG:
            children.append(
                _match_text(
                    child, child_term, node.tag in _PROSE_TAGS, min_template_pages
                )
            )
        else:
            children.append(_match_node(child, child_term, page, min_template_pages))

    weight = sum(child.weight for child in children)
    headings = {child.node.tag for child in children if child.weight >= 1} & {
        "h1",
        "h2",
        "h3",
    }
    # A record such as a comment or teaser has several fields but, unlike a section, no heading.
    field_kinds = {child.kind for child in node.children}
    if (
        term.repeated
        and node.tag in _RECORD_TAGS
        and len(field_kinds) > 1
        and not headings
    ):
        return _Match(node, term, _RECORD_WEIGHT * weight, children, is_record=True)
    looks_like_article = node.tag in ("article", "main") or "h1" in headings
    return _Match(
        node, term, weight * (_ARTICLE_BONUS if looks_like_article else 1), children
    )


def _match_text(
    node: Node, slot: Term, is_prose: bool, min_template_pages: float
) -> _Match:
    # A single linked heading or paragraph counts as content; repeated ones count as a menu.
    is_repeated = slot.matches > max(slot.pages, 2)
    if slot.link_chars > _MENU_LINK_SHARE * slot.chars and (
        is_repeated or not is_prose
    ):
        return _Match(node, slot, 0)
    weight = 1 + (slot.chars - slot.link_chars) / slot.matches
    if slot.constant is not None and slot.pages >= min_template_pages:
        return _Match(
            node, slot, weight * _TEMPLATE_WEIGHT * is_prose, is_template=True
        )
    return _Match(node, slot, weight)


def _iter_content_children(node: Node, page: Node) -> Iterator[Node]:
    for child in node.children:
        if not _is_boilerplate(child, page):
            yield child
        elif (node.tag, child.tag) == ("article", "header"):
            yield from (
                heading for heading in child.children if heading.tag in HEADING_TAGS
            )


def _is_boilerplate(node: Node, page: Node) -> bool:
    """Check for boilerplate markup, except on containers around the article (e.g. "with-sidebar")."""

    def has_landmark(element: Node) -> bool:
        return element.tag in ("h1", "main") or any(map(has_landmark, element.children))

    return node.marked_as_furniture and not (
        node.tag in _CONTAINER_TAGS
        and 2 * node.chars > page.chars
        and has_landmark(node)
    )


def _find_main_region(region: _Match) -> _Match:
    """Descend into the dominant container by weight until doing so would drop article text."""
    while region.children and region.node.tag != "article":
        best = max(region.children, key=lambda child: child.weight)
        total_weight = sum(child.weight for child in region.children)
        siblings = [
            child
            for child in region.children
            if child is not best and child.weight >= 1
        ]
        sibling_prose_weight = sum(
            child.weight
            for child in siblings
            if child.node.tag in {TEXT_TAG, *_PROSE_TAGS}
        )
        may_repeat = best.term.repeated or best.term.pages < _MIN_TEMPLATE_PAGES
        spans_siblings = best.node.tag not in ("article", "main") and (
            sibling_prose_weight > _LOOSE_PROSE_SHARE * total_weight
            or any(child.node.tag == "h1" for child in siblings)
            or (
                may_repeat
                and any(child.node.kind == best.node.kind for child in siblings)
            )
        )
        if (
            spans_siblings
            or best.node.tag not in _CONTAINER_TAGS
            or best.weight < _DOMINANT_SHARE * total_weight
        ):
            break
        region = best
    return region


def _iter_blocks(match: _Match, in_record: bool = False) -> Iterator[_Match]:
    if match.node.tag == TEXT_TAG and match.weight:
        yield match._replace(is_record=in_record)
    for child in match.children:
        yield from _iter_blocks(child, in_record or child.is_record)


def _drop_trailing_records(blocks: list[_Match]) -> list[_Match]:
    """Truncate at the first record that follows the last block with significant weight."""
    weight_threshold = _LOOSE_PROSE_SHARE * max(
        (block.weight for block in blocks), default=0
    )
    end = len(blocks)
    for index, block in reversed(list(enumerate(blocks))):
        if block.is_record:
            end = index
        elif index and block.weight > weight_threshold:
            return blocks[:end]
    return blocks
