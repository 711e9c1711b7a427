"""Extract the main text of web pages using a style tree for each site.

Follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003):
elements with the same presentation and content across a site's pages are boilerplate. Each tree
node is identified by a hash of the host and the element's path, so merging a site's pages is an
aggregation and no task has to hold an entire site in memory.
"""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import slice_batches
from keelwatch.llm.corpus import sanitize_text
from keelwatch.llm.dom import Node, parse_page
from keelwatch.llm.importance import (
    LayoutNode,
    flag_main_content,
    find_distinctive_nodes,
)
from keelwatch.operators.joins import broadcast_if_within_bytes, join_on
from keelwatch.sources.scratch import Keep, materialize, workspace

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PHRASE_END = re.compile(r"[.!?|·•] ")
_DIGITS = b"0123456789"

_PROFILE_SCHEMA = """
    site long, layout long, content long,
    nodes array<struct<node: long, parent: int, tag: string, names: string, style: long>>,
    phrases array<struct<node: long, phrase: long, chars: int, unlinked: float>>
"""
_PARSED_SCHEMA = "page_id long, url string, layout long, blocks array<struct<node: int, text: string>>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``(page_id, url, html)`` row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null HTML is treated as empty, and a page with no main text
    yields an empty string. A page whose URL is null or has no host is treated as its own site.
    Duplicate rows get the same result, and pages with the same article count only once in the
    tree, regardless of any other differences.
    """
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    html = sanitize_text("html")
    host = nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))
    site = xxhash64(coalesce(host, html))
    site_pages = pages.select(
        col("page_id").cast("long"), url, site.alias("site"), html.alias("html")
    )

    with workspace(pages.sparkSession, "styles") as checkpoint:
        profiled = _map_pages(
            site_pages.select("site", "html"), _profile_page, _PROFILE_SCHEMA
        )
        profiled = checkpoint(profiled.dropDuplicates(["layout", "content"]))
        tree = checkpoint(_style_tree(_with_page_weights(profiled, checkpoint)))
        content_flags = materialize(_classify_nodes(profiled, tree), "layouts")

    parsed = _map_pages(site_pages, _extract_blocks, _PARSED_SCHEMA)
    flagged = parsed.join(
        broadcast_if_within_bytes(content_flags, "48 + size(kept)"), "layout", "left"
    )
    text = "array_join(filter(blocks, block -> kept[block.node]).text, '\\n') AS text"
    return flagged.selectExpr("page_id", "url", text)


def _with_page_weights(profiled: DataFrame, checkpoint: Keep) -> DataFrame:
    """Add the weight ``share``: ``1 / n``, where ``n`` rows of the site have the same article."""
    duplicate_counts = checkpoint(
        profiled.groupBy("site", "content").count().where("count > 1")
    )
    with_counts = join_on(
        profiled,
        broadcast_if_within_bytes(duplicate_counts, 48),
        ["site", "content"],
        "left",
    )
    return with_counts.selectExpr(
        "site", "nodes", "phrases", "1D / coalesce(count, 1) AS share"
    )


def _style_tree(profiled: DataFrame) -> DataFrame:
    """Compute the ``presentation`` entropy and ``content`` importance of each ``node``.

    Entropies use the site's page count as the logarithm base. A phrase that appears on ``n`` pages
    has entropy ``log n``, and content importance is one minus the mean entropy of the node's
    characters. Link text has zero importance.
    """
    sites = profiled.groupBy("site").agg(expr("ln(greatest(sum(share), 2)) AS base"))
    styles = profiled.select("site", "share", inline("nodes")).groupBy(
        "site", "node", "style"
    )
    styles = styles.agg(expr("sum(share) AS count"))
    presentation = styles.groupBy("site", "node").agg(
        *exprs(
            "sum(count) AS pages",
            "count(*) AS styles",
            "ln(sum(count)) - sum(count * ln(count)) / sum(count) AS style_entropy",
        )
    )
    phrases = profiled.select("share", inline("phrases")).groupBy("node", "phrase")
    weighted_sums = exprs(
        "sum(share * chars) AS chars", "sum(share * unlinked) AS unlinked"
    )
    phrases = phrases.agg(*weighted_sums, expr("greatest(sum(share), 1) AS pages"))
    sums = exprs("sum(chars) AS chars", "sum(unlinked) AS unlinked")
    content = phrases.groupBy("node").agg(
        *sums, expr("sum(unlinked * ln(pages)) AS entropy")
    )
    # Round so that results don't depend on floating-point summation order.
    return join_on(
        presentation.join(content, "node", "left"), sites, ["site"]
    ).selectExpr(
        "node",
        "styles",
        "round(style_entropy / base, 6) AS presentation",
        "coalesce(chars / pages, 0) AS chars",
        "coalesce(round((unlinked - entropy / base) / chars, 6), 0) AS content",
    )


def _classify_nodes(profiled: DataFrame, tree: DataFrame) -> DataFrame:
    """Flag the main-content nodes of each distinct ``layout`` in the boolean array ``kept``.

    Pages of a site share a layout if they have the same nodes.
    """

    @arrow_udf("array<boolean>")
    def classify_udf(layouts: pa.Array) -> pa.Array:
        _, *columns = layouts.flatten().flatten()
        layout_nodes = map(LayoutNode, *(column.to_pylist() for column in columns))
        flags = [
            flag_main_content(list(islice(layout_nodes, n)))
            for n in layouts.value_lengths().to_pylist()
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    layouts = profiled.select("layout", "nodes").dropDuplicates(["layout"])
    nodes = layouts.selectExpr("layout", "posexplode(nodes)").select(
        "layout", "pos", "col.*"
    )
    sorted_nodes = sort_array(collect_list(struct("pos", *LayoutNode._fields))).alias(
        "branches"
    )
    scored_layouts = nodes.join(tree, "node").groupBy("layout").agg(sorted_nodes)
    return scored_layouts.select("layout", classify_udf("branches").alias("kept"))


def _map_pages(pages: DataFrame, page_fn, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            records = [page_fn(**page) for page in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return pages.mapInArrow(map_batches, schema)


def _profile_page(site: int, html: str) -> dict:
    nodes, blocks = parse_page(html)
    ids, phrases = _compute_node_ids(site, nodes), {}
    for node_index, text, link_chars in blocks:
        node, non_link_ratio = ids[node_index], 1 - link_chars / len(text)
        for phrase in _PHRASE_END.split(text):
            # Ignore digits, since dates and counters vary within otherwise identical boilerplate.
            key = node, _hash(phrase.encode().translate(None, _DIGITS) or phrase)
            phrases[key] = *key, len(phrase), len(phrase) * non_link_ratio
    distinctive_ids = {
        ids[node_index] for node_index in find_distinctive_nodes(nodes, blocks)
    }
    return {
        "site": site,
        "layout": _hash(repr(ids)),
        "content": _hash(
            str(sum({phrase for node, phrase in phrases if node in distinctive_ids}))
        ),
        "nodes": [
            (node_id, node.parent, node.tag, node.names, _hash(repr(node.style)))
            for node_id, node in zip(ids, nodes)
        ],
        "phrases": list(phrases.values()),
    }


def _extract_blocks(page_id: int | None, url: str | None, site: int, html: str) -> dict:
    nodes, blocks = parse_page(html)
    layout = _hash(repr(_compute_node_ids(site, nodes)))
    return {
        "page_id": page_id,
        "url": url,
        "layout": layout,
        "blocks": [b[:2] for b in blocks],
    }


def _compute_node_ids(site: int, nodes: list[Node]) -> list[int]:
    ids = [site]
    for node in nodes[1:]:
        ids.append(_hash(f"{ids[node.parent]} {node.tag} {node.position} {node.names}"))
    return ids


def _hash(text: str | bytes) -> int:
    return xxh3_64_intdigest(text) - (1 << 63)
