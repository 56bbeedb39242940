"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of all pages of a host are merged into one tree. A node's presentation importance measures how much its
children's layout varies between pages, and its content importance how much its text varies; both are based on entropy.
Low-importance branches are then pruned from every page.

Entropy cannot detect boilerplate that varies, such as rotating adverts and reader comments, or any boilerplate on a
single-page host. Link text is therefore down-weighted, and text marked up as boilerplate gets zero weight.

The merged tree is a table with one row per node, built with partial aggregation. No task ever holds all of a host's
pages or its whole tree: pruning works on one distinct page layout at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playledger.llm.batches import map_text_batches
from playledger.llm.frames import settle
from playledger.llm.page_tree import BOILERPLATE_TAGS, Page, short_hash
from playledger.operators.lookup import join_dimension

# With l styles, a node's own presentation has weight 1 - ATTENUATION ** l in its importance; its children get the rest.
ATTENUATION = 0.9

# The article search descends into a branch with this share of its parent's informative text. Text inside an
# ``article`` or ``main`` element gets a weight multiplier, and text repeated on every page keeps a minimum weight.
_DOMINANT_SHARE = 2 / 3
_DECLARED_WEIGHT = 4
_MIN_WEIGHT = 0.05

_OUTLINE_SCHEMA = (
    "layout long, styles array<struct<node long, style long>>,"
    " blocks array<struct<node long, feature long, chars int, linked int>>,"
    " nodes array<struct<node long, parent long, tag string, is_flow boolean, is_plain boolean, is_marked boolean>>"
)
_CONTENT_SCHEMA = "layout long, blocks array<struct<node long, text string>>"


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.3,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column of ``pages`` with ``text``: the article's blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. All rows are preserved. Null HTML and
    pages without an article yield empty text; unclosed and stray tags are tolerated. A page whose URL is null or has
    no host is treated as its own site. Duplicate rows get the same text. Ties in weight go to the first branch.
    """
    host = _host_key(col(url_column), col(html_column))
    outline = _map_pages(pages, _extract_outline, _OUTLINE_SCHEMA, host, html_column)
    outlines = settle(
        pages.select(outline.alias("outline")).select("outline.*"), "page-outlines"
    )
    content_nodes = settle(
        _select_content_nodes(
            outlines, settle(style_tree(outlines), "style-tree"), min_importance
        ),
        "kept-nodes",
    )

    content = _map_pages(pages, _extract_content, _CONTENT_SCHEMA, host, html_column)
    parsed = pages.select(
        struct("*").dropFields(html_column).alias("page"), content.alias("content")
    )
    text = expr(
        r"array_join(filter(blocks, block -> array_contains(kept, block.node)).text, '\n')"
    )
    joined = join_dimension(
        parsed.select("page", "content.*"), content_nodes, ["layout"], skew_of=outlines
    )
    return joined.select(col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the ``presentation`` and ``content`` importance, from 0 to 1, of each ``node`` in the merged trees.

    Also returns each node's number of ``styles`` and mean ``chars`` per page. Entropy uses the node's page count as
    the log base, so a text block spread evenly over those pages has entropy 1 and zero importance.
    """

    def normalize_entropy(entropy: str) -> Column:
        return expr(f"if(pages > 1, ({entropy}) / ln(pages), 0)")

    styles = outlines.select(inline("styles")).groupBy("node", "style").count()
    presentation = styles.groupBy("node").agg(
        F.sum("count").alias("pages"),
        count("*").alias("styles"),
        expr("sum(count * ln(count)) AS sameness"),
    )
    blocks = (
        outlines.select(inline("blocks"))
        .groupBy("node", "feature", "chars", "linked")
        .count()
    )
    content = blocks.groupBy("node").agg(
        expr("sum(count * chars) AS chars"),
        expr("sum(count * linked) AS linked"),
        expr("sum(count * chars * ln(count)) AS spread"),
    )
    return presentation.join(content, "node", "left").select(
        "node",
        "styles",
        normalize_entropy("ln(pages) - sameness / pages").alias("presentation"),
        coalesce(
            (1 - normalize_entropy("spread / chars")) * expr("1 - linked / chars"),
            lit(0.0),
        ).alias("content"),
        expr("coalesce(chars / pages, 0) AS chars"),
    )


@dataclass
class _Branch:
    """A node of one layout, with its style tree metrics and the aggregates over its subtree."""

    node: int
    parent: int
    tag: str
    is_flow: bool
    is_plain: bool
    is_marked: bool
    styles: int
    presentation: float
    content: float
    chars: float
    children: list["_Branch"] = field(default_factory=list)
    all_chars: float = 0
    has_headline: bool = False
    importance: float = 0
    peak: float = 0
    weight: float = 0


def _prune_layout(nodes: list[dict], min_importance: float) -> Iterator[int]:
    """Yield the ids of the nodes in one layout whose text is retained. ``nodes`` must list parents before children."""
    branches = {node["node"]: _Branch(**node) for node in nodes}
    root, *descendants = branches.values()
    for branch in descendants:
        branches[branch.parent].children.append(branch)
    for branch in reversed(branches.values()):
        branch.all_chars = branch.chars + sum(
            child.all_chars for child in branch.children
        )
        branch.has_headline = branch.tag in ("h1", "main") or any(
            child.has_headline for child in branch.children
        )
    for branch in reversed(branches.values()):
        branch.children = [
            child
            for child in branch.children
            if child.all_chars and not _is_boilerplate(child, root)
        ]
        _compute_importance(branch)

    stack = [_find_article_root(root, min_importance)]
    while stack:
        branch = stack.pop()
        yield branch.node
        heaviest = max(branch.children, key=lambda child: child.weight, default=None)
        # Plain paragraphs belong to the article, even if other pages quote or copy them.
        stack += [
            child
            for child in branch.children
            if child.peak >= min_importance or child.is_plain or child is heaviest
        ]


def _is_boilerplate(branch: _Branch, root: _Branch) -> bool:
    """Check for a reliable boilerplate marker. A page wrapper named ``with-sidebar`` would be a false positive."""
    wraps_page = branch.has_headline and 2 * branch.all_chars > root.all_chars
    return branch.is_marked and (branch.tag in BOILERPLATE_TAGS or not wraps_page)


def _compute_importance(branch: _Branch) -> None:
    """Set a branch's composite ``importance``, subtree maximum (``peak``) and informative text ``weight``."""
    scores = [child.importance for child in branch.children] + (
        [branch.content] if branch.chars else []
    )
    if scores:
        attenuation = ATTENUATION**branch.styles if branch.children else 1
        branch.importance = (1 - attenuation) * branch.presentation + attenuation * sum(
            scores
        ) / len(scores)
    branch.peak = max(
        [branch.importance, branch.content, *(child.peak for child in branch.children)]
    )
    branch.weight = branch.chars * max(branch.content, _MIN_WEIGHT) + sum(
        child.weight for child in branch.children
    )
    branch.weight *= _DECLARED_WEIGHT if branch.tag in ("article", "main") else 1


def _find_article_root(branch: _Branch, min_importance: float) -> _Branch:
    """Descend into the heaviest child while its important siblings have low weight and no headline or body text."""
    while branch.tag != "article" and branch.children:
        heaviest = max(branch.children, key=lambda child: child.weight)
        siblings = [
            child
            for child in branch.children
            if child is not heaviest and child.peak >= min_importance
        ]
        is_dominant = heaviest.weight >= _DOMINANT_SHARE * (
            heaviest.weight + sum(sibling.weight for sibling in siblings)
        )
        has_text = branch.content >= min_importance or any(
            sibling.is_flow or sibling.has_headline for sibling in siblings
        )
        if (
            heaviest.is_flow
            or not is_dominant
            or (has_text and heaviest.tag not in ("article", "main"))
        ):
            break
        branch = heaviest
    return branch


def _select_content_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Prune each distinct ``layout`` and return its retained node ids as ``kept``."""

    def prune_batch(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_prune_layout(nodes.as_py(), min_importance)) for nodes in layouts],
            pa.list_(pa.int64()),
        )

    layouts = outlines.select("layout", "nodes").distinct()
    nodes = layouts.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    scored_nodes = join_dimension(
        settle(nodes, "layout-nodes"), tree, ["node"], "inner"
    )
    node = struct(
        "pos", struct(*scored_nodes.drop("layout", "pos").columns).alias("node")
    )
    grouped = scored_nodes.groupBy("layout").agg(
        sort_array(collect_list(node))["node"].alias("nodes")
    )
    return grouped.select(
        "layout", arrow_udf(prune_batch, "array<long>")("nodes").alias("kept")
    )


def _host_key(url: Column, html: Column) -> Column:
    host = lower(
        regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
        )
    )
    return when(host != "", host).otherwise(xxhash64(url, html).cast("string"))


def _map_pages(
    pages: DataFrame,
    extract: Callable[[Page], tuple],
    schema: str,
    host: Column,
    html_column: str,
) -> Column:
    """Parse each page, apply ``extract`` and return the result as a struct column."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def parse_batch(hosts: pa.Array, sources: pa.Array) -> pa.StructArray:
        return pa.array(
            [
                extract(Page(*row))
                for row in zip(hosts.to_pylist(), sources.to_pylist())
            ],
            result_type,
        )

    return map_text_batches(pages.sparkSession, parse_batch, schema, host, html_column)


def _extract_outline(page: Page) -> tuple:
    """Return a page's contribution to the style tree, deduplicating its nodes and the text blocks within each node."""
    first_by_node = {element.node: element for element in reversed(page.elements)}
    elements = [
        element for element in page.elements if first_by_node[element.node] is element
    ]
    return (
        _layout_hash(page),
        [(element.node, element.style) for element in elements],
        list(
            {
                (element.node, short_hash(text), len(text), link_chars)
                for element, text, link_chars in page.blocks
            }
        ),
        [
            (
                elem.node,
                elem.parent,
                elem.tag,
                elem.is_flow,
                elem.is_plain,
                elem.is_marked,
            )
            for elem in elements
        ],
    )


def _extract_content(page: Page) -> tuple:
    return _layout_hash(page), [
        (element.node, text) for element, text, _ in page.blocks
    ]


def _layout_hash(page: Page) -> int:
    return short_hash(
        repr(list(dict.fromkeys(element.node for element in page.elements)))
    )
