"""Extract the main text of web pages with a site style tree.

1. Parse each page once into a node tree and text blocks (``html_tree``).
2. Merge each host's trees by node path. Grouped aggregations compute the style and content entropy
   of each node, with duplicate articles counted once for content. A host's pages are never
   collected in one place.
3. Deduplicate pages with the same tree into layouts, and prune each layout once (``page_pruning``).
4. Filter each page's blocks to the nodes retained in its layout.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from spokehouse.llm import tasks
from spokehouse.llm.html_tree import parse_page
from spokehouse.llm.page_pruning import (
    StyleNode,
    flag_main_content_nodes,
    flag_distinctive_nodes,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize

_PAGE_SCHEMA = (
    "layout long, nodes array<struct<path: long, parent: int, signature: string, role: string, "
    "style: long, characters: int, link_characters: int>>, "
    "blocks array<struct<node: int, text: string>>, "
    "features array<struct<path: long, feature: long, size: int>>, article long"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` and its ``n_chars`` for each input row.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, markup and reader comments. Character references are decoded, whitespace is
    collapsed, and blocks are joined in page order with a single space. A subtree is treated as
    boilerplate if its importance is below ``threshold`` times that of the body text.

    Pages are parsed in full, with no length or depth limit. A null or empty page yields empty text.
    Pages whose URL is null or has no host are grouped as one site. Sites with only one distinct
    page fall back to link and markup heuristics. Duplicate rows and nulls in ``keep`` columns are
    preserved. Output columns replace ``keep`` columns of the same name.
    """
    keep_cols = tasks.exclude_column_names(keep, ["text", "n_chars"])
    host = lower(regexp_extract(tasks.sanitize_text(url_col), "://([^/?#]*)", 1))
    host_and_html = concat(host, lit("/"), tasks.sanitize_text(html_col)).alias("page")
    input_df = pages.select(*tasks.alias_by_position(keep_cols), host_and_html)
    passthrough_cols = input_df.columns[:-1]
    trees = tasks.map_values(
        input_df, col("page"), passthrough_cols, _PAGE_SCHEMA, lambda: _parse_pages
    )
    trees = materialize(trees, "page-trees", "zstd")

    layouts = trees.select("layout", "nodes").dropDuplicates(["layout"])
    nodes = layouts.select(
        "layout", posexplode("nodes").alias("number", "node")
    ).select(
        "layout", "number", "node.path", "node.parent", "node.signature", "node.role"
    )
    scored_nodes = lookup_join(
        nodes,
        materialize(build_site_style_tree(trees), "style-tree"),
        ["path"],
        "inner",
    )
    prune = partial(_prune_layout, threshold=threshold)
    layout_masks = tasks.map_groups(
        scored_nodes, "layout", "layout long, stays array<boolean>", prune
    )

    main_blocks = F.filter("blocks", lambda block: col("stays")[block.node])
    texts = lookup_join(
        trees, materialize(layout_masks, "layouts"), ["layout"], "inner"
    ).select(*passthrough_cols, array_join(main_blocks["text"], " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long")).toDF(
        *keep_cols, "text", "n_chars"
    )


def build_site_style_tree(trees: DataFrame) -> DataFrame:
    """Aggregate ``page_pruning.StyleNode`` statistics, with one row per ``path`` of each site.

    ``style_entropy`` is the entropy of the node's child sequences across pages. ``text_entropy`` is
    the entropy of each block's distribution over distinct articles, averaged over the node's text.
    """
    total_pages = F.sum("pages")
    styles = trees.select(inline("nodes")).groupBy("path", "style")
    char_count_cols = ("characters", "link_characters")
    styles = styles.agg(
        count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in char_count_cols),
    )
    style_stats = styles.groupBy("path").agg(
        count("*").alias("styles"),
        (ln(total_pages) - F.sum(col("pages") * ln("pages")) / total_pages).alias(
            "style_entropy"
        ),
        *((F.sum(name) / total_pages).alias(name) for name in char_count_cols),
    )

    feature_stats = (
        trees.select("article", inline("features"))
        .distinct()
        .groupBy("path", "feature")
    )
    feature_stats = feature_stats.agg(
        count("*").alias("articles"), F.sum("size").alias("size")
    )
    content_stats = feature_stats.groupBy("path").agg(
        (F.sum(col("size") * ln("articles")) / F.sum("size")).alias("text_entropy")
    )

    roots = trees.select(col("nodes")[0]["path"].alias("path"), "article")
    site_stats = roots.groupBy("path").agg(count_distinct("article").alias("articles"))
    node_stats = style_stats.join(content_stats, "path", "left").join(
        site_stats, "path", "left"
    )
    return node_stats.fillna(0, ["text_entropy", "articles"])


def _parse_pages(pages: pa.Array) -> list:
    trees = (parse_page(*page.split("/", 1)) for page in pages.to_pylist())
    layouts, nodes, blocks, features = zip(*trees)
    return [layouts, nodes, blocks, features, list(map(_article_hash, nodes, features))]


def _article_hash(nodes: list[tuple], features: list[tuple]) -> int:
    """Compute a content hash that identifies duplicate articles within a site."""
    paths = [path for path, *_ in nodes]
    single_page_nodes = [
        StyleNode(parent, signature, role, 1, 1, 0.0, 0.0, characters, link_characters)
        for _, parent, signature, role, _, characters, link_characters in nodes
    ]
    distinctive_paths = set(compress(paths, flag_distinctive_nodes(single_page_nodes)))
    text_hashes = [
        feature for path, feature, _ in features if path in distinctive_paths
    ]
    return xxh3_64_intdigest(str([paths[0], *text_hashes]).encode()) >> 1


def _prune_layout(layout: pa.Table, threshold: float) -> Iterator[list]:
    rows = (
        layout.sort_by("number").drop_columns(["layout", "number", "path"]).to_pylist()
    )
    keep_mask = flag_main_content_nodes([StyleNode(**row) for row in rows], threshold)
    yield [layout["layout"][:1].to_pylist(), [keep_mask]]
