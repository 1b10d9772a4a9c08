"""Main-text extraction from web pages with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree by element path. Elements with the same layout
and text across many pages are treated as boilerplate, and elements that vary as content. The tree
is a DataFrame with one row per node, built by aggregation, so no task holds an entire site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.arrays import (
    Batches,
    arrow_schema,
    rows_to_batch,
    to_byte_strings,
    split_batches_by_bytes,
)
from unwide.llm.outline import ARTICLE, FURNITURE, Outline
from unwide.llm.tables import ScratchSpace, join_lookup_table, materialize
from unwide.runtime import ensure_parallelism

# The weight of a node's descendants in its importance is this factor raised to its style count.
ATTENUATION = 0.9

# The entropy log base is the node's page count, clamped to these bounds: two matching pages are
# weak evidence, and text repeated on sixteen pages is boilerplate regardless of site size.
LEAST_BASE, GREATEST_BASE = 4, 16

# Outside the article, blocks up to this many bytes are compared ignoring numbers (dates, counters).
SHORT_BLOCK = 200

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = (
    "page_id long, url string, blocks array<string>, owners array<int>, figures array<long>, "
    "elements array<struct<path long, parent int, mark int, has_text boolean, style long>>"
)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.4,
    use_markup: bool = True,
) -> DataFrame:
    """Extract each page's main text by pruning subtrees with low importance in the site style tree.

    The cutoff is ``threshold`` times the importance of the page's main text. Entropy alone can't
    distinguish reader comments from an article and gives no signal for single-page sites. With
    ``use_markup``, a subtree is therefore also pruned if its tags, classes or links identify it as
    a menu, header, footer, sidebar, notice, ad, form or comment, or if it is outside the page's
    ``article`` or ``main`` element. Inside those elements, numbers always count as content: a
    table, list or box whose numbers vary across pages is kept in full, including its static labels.

    Returns one row per input row, including duplicates, with ``page_id``, ``url``, ``text`` and
    ``n_chars``. The text has character references decoded, whitespace collapsed, and one line per
    block. It is empty for null or empty HTML. Pages are never truncated. A page without a host is
    treated as its own site, and null ids are preserved.
    """
    outlines = _parse_outlines(pages, id_col, url_col, html_col)
    with ScratchSpace() as scratch:
        hashed_pages = scratch.store(_hash_text_blocks(outlines))
        tree = scratch.store(_build_site_trees(hashed_pages))
        keep_masks = materialize(
            _classify_elements(hashed_pages, tree, threshold, use_markup)
        )
        layouts = materialize(hashed_pages.select("layout"))
    content_blocks = F.filter("blocks", lambda _, i: F.get("keeps", F.get("owners", i)))
    return (
        join_lookup_table(
            outlines, keep_masks, "layout", "left", hot_keys=True, keys_from=layouts
        )
        .select("page_id", "url", F.array_join(content_blocks, "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _parse_outlines(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Parse pages into outlines. Pages with the same site and elements share a ``layout`` hash."""
    schema = arrow_schema(_OUTLINE_SCHEMA)

    def parse_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "html"):
            rows = []
            for site, html in zip(
                to_byte_strings(batch["site"]), to_byte_strings(batch["html"])
            ):
                page = Outline(
                    html.decode(errors="replace"), site.decode(errors="replace")
                )
                nodes = [
                    (e.path, e.parent, e.mark, e.chars > 0, e.style())
                    for e in page.elements
                ]
                rows.append(
                    (None, None, page.blocks, page.owners, page.figures(), nodes)
                )
            parsed = rows_to_batch(rows, schema).set_column(
                0, "page_id", batch["page_id"]
            )
            yield parsed.set_column(1, "url", batch["url"])

    url = col(url_col).cast("string")
    html = F.coalesce(col(html_col).cast("string"), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))
    site = F.coalesce(host, F.concat(F.lit("/"), F.xxhash64(html)))
    input_df = pages.select(col(id_col).cast("long"), url, site, html)
    parsed = ensure_parallelism(
        input_df.toDF("page_id", "url", "site", "html")
    ).mapInArrow(parse_batches, _OUTLINE_SCHEMA)
    return parsed.withColumn("layout", F.xxhash64("elements"))


def _hash_text_blocks(outlines: DataFrame) -> DataFrame:
    """Replace each text block with its element path, hash and byte length."""

    def build_feature(text: Column, element_index: Column) -> Column:
        size = F.octet_length(text)
        numbers_hash = F.get("figures", element_index)
        ignore_numbers = numbers_hash.isNull() & (size <= SHORT_BLOCK)
        normalized = F.when(
            ignore_numbers, F.regexp_replace(text, "[0-9]+", "0")
        ).otherwise(text)
        # Labels and small numbers recur across pages, so identify a table by all of its numbers.
        block_hash = F.xxhash64(normalized, numbers_hash)
        path = F.get("elements", element_index)["path"]
        return F.struct(
            path.alias("path"), block_hash.alias("value"), size.alias("size")
        )

    return outlines.select(
        "layout",
        "elements",
        F.xxhash64("layout", "blocks").alias("version"),
        F.zip_with("blocks", "owners", build_feature).alias("features"),
    )


def _build_site_trees(hashed_pages: DataFrame) -> DataFrame:
    """Compute per-node ``presentation`` and ``content`` importance, style count and mean size."""
    # Styles are counted as zero-length text blocks. Duplicate pages are counted once.
    styles = F.transform(
        "elements",
        lambda e: F.struct(
            e["path"].alias("path"), e["style"].alias("value"), F.lit(0).alias("size")
        ),
    )
    counts = (
        hashed_pages.select("version", F.inline(F.concat(styles, "features")))
        .groupBy("path", "value", "version")
        .agg(F.sum("size").alias("size"))
        .groupBy("path", "value")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    )
    n, size = F.col("n"), F.col("size")
    n_pages = F.sum(F.when(size == 0, n))
    log_base = F.log(
        F.least(F.greatest(n_pages, F.lit(LEAST_BASE)), F.lit(GREATEST_BASE))
    )
    style_entropy = F.log(n_pages) - F.sum(F.when(size == 0, n * F.log(n))) / n_pages
    text_entropy = F.try_divide(
        F.sum(size * F.log(F.least(n, F.lit(GREATEST_BASE)))), F.sum(size)
    )
    return counts.groupBy("path").agg(
        F.round(F.least(style_entropy / log_base, F.lit(1.0)), 6).alias("presentation"),
        F.round(F.coalesce(1 - text_entropy / log_base, F.lit(0.0)), 6).alias(
            "content"
        ),
        F.count_if(size == 0).alias("styles"),
        (F.sum(size) / n_pages).alias("size"),
    )


def _classify_elements(
    hashed_pages: DataFrame, tree: DataFrame, threshold: float, use_markup: bool
) -> DataFrame:
    """Return a ``keeps`` mask for each layout, marking the elements whose text is retained."""
    schema = arrow_schema(schema_ddl := "layout long, keeps array<boolean>")

    def classify_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                (layout.as_py(), _prune(nodes.as_py(), threshold, use_markup))
                for layout, nodes in zip(*batch.columns)
            ]
            yield rows_to_batch(rows, schema)

    nodes = (
        hashed_pages.select(
            "layout", F.posexplode("elements").alias("number", "element")
        )
        .select("layout", "number", "element.*")
        .distinct()
    )
    node = F.struct("number", "parent", "mark", "has_text", *tree.columns[1:])
    return (
        join_lookup_table(nodes, tree, "path", "inner", hot_keys=True)
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(node)))
        .mapInArrow(classify_batches, schema_ddl)
    )


def _prune(nodes: list[dict], threshold: float, use_markup: bool) -> list[bool]:
    """Return a mask of the nodes whose own text is retained. Parents must precede children."""
    eligible = (
        _allowed_by_markup(nodes)
        if use_markup
        else [node["has_text"] for node in nodes]
    )
    sizes = [node["size"] if ok else 0.0 for node, ok in zip(nodes, eligible)]
    main_index = max(
        range(len(nodes)), key=lambda i: sizes[i] * (nodes[i]["content"] + 0.01)
    )
    cutoff = threshold * nodes[main_index]["content"]

    # Bottom-up: compute each subtree's composite importance and whether it contains the main text.
    subtree_sizes = list(sizes)
    weighted_scores = [size * node["content"] for size, node in zip(sizes, nodes)]
    is_article = [use_markup and node["mark"] == ARTICLE for node in nodes]
    has_main_text = [
        i == main_index or is_article[i] and eligible[i] for i in range(len(nodes))
    ]
    internal_nodes = {node["parent"] for node in nodes}
    keep_subtree = list(has_main_text)
    for i, node in reversed(list(enumerate(nodes))):
        weight = ATTENUATION ** node["styles"] if i in internal_nodes else 1.0
        mean_score = weighted_scores[i] / subtree_sizes[i] if subtree_sizes[i] else 0.0
        composite = (1 - weight) * node["presentation"] + weight * mean_score
        keep_subtree[i] = has_main_text[i] or composite >= cutoff
        if i:
            subtree_sizes[node["parent"]] += subtree_sizes[i]
            weighted_scores[node["parent"]] += subtree_sizes[i] * composite
            has_main_text[node["parent"]] |= has_main_text[i]

    # Top-down: pruning a node also prunes all of its descendants.
    for i, node in enumerate(nodes[1:], start=1):
        keep_subtree[i] &= keep_subtree[node["parent"]]
    return [
        eligible[i] and keep_subtree[i] and (is_article[i] or node["content"] >= cutoff)
        for i, node in enumerate(nodes)
    ]


def _allowed_by_markup(nodes: list[dict]) -> list[bool]:
    in_boilerplate = {-1: False}
    in_article = {-1: False}
    for i, node in enumerate(nodes):
        in_boilerplate[i] = in_boilerplate[node["parent"]] or node["mark"] == FURNITURE
        in_article[i] = in_article[node["parent"]] or node["mark"] == ARTICLE
    content_mask = [
        node["has_text"] and not in_boilerplate[i] for i, node in enumerate(nodes)
    ]
    article_mask = [ok and in_article[i] for i, ok in enumerate(content_mask)]
    return article_mask if any(article_mask) else content_mask
