"""Extract the main text of web pages using wrapper induction.

1. Parse each page once into a tree of text blocks.
2. Merge each host's distinct trees into a template using simple tree matching.
3. Align the host's pages with its template and count text occurrences per slot, once per distinct
   article. Constant text is boilerplate, and slots with varying text are content.
4. Join the resulting wrapper back to the pages and apply it.

Every step that groups by host pre-aggregates its input, so the pipeline tolerates heavy host skew.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    from_json,
    get,
    get_json_object,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.html_trees import (
    Tree,
    align_trees,
    merge,
    is_boilerplate_label,
    parse_page,
)
from panelcast.llm.html_wrappers import (
    Wrapper,
    flag_content_nodes,
    find_main_slot,
    induce_wrapper,
)
from panelcast.llm.tables import materialize, sanitized_text

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_ROWS_PER_BATCH = 128
_TREES_PER_BATCH = 256
_TEMPLATES_PER_MERGE = 16
# Minimum support: a label or text shared by fewer pages may be a coincidence.
_MIN_PAGES = 3
_EMPTY_WRAPPER = json.dumps(Wrapper(0, [], []))


def extract_main_text(pages: DataFrame, constant_share: float = 0.9) -> DataFrame:
    """Extract the ``host`` and main ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    The text consists of the article's blocks in document order, with character references decoded and
    whitespace collapsed to single spaces. It is empty if the page has no content, e.g. for null HTML.
    If a page has no host or is the only page on its host, extraction uses only its own structure.

    A host's template has a slot for every node of every page. A block is constant if it appears in the
    same slot in at least ``constant_share`` of the host's articles, with a minimum of three. Duplicate
    articles count once. Ties between candidate content slots are broken in favor of the first slot.
    """
    host = nullif(
        lower(regexp_extract(sanitized_text("url"), _HOST_PATTERN, 1)), lit("")
    )
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    pages = pages.select(
        col("page_id").cast("long"),
        url,
        host.alias("host"),
        sanitized_text("html").alias("html"),
    )
    block_fields = "nodes array<int>, hashes array<long>, chars array<int>, linked array<int>, texts array<string>"
    parsed_schema = f"page_id long, url string, host string, tree string, headline long, {block_fields}"
    parsed = materialize(_map_rows(pages, _parse_pages, parsed_schema), "pages")

    batches = materialize(_batch_distinct_trees(parsed), "shapes")
    templates = _build_templates(batches)
    aligned = _map_rows(
        batches.join(templates, "host"),
        _align_trees,
        "host string, tree string, slots array<int>",
    )
    aligned = materialize(aligned, "alignments")
    articles = _add_article_hashes(
        materialize(_assign_blocks_to_slots(parsed, aligned), "slots"), templates
    )
    wrappers = materialize(
        _build_wrappers(articles, templates, constant_share), "wrappers"
    )
    joined = parsed.join(
        materialize(aligned.join(wrappers, "host"), "tree-wrappers"),
        ["host", "tree"],
        "left",
    )
    return _map_rows(
        joined, _apply_wrappers, "page_id long, url string, host string, text string"
    )


def _batch_distinct_trees(parsed: DataFrame) -> DataFrame:
    """Group each host's distinct trees into numbered batches, listing each tree's labels that are rare on the host."""
    trees = parsed.where(col("host").isNotNull()).groupBy("host", "tree").count()
    trees = materialize(trees.withColumn("key", xxhash64("tree")), "trees")
    label = explode(
        array_distinct(from_json(get_json_object("tree", "$[0]"), "array<string>"))
    )
    labels = trees.select("host", "key", "count", label.alias("label")).groupBy(
        "host", "label"
    )
    # A rare label occurs in at most two trees, so the min and max keys identify all of them.
    labels = labels.agg(
        F.sum("count").alias("n_pages"), array(F.min("key"), F.max("key")).alias("keys")
    )
    rare_labels = labels.where(col("n_pages") < _MIN_PAGES).withColumn(
        "key", explode("keys")
    )
    rare_labels = rare_labels.groupBy("host", "key").agg(
        collect_set("label").alias("rare")
    )
    batch_counts = materialize(
        trees.groupBy("host").agg(
            ceil(count("*") / _TREES_PER_BATCH).alias("n_batches")
        ),
        "batches",
    )
    trees = trees.join(rare_labels, ["host", "key"], "left").join(batch_counts, "host")
    batches = trees.groupBy("host", pmod("key", "n_batches").alias("batch"))
    return batches.agg(collect_list(struct("tree", "rare")).alias("shapes"))


def _build_templates(batches: DataFrame) -> DataFrame:
    """Build each host's ``template`` by merging the trees in each batch, then merging the results until one remains."""
    while True:
        merged = materialize(
            _map_rows(batches, _merge, "host string, batch long, tree string"),
            "templates",
        )
        if merged.where(col("batch") > 0).isEmpty():
            return merged.select("host", col("tree").alias("template"))
        batches = merged.groupBy(
            "host", floor(col("batch") / _TEMPLATES_PER_MERGE).alias("batch")
        )
        batches = batches.agg(collect_set(struct("tree")).alias("shapes"))


def _assign_blocks_to_slots(parsed: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return each non-empty page's distinct ``blocks`` as structs of ``slot``, ``hash`` and non-link ``chars``."""

    def to_slot_struct(block: Column) -> Column:
        slot = get("slots", block.nodes)
        non_link_chars = block.chars - block.linked
        return struct(
            slot.alias("slot"),
            block.hashes.alias("hash"),
            non_link_chars.alias("chars"),
        )

    blocks = array_distinct(
        F.transform(arrays_zip("nodes", "hashes", "chars", "linked"), to_slot_struct)
    )
    pages = parsed.where(size("nodes") > 0).join(aligned, ["host", "tree"])
    return pages.select("host", "headline", blocks.alias("blocks"))


def _add_article_hashes(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's ``blocks`` with its host's ``main`` slot and an ``article`` hash for deduplication.

    A page's body is its blocks in the main slot, or all its blocks if that slot is empty. Pages are duplicates
    if their bodies are identical, or if they share a headline and at least half of each body also appears in
    other bodies with that headline.
    """
    blocks = pages.select("host", inline("blocks")).distinct()
    slot_stats = blocks.groupBy("host", "slot").agg(F.sum("chars").alias("fresh_chars"))
    hosts = slot_stats.groupBy("host").agg(
        collect_list(struct("slot", "fresh_chars")).alias("slots")
    )
    page_counts = pages.groupBy("host").agg(
        count_distinct(xxhash64("blocks.hash")).alias("n_pages")
    )
    hosts = hosts.join(page_counts, "host").join(templates, "host")
    main_slots = materialize(
        _map_rows(hosts, _find_main_slots, "host string, main int"), "main-slots"
    )

    main_blocks = F.filter("blocks", lambda block: block.slot == col("main"))
    body = sort_array(when(size(main_blocks) > 0, main_blocks).otherwise(col("blocks")))
    pages = (
        pages.join(main_slots, "host")
        .withColumn("body", body)
        .withColumn("digest", xxhash64("body.hash"))
    )

    body_keys = ["host", "headline", "digest"]
    total_chars = aggregate("body.chars", lit(0), lambda acc, x: acc + x)
    blocks = pages.withColumn("total", total_chars).select(
        *body_keys, "total", inline("body")
    )
    blocks = blocks.groupBy("host", "headline", "slot", "hash", "chars")
    blocks = blocks.agg(
        F.min("digest").alias("digest"),
        F.max("digest").alias("last"),
        F.max("total").alias("total"),
    )
    originality = blocks.where(col("digest") == col("last")).groupBy(body_keys)
    originality = materialize(
        originality.agg((2 * F.sum("chars") > F.max("total")).alias("original")),
        "bodies",
    )

    # Identical bodies get the same article hash regardless of headline.
    bodies = (
        pages.select(body_keys)
        .distinct()
        .join(originality, body_keys, "left")
        .groupBy("host", "digest")
    )
    article_hash = F.min(
        when(col("original"), col("digest")).otherwise(col("headline"))
    )
    articles = materialize(bodies.agg(article_hash.alias("article")), "articles")
    return pages.join(articles, ["host", "digest"]).select(
        "host", "main", "article", "blocks"
    )


def _build_wrappers(
    pages: DataFrame, templates: DataFrame, constant_share: float
) -> DataFrame:
    """Induce a ``wrapper`` for each host from its template and per-slot text statistics."""
    article_counts = materialize(
        pages.groupBy("host").agg(count_distinct("article").alias("n_articles")),
        "sizes",
    )
    blocks = (
        pages.join(article_counts, "host")
        .select("host", "main", "n_articles", "article", inline("blocks"))
        .distinct()
    )
    blocks = blocks.groupBy(blocks.drop("article").columns).count()
    is_constant = col("count") >= greatest(
        constant_share * col("n_articles"), lit(_MIN_PAGES)
    )
    # Count constant blocks in the main slot once, so inline boilerplate does not understate how much articles vary.
    weight = when(is_constant & (col("slot") == col("main")), 1).otherwise(col("count"))
    slot_stats = blocks.groupBy("host", "slot").agg(
        F.sum(col("chars") * weight).alias("chars"),
        F.sum("chars").alias("fresh_chars"),
        collect_list(when(is_constant, col("hash"))).alias("constants"),
    )
    hosts = slot_stats.groupBy("host").agg(
        collect_list(struct(*slot_stats.columns[1:])).alias("slots")
    )
    return _map_rows(
        hosts.join(article_counts, "host").join(templates, "host"),
        _induce_wrappers,
        "host string, wrapper string",
    )


def _parse_pages(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        tree, blocks = parse_page(page["html"])
        yield page | {
            "tree": json.dumps([tree.labels, tree.parents]),
            "headline": _hash_text(
                " ".join(
                    block.text for block in blocks if tree.tags[block.node] == "h1"
                )
            ),
            "nodes": [block.node for block in blocks],
            "hashes": [_hash_text(block.text) for block in blocks],
            "chars": [len(block.text) for block in blocks],
            "linked": [block.linked for block in blocks],
            "texts": [block.text for block in blocks],
        }


def _merge(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        # Merge the largest trees first, since they tend to contain the smaller ones.
        shapes = sorted(
            batch["shapes"], key=lambda shape: (-len(shape["tree"]), shape["tree"])
        )
        template = reduce(merge, map(_strip_rare_labels, shapes))
        yield batch | {"tree": json.dumps([template.labels, template.parents])}


def _align_trees(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        template = _deserialize_tree(batch["template"])
        for shape in batch["shapes"]:
            yield {
                "host": batch["host"],
                "tree": shape["tree"],
                "slots": align_trees(template, _strip_rare_labels(shape)),
            }


def _find_main_slots(hosts: Iterator[dict]) -> Iterator[dict]:
    for host in hosts:
        template = _deserialize_tree(host["template"])
        slots = [slot["slot"] for slot in host["slots"]]
        distinct_text_chars = _sum_per_node(
            template, slots, [slot["fresh_chars"] for slot in host["slots"]]
        )
        yield host | {
            "main": find_main_slot(template, distinct_text_chars, host["n_pages"])
        }


def _induce_wrappers(hosts: Iterator[dict]) -> Iterator[dict]:
    for host in hosts:
        template = _deserialize_tree(host["template"])
        slots = [slot["slot"] for slot in host["slots"]]
        chars = _sum_per_node(
            template, slots, [slot["chars"] for slot in host["slots"]]
        )
        distinct_text_chars = _sum_per_node(
            template, slots, [slot["fresh_chars"] for slot in host["slots"]]
        )
        constant_blocks = [
            (slot["slot"], digest)
            for slot in host["slots"]
            for digest in slot["constants"]
        ]
        wrapper = induce_wrapper(
            template, chars, distinct_text_chars, constant_blocks, host["n_articles"]
        )
        yield host | {"wrapper": json.dumps(wrapper)}


def _apply_wrappers(pages: Iterator[dict]) -> Iterator[dict]:
    load_tree = lru_cache(1024)(_deserialize_tree)
    load_wrapper = lru_cache(1024)(_deserialize_wrapper)
    for page in pages:
        tree = load_tree(page["tree"])
        slots = page["slots"] or [-1] * len(tree.labels)
        wrapper, constant_blocks = load_wrapper(page["wrapper"] or _EMPTY_WRAPPER)
        chars, link_chars = (
            _sum_per_node(tree, page["nodes"], page[name])
            for name in ("chars", "linked")
        )
        is_content = flag_content_nodes(tree, slots, wrapper, chars, link_chars)
        blocks = zip(page["nodes"], page["hashes"], page["texts"], strict=True)
        content = [
            text
            for node, digest, text in blocks
            if is_content[node] and (slots[node], digest) not in constant_blocks
        ]
        yield page | {"text": " ".join(content)}


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _deserialize_tree(encoded: str) -> Tree:
    return Tree(*json.loads(encoded))


def _strip_rare_labels(shape: dict) -> Tree:
    """Replace page-specific container labels with wildcards so their descendants share slots across pages."""
    tree = _deserialize_tree(shape["tree"])
    rare_labels = {
        label
        for label in shape.get("rare") or ()
        if " " in label and not is_boilerplate_label(label)
    }
    nodes = zip(tree.labels, tree.tags, tree.children, strict=True)
    return Tree(
        [
            f"{tag} *" if children and label in rare_labels else label
            for label, tag, children in nodes
        ],
        tree.parents,
    )


def _deserialize_wrapper(encoded: str) -> tuple[Wrapper, set[tuple[int, int]]]:
    wrapper = Wrapper(*json.loads(encoded))
    return wrapper, set(map(tuple, wrapper.constant_blocks))


def _sum_per_node(tree: Tree, nodes: list[int], values: list[int]) -> list[int]:
    sums = [0] * len(tree.labels)
    for node, value in zip(nodes, values, strict=True):
        sums[node] += value
    return sums


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows as dictionaries, using small batches to limit memory usage."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = transform(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            for rows in batched(results, _ROWS_PER_BATCH)
        )

    return df.mapInArrow(map_partition, schema_ddl)
