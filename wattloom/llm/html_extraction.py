"""Extract the main text of web pages using a wrapper induced per host and layout."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattloom.llm import dom, wrappers
from wattloom.llm.batches import iter_with_memory_cleanup, text_ranges
from wattloom.llm.documents import repartition_for_text, sanitize_text
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.wrappers import Pattern
from wattloom.operators.skew import task_count
from wattloom.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_GROUP_KEYS = ["host", "layout"]
# Sentinel layout for the group containing all of a host's pages. Real layouts are non-negative.
_ANY_LAYOUT = -1
_MIN_PAGES_PER_LAYOUT = 3
_TREES_PER_MERGE = 128
_VOTE_TYPE = pa.struct(dict.fromkeys(wrappers.TemplateVote._fields, pa.int64()))
_SUMMARY_TYPE = pa.struct(
    {
        "digest": pa.int64(),
        "layout": pa.int64(),
        "votes": pa.list_(_VOTE_TYPE),
        "tree": pa.string(),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's `html`, returning `page_id`, `url`, `text`, `n_chars`.

    The text contains the article's blocks in document order, one per line, excluding the host's
    template, menus, adverts, forms and comments. Each distinct page contributes to both its host
    wrapper and its layout wrapper. Layouts with only one or two pages fall back to the host wrapper.

    Null or empty HTML produces empty text. Malformed markup is repaired as in a browser, and pages
    are parsed in full regardless of length or depth. Pages without a URL are treated as one host.
    Duplicate rows are preserved, but never cause a page's text to be classified as template. Empty
    input produces empty output.
    """
    pages_with_host = repartition_for_text(pages).select(
        "page_id",
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
    )
    all_wrappers = induce_wrappers(pages_with_host)
    host_wrappers = all_wrappers.where(col("layout") == _ANY_LAYOUT).drop("layout")
    layout_wrappers = all_wrappers.where(
        col("layout") != _ANY_LAYOUT
    ).withColumnRenamed("wrapper", "own")

    @arrow_udf("long")
    def compute_layout(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(wrappers.layout_of, roots), pa.int64())
            for roots in _parse_pages(batches)
        )

    @arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _extract_text_batches(batches)

    joined = skew_join_groups(
        pages_with_host, host_wrappers, ["host"], "n_rows", "page_id"
    ).drop("n_rows")
    if layout_wrappers.isEmpty():
        joined = joined.withColumn("own", lit(None).cast("string"))
    else:
        pages_with_layout = joined.withColumn(
            "layout", compute_layout.asNondeterministic()("html")
        )
        joined = skew_join_groups(
            pages_with_layout, layout_wrappers, _GROUP_KEYS, "n_rows", "page_id", "left"
        )
    texts = joined.select(
        "page_id", "url", extract_text("own", "wrapper", "html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def induce_wrappers(pages_with_host: DataFrame) -> DataFrame:
    """Return a materialized table of each group's `host`, `layout`, `n_rows` and JSON `wrapper`.

    Only page summaries are shuffled. Their texts are counted before the shuffle and their trees
    are merged level by level, so no single task holds all of a large host's pages.
    """
    summaries = materialize(_distinct_summaries(pages_with_host), "page-summaries")
    groups = materialize(_build_layout_groups(summaries), "page-groups")
    exploded = summaries.drop("n_rows").withColumn(
        "layout", _explode_layout_with_fallback()
    )
    page_votes = skew_join_groups(
        exploded.drop("tree"), groups, _GROUP_KEYS, "n_pages", "digest"
    )
    groups = materialize(
        groups.join(_find_template_text_keys(page_votes), _GROUP_KEYS, "left"),
        "templates",
    )
    trees = skew_join_groups(
        exploded.drop("votes"), groups, _GROUP_KEYS, "n_pages", "digest"
    )
    trees = trees.withColumnsRenamed({"digest": "part", "n_pages": "n_parts"})
    max_group_size = groups.agg(F.max("n_pages")).first()[0] or 0
    n_levels = 1
    while _TREES_PER_MERGE**n_levels < max_group_size:
        n_levels += 1
    for level in range(n_levels):
        trees = _merge_level(trees, is_first=level == 0, is_last=level == n_levels - 1)
    return materialize(
        trees.select(*_GROUP_KEYS, "n_rows", col("tree").alias("wrapper")), "wrappers"
    )


def _distinct_summaries(pages_with_host: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarise_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for roots in _parse_pages(batches):
            summaries = map(wrappers.summarise, roots)
            yield pa.array(
                [(*fields, outline.to_json()) for *fields, outline in summaries],
                _SUMMARY_TYPE,
            )

    return (
        pages_with_host.select(
            "host", summarise_pages.asNondeterministic()("html").alias("page")
        )
        .groupBy("host", "page.digest")
        .agg(F.min("page").alias("page"), count("*").alias("n_rows"))
        .select("host", "n_rows", "page.*")
    )


def _explode_layout_with_fallback() -> Column:
    return explode(array("layout", lit(_ANY_LAYOUT)))


def _build_layout_groups(summaries: DataFrame) -> DataFrame:
    """Return a group per host, plus one per layout that has enough pages but not all its host's."""
    group_sizes = (
        summaries.select(
            "host", _explode_layout_with_fallback().alias("layout"), "n_rows"
        )
        .groupBy(_GROUP_KEYS)
        .agg(count("*").alias("n_pages"), F.sum("n_rows").alias("n_rows"))
    )
    hosts = group_sizes.where(col("layout") == _ANY_LAYOUT)
    layouts = group_sizes.where(col("n_pages") >= _MIN_PAGES_PER_LAYOUT)
    return hosts.unionByName(layouts.join(hosts, ["host", "n_pages"], "left_anti"))


def _find_template_text_keys(page_votes: DataFrame) -> DataFrame:
    """Return the keys of each group's template texts, using the rule in `wrappers.TemplateVote`."""
    vote_counts = (
        page_votes.select(*_GROUP_KEYS, explode("votes").alias("vote"))
        .groupBy(*_GROUP_KEYS, "vote.key")
        .agg(F.min("vote").alias("vote"), count("*").alias("n"))
        .select(*_GROUP_KEYS, "vote.*", "n")
    )
    recurring = materialize(vote_counts.where("n >= least"), "recurring-texts")
    anchors = recurring.where("key = anchor").selectExpr(
        *_GROUP_KEYS, "anchor", "n AS n_anchors"
    )
    return (
        skew_join_groups(
            recurring, anchors, [*_GROUP_KEYS, "anchor"], "n_anchors", "key"
        )
        .where("key != anchor")
        .where(col("n") >= wrappers.CONSTANT_FRACTION * col("n_anchors"))
        .groupBy(_GROUP_KEYS)
        .agg(collect_list("key").alias("constants"))
    )


def _merge_level(trees: DataFrame, is_first: bool, is_last: bool) -> DataFrame:
    """Run one level of each group's tree merge. The merge order depends only on the pages."""

    def merge_trees(table: pa.Table) -> pa.Table:
        constants = frozenset(table["constants"][0].as_py() or ())
        patterns = (
            Pattern.from_json(tree.as_py()) for tree in table.sort_by("place")["tree"]
        )
        if is_first:
            patterns = (
                wrappers.keep_constants(outline, constants) for outline in patterns
            )
        tree = wrappers.merge(patterns)
        if is_last:
            tree = wrappers.build_wrapper(tree, constants)
        return table[:1].drop_columns("tree").append_column("tree", [[tree.to_json()]])

    n_parts = ceil(col("n_parts") / _TREES_PER_MERGE)
    repartitioned = trees.withColumns(
        {"place": col("part"), "part": pmod("part", n_parts), "n_parts": n_parts}
    ).repartition(task_count(trees.sparkSession), *_GROUP_KEYS, "part")
    return repartitioned.groupBy(*_GROUP_KEYS, "part").applyInArrow(
        merge_trees, repartitioned.schema
    )


def _parse_pages(batches: Iterable[pa.Array]) -> Iterator[Iterator[dom.Node]]:
    for pages in iter_with_memory_cleanup(batches):
        for start, end in text_ranges(pages):
            yield map(dom.parse, pages[start:end].to_pylist())


def _extract_text_batches(
    batches: Iterable[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(maxsize=256)(Pattern.from_json)

    def extract_page_text(layout_json: str | None, host_json: str, html: str) -> str:
        return wrappers.main_text(
            load_wrapper(layout_json or host_json),
            dom.parse(html),
            load_wrapper(host_json).texts,
        )

    for columns in batches:
        for start, end in text_ranges(columns[-1]):
            yield pa.array(
                map(
                    extract_page_text,
                    *(column[start:end].to_pylist() for column in columns)
                )
            )
