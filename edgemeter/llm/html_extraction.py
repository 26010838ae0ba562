"""Main-text extraction by inferring each host's template from equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens
generated by the same part of a template have matching counts on each page, so they share an
occurrence vector. The template consists of the large, frequent classes of such tokens that are
consistently ordered and properly nested. All other text fills the template's slots, and the slot
with the most text across all pages is the article. Elements marked up as navigation, ads or
comments are excluded even if their text varies.

Vectors are compared by hash checksums, which are partially aggregated within each task. Pages are
never collected per host, and the HTML is shuffled only if the templates are too large to broadcast.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.batches import apply_elementwise, apply_to_slices
from edgemeter.llm.corpus import text, unique_column_name
from edgemeter.llm.html_page import Block, Element, parse_page
from edgemeter.llm.html_slots import Template, compute_class_nesting, extract_main_text
from edgemeter.operators.joins import join_lookup
from edgemeter.storage.scratch import materialize_as_parquet

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_TOKEN_ENTRY_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "owner": pa.int64(),
        "place": pa.int32(),
        "count": pa.int32(),
        "chars": pa.int64(),
    }
)
_PAGE_TOKENS_TYPE = pa.struct(
    {"sequence": pa.list_(pa.int64()), "entries": pa.list_(_TOKEN_ENTRY_TYPE)}
)
_NESTING_TYPE = pa.list_(
    pa.struct({"first": pa.int64(), "parent": pa.int64(), "valid": pa.bool_()})
)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_support: float = 0.1
) -> DataFrame:
    """Return a JSON `template` for each `host` where one can be inferred.

    An equivalence class qualifies if it has at least two tokens, including a tag, and occurs on at
    least `min_pages` distinct pages and a `min_support` fraction of the host's pages. This bounds a
    template at 1 / `min_support` times the tokens of an average page. Duplicate pages count once,
    and pages without a host are ignored.
    """
    tokens = apply_elementwise(
        _tokenize_page, F.make_valid_utf8(text("html")), _PAGE_TOKENS_TYPE
    ).alias("tokens")
    tokenized = materialize_as_parquet(
        pages.select(_extract_host().alias("host"), "html")
        .filter(F.col("host") != "")
        .select("host", tokens)
        .select("host", "tokens.*")
        .distinct()
    )
    classes = materialize_as_parquet(
        _find_equivalence_classes(tokenized, min_pages, min_support)
    )
    candidates = classes.groupBy("host").agg(F.collect_list("tokens").alias("classes"))
    nesting = apply_elementwise(
        lambda page: compute_class_nesting(page["sequence"], page["classes"]),
        F.struct("sequence", "classes"),
        _NESTING_TYPE,
    )
    valid_classes = (
        join_lookup(tokenized, materialize_as_parquet(candidates), "host")
        .select("host", F.inline(nesting))
        .groupBy("host", "first")
        .agg(F.min("parent").alias("parent"), F.bool_and("valid").alias("valid"))
        .filter("valid")
    )
    class_struct = F.struct("tokens", "owners", "chars", "is_record", "parent")
    return (
        classes.withColumn("first", F.col("tokens")[0])
        .join(valid_classes, ["host", "first"])
        .groupBy("host")
        .agg(F.to_json(F.sort_array(F.collect_list(class_struct))).alias("template"))
    )


def with_main_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add the main `text` of each page's full `html`, and its length `n_chars` in code points.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined by a blank line. If omitted, `templates` are inferred from `pages`. When `url` is null or
    the host has no template, extraction uses only the page's own markup. Ties go to the first slot.
    Null or empty HTML yields empty text, and there is no limit on length or nesting depth.
    Duplicate rows get the same text. Other columns pass through unchanged, including nulls, unless
    an output column overwrites them. Empty input returns an empty DataFrame.
    """
    templates = (
        materialize_as_parquet(infer_templates(pages))
        if templates is None
        else templates
    )
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    lookup = templates.select(
        F.col("host").alias(host_col), F.col("template").alias(template_col)
    )
    html_and_template = F.array(
        F.make_valid_utf8(text("html")), F.coalesce(template_col, F.lit("[]"))
    )
    return (
        join_lookup(
            pages.withColumn(host_col, _extract_host()), lookup, host_col, how="left"
        )
        .withColumn(
            "text", apply_to_slices(_extract_main_texts, html_and_template, pa.string())
        )
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(host_col, template_col)
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(text("url"), _HOST_PATTERN, 1))


def _find_equivalence_classes(
    tokenized: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    """Return each class's `tokens`, ordered by mean position, and their mean `chars` per page."""
    host_page_counts = materialize_as_parquet(
        tokenized.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    occurrence_vectors = (
        tokenized.select("host", F.xxhash64("sequence").alias("page"), "entries")
        .select("host", "page", F.inline("entries"))
        .groupBy("host", "token", "owner")
        .agg(
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
            *(F.sum(name).alias(name) for name in ("count", "place", "chars")),
        )
        .filter(F.col("pages") >= min_pages)
    )
    member = F.struct(
        "place", "token", "owner", (F.col("chars") / F.col("pages")).alias("chars")
    )
    return (
        join_lookup(occurrence_vectors, host_page_counts, "host")
        .filter(F.col("pages") >= F.col("host_pages") * min_support)
        .groupBy("host", "vector", "pages", "count")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.count_if(F.col("owner").isNull()).alias("tags"),
        )
        .filter((F.size("members") > 1) & (F.col("tags") > 0))
        .select(
            "host",
            F.col("members.token").alias("tokens"),
            F.col("members.owner").alias("owners"),
            F.col("members.chars").alias("chars"),
            ((F.col("count") > F.col("pages")) & (F.col("tags") > 2)).alias(
                "is_record"
            ),
        )
    )


def _tokenize_page(html: str) -> tuple[list[int], list[tuple]]:
    """Return a page's token sequence and a statistics entry for each distinct token.

    A text token's `owner` is the token of its parent element. An element's character count is the
    sum over its direct child text blocks.
    """
    sequence, entries = [], {}
    for position, item in enumerate(parse_page(html)):
        token = item.token if isinstance(item, Block | Element) else item
        owner = item.parent.token if isinstance(item, Block) else None
        sequence.append(token)
        entry = entries.setdefault(token, [token, owner, position, 0, 0])
        entry[3] += 1
        if owner is not None:
            entry[4] += item.chars
            entries[owner][4] += item.chars
    return sequence, list(map(tuple, entries.values()))


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    rows = pages.to_pylist()
    templates = {
        template_json: Template(template_json)
        for template_json in {template_json for _, template_json in rows}
    }
    texts = [
        extract_main_text(parse_page(html), templates[template_json])
        for html, template_json in rows
    ]
    return pa.array(texts, pa.string())
