"""Exact and near-duplicate line removal with a deletion-neighbourhood join, using only built-ins.

Two lines are within k edits if and only if they share a variant with k gaps, formed by deleting
zero or one character at each gap. A variant's key includes its gap positions. All lines with the
same key are therefore within k edits of each other, so each is compared only with the earliest
line instead of pairwise.

A line has far too many variants to shuffle, and nearly all have no match. Gaps therefore start
wide, representing all variants whose deletions fall inside them, and only those whose key is shared
with another line are refined, down to single characters. This pruning never drops a match.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.llm.corpus import (
    join_document_results,
    document_key,
    let,
    text,
    unique_column_name,
)
from edgemeter.operators.joins import broadcast_if_small, join_lookup, join_salted
from edgemeter.storage.scratch import materialize_as_parquet

_PARTS_PER_GAP = 16
_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return each line that `with_unique_lines` removes, paired with the earlier line it matches.

    The match is the first exact copy if there is one, otherwise the earliest line within
    `max_edits`. Returns `doc_id`, `line_no`, `first_doc_id`, `first_line_no` and the edit distance
    `edits`. Line numbers are zero-based.
    """
    earliest_match = F.min(F.struct("first", "edits")).alias("earliest")
    return (
        _find_duplicate_pairs(docs, max_edits)
        .groupBy("place")
        .agg(earliest_match)
        .select(
            "place.key.doc_id",
            "place.line_no",
            F.col("earliest.first.key.doc_id").alias("first_doc_id"),
            F.col("earliest.first.line_no").alias("first_line_no"),
            "earliest.edits",
        )
    )


def with_unique_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from `text` every line that is within `max_edits` character edits of an earlier line.

    Lines are ordered by document id (nulls last), then line number. An earlier line counts even if
    it is itself removed. Different texts with the same id are ordered by hash; duplicate rows are
    treated as one document and get the same result. Lines are split on line feeds and may have any
    length. Blank lines are always kept. Near-duplicate matching cost grows steeply with `max_edits`.

    Adds `n_lines` and `n_removed`. Null or empty text has zero lines and is returned as an empty
    string. Text with all its lines removed is also returned empty. Other columns are preserved
    unless they share a name with an output column. Empty input produces empty output.
    """
    removals = (
        _find_duplicate_pairs(docs, max_edits)
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.collect_set("place.line_no").alias("line_nos"))
    )
    removal_col = unique_column_name(docs, "removal")
    removed_line_nos = F.coalesce(
        F.col(removal_col)["line_nos"], F.array().cast("array<int>")
    )

    def join_kept_lines(lines: Column) -> Column:
        line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    newline_count = F.octet_length(text()) - F.octet_length(
        F.replace(text(), F.lit("\n"))
    )
    outputs = {
        "text": F.when(
            F.size(removed_line_nos) > 0, let(_lines(), join_kept_lines)
        ).otherwise(text()),
        "n_lines": F.when(text() == "", 0).otherwise(newline_count + 1).cast("long"),
        "n_removed": F.size(removed_line_nos).cast("long"),
    }
    return (
        join_document_results(
            docs, materialize_as_parquet(removals), removal_col, "left"
        )
        .withColumns(outputs)
        .drop(removal_col)
    )


def _lines() -> Column:
    return F.split(text(), "\n")


def _find_duplicate_pairs(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each duplicate's position (`place`), an earlier match's (`first`), and `edits`."""
    if max_edits < 0:
        raise InvalidArgumentError("max_edits must not be negative")
    docs = docs.select("doc_id", "text")
    variant_keys = F.array(*(_variant_key(gaps) for gaps in _initial_gaps(max_edits)))
    occurrences = materialize_as_parquet(
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(_lines()).alias("line_no", "line"))
        .filter(F.col("line").rlike(_NON_BLANK_PATTERN))
        .withColumn("length", F.length("line"))
        .select(
            F.struct("key", "line_no").alias("place"),
            F.unhex(F.md5("line")).alias("digest"),
            variant_keys.alias("variants"),
        )
    )
    distinct_lines = materialize_as_parquet(
        occurrences.groupBy("digest", "variants").agg(
            F.min("place").alias("first"), F.count("*").alias("count")
        )
    )
    duplicated_lines = distinct_lines.filter(F.col("count") > 1).select(
        "digest", "first"
    )
    exact_pairs = (
        join_salted(occurrences, duplicated_lines, "digest")
        .filter(F.col("place") != F.col("first"))
        .select("place", "first", F.lit(0).alias("edits"))
    )
    if max_edits == 0:
        return exact_pairs
    variants = distinct_lines.select(
        F.col("first").alias("place"),
        F.posexplode("variants").alias("shape", "variant"),
    )
    return exact_pairs.unionByName(
        _find_near_duplicate_pairs(docs, _filter_shared_variants(variants), max_edits)
    )


def _find_near_duplicate_pairs(
    docs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Refine the gaps shared by distinct lines to single characters, then verify the matches."""
    candidates_by_doc = candidates.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list(F.struct("place", "shape")).alias("lines")
    )

    def attach_line_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted.lines",
            lambda entry: entry.withField("line", doc_lines[entry["place"]["line_no"]]),
        )

    lines = materialize_as_parquet(
        join_document_results(docs, materialize_as_parquet(candidates_by_doc), "wanted")
        .select(F.inline(let(_lines(), attach_line_text)))
        .groupBy("place", "line")
        .agg(F.collect_set("shape").alias("shapes"))
        .withColumns(
            {"length": F.length("line"), "number": F.monotonically_increasing_id()}
        )
    )
    line_texts = lines.select("number", "line", "length").hint("merge")
    initial_gaps = F.array(*(F.array(*gaps) for gaps in _initial_gaps(max_edits)))
    variants = lines.select(
        "number",
        F.explode(F.transform("shapes", lambda shape: initial_gaps[shape])).alias(
            "gaps"
        ),
    )
    gaps = [F.col("gaps")[index] for index in range(max_edits)]
    width = max(
        (lines.select(F.max("length")).first()[0] or 0) // (max_edits + 1) + 2, 2
    )
    while width > 1:
        refined = _refine_gaps(variants.join(line_texts, "number"), max_edits)
        variants = _filter_shared_variants(
            materialize_as_parquet(
                refined.select("number", "gaps", _variant_key(gaps).alias("variant"))
            )
        )
        width = -(-width // _PARTS_PER_GAP)
    return _verify_candidates(variants, lines, max_edits)


def _verify_candidates(
    variants: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Compare each line with the earliest line for each of its variant keys.

    Spark's Levenshtein distance is slow on long lines, so it runs only on the substring from the
    first gap to the last, after checking that the prefix and suffix match.
    """
    gaps = [F.col("gaps")[index] for index in range(max_edits)]
    margins = F.struct(
        gaps[0]["start"].alias("head"),
        (_alignment_length(gaps) - gaps[-1]["start"] - 1).alias("tail"),
    )
    positions = broadcast_if_small(lines.select("number", "place", "length"))
    variant_positions = variants.join(positions, "number").select(
        "variant", "place", margins.alias("margins")
    )
    first_positions = materialize_as_parquet(
        variant_positions.groupBy("variant").agg(F.min("place").alias("first"))
    )
    pairs = (
        join_lookup(variant_positions, first_positions, "variant")
        .filter(F.col("place") != F.col("first"))
        .groupBy("place", "first")
        .agg(F.min("margins").alias("margins"))
        .join(lines, "place")
    )
    first_lines = lines.select(
        F.col("place").alias("first"), F.col("line").alias("first_line")
    )
    prefix_len = F.col("margins.head")
    suffix_len = F.col("margins.tail")
    line_cols = ("line", "first_line")
    affixes = [
        F.concat(F.left(line, prefix_len), F.right(line, suffix_len))
        for line in line_cols
    ]
    edit_spans = [
        F.substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        for line in line_cols
    ]
    return (
        join_salted(pairs, first_lines, "first")
        .filter(affixes[0] == affixes[1])
        .select("place", "first", F.levenshtein(*edit_spans, max_edits).alias("edits"))
        .filter(F.col("edits") >= 0)
    )


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Return the rows whose `variant` occurs more than once."""
    shared_keys = (
        variants.groupBy("variant").count().filter(F.col("count") > 1).select("variant")
    )
    return join_lookup(variants, materialize_as_parquet(shared_keys), "variant")


def _make_gap(start: Column, width: Column, missing: Column) -> Column:
    """Build a gap: a range of positions in the alignment of two lines that contains one edit.

    `missing` is 1 if this line has no character at the edited position, and 0 otherwise.
    """
    return F.struct(
        start.alias("start"), width.alias("width"), missing.alias("missing")
    )


def _initial_gaps(max_edits: int) -> list[list[Column]]:
    """List all assignments of edits to `max_edits + 1` segments, so at least one stays unedited."""
    shapes = []
    for missing_flags in product((0, 1), repeat=max_edits):
        width = F.ceil((F.col("length") + sum(missing_flags)) / (max_edits + 1)).cast(
            "int"
        )
        for segments in combinations_with_replacement(range(max_edits + 1), max_edits):
            shapes.append(
                [
                    _make_gap(width * i, width, F.lit(flag))
                    for i, flag in zip(segments, missing_flags)
                ]
            )
    return shapes


def _refine_gaps(variants: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into all order-preserving combinations of narrower `gaps`."""
    gaps = [F.col("gaps")[index] for index in range(max_edits)]
    width = F.ceil(gaps[0]["width"] / _PARTS_PER_GAP).cast("int")
    starts = [F.col(f"start_{index}") for index in range(max_edits)]
    for index, gap in enumerate(gaps):
        candidate_starts = F.sequence(
            gap["start"], gap["start"] + gap["width"] - 1, width
        )
        variants = variants.withColumn(f"start_{index}", F.explode(candidate_starts))
        if index:
            variants = variants.filter(starts[index - 1] < starts[index] + width - 1)
    refined_gaps = (
        _make_gap(start, width, gap["missing"]) for start, gap in zip(starts, gaps)
    )
    return variants.filter(starts[-1] < _alignment_length(gaps)).withColumn(
        "gaps", F.array(*refined_gaps)
    )


def _alignment_length(gaps: list[Column]) -> Column:
    """Return the alignment length: the line length plus its missing characters."""
    return F.col("length") + sum(gap["missing"] for gap in gaps)


def _variant_key(gaps: list[Column]) -> Column:
    """Hash the gap positions and the substrings of `line` around them."""

    def extract_segment(start: Column, end: Column, num_missing: Column) -> Column:
        # Taking a substring reads the whole line, even if the substring is empty.
        return F.when(
            start < end, F.substr("line", start - num_missing + 1, end - start)
        )

    key_parts, position, num_missing = [_alignment_length(gaps)], F.lit(0), F.lit(0)
    for gap in gaps:
        key_parts += [
            extract_segment(position, gap["start"], num_missing),
            gap["start"],
        ]
        position, num_missing = (
            gap["start"] + gap["width"],
            num_missing + gap["missing"],
        )
    return F.xxhash64(
        *key_parts, extract_segment(position, _alignment_length(gaps), num_missing)
    )
