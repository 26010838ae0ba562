"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut into chunks where its content says so, and every distinct chunk gets an identifier
that is verified against its characters. Two texts are then equal exactly if their recipes, the
ordered lists of these identifiers, are. Text crosses one shuffle, as chunks that each task has
deduplicated; everything after that moves recipes of about a hundredth of the size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.llm.corpus import document_key, select_kept_rows, let, text
from edgemeter.operators.joins import join_lookup
from edgemeter.storage.scratch import materialize_as_parquet

# Every run of white space other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = (
    r"[\x20\x09-\x0D](?:(?<!\x20)[\x20\x09-\x0D]*|[\x20\x09-\x0D]+)"
)
# Up to and including the next sentence mark, or 256 characters if there is none so soon.
_PHRASE_PATTERN = r"(?s)[^.!?]{1,255}+.?|."
_PHRASES_PER_CHUNK = 8
_MAX_PHRASES_PER_CHUNK = 256


def normalize_whitespace(value: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(value, _IRREGULAR_WHITESPACE_PATTERN, " ")


def split_into_chunks(value: Column) -> Column:
    """Cut a text after each phrase whose hash says so. The empty text is one empty chunk."""

    def cut(phrases: Column) -> Column:
        def end_if_boundary(phrase: Column, index: Column) -> Column:
            by_content = F.pmod(F.xxhash64(phrase), F.lit(_PHRASES_PER_CHUNK)) == 0
            return F.when(
                by_content | ((index + 1) % _MAX_PHRASES_PER_CHUNK == 0), index + 1
            )

        def between(starts: Column) -> Column:
            def chunk(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(starts, index + 1), F.size(phrases))
                return F.array_join(F.slice(phrases, start + 1, end - start), "")

            return F.transform(starts, chunk)

        inner = F.filter(
            F.transform(phrases, end_if_boundary), lambda end: end < F.size(phrases)
        )
        return let(F.array_prepend(inner, 0), between)

    return let(F.regexp_extract_all(value, F.lit(_PHRASE_PATTERN), 0), cut)


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Say for every row which row with an equal text stays. Runs of white space count as a space.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of the normalized text. The
    smallest id of a group stays, and a null id only if the group has no other. Of repeated rows all
    count and one is kept. Null and empty texts are one group. Texts of any length are compared
    whole, and the result is the same for any `chunk_hash`, however often it collides. Other
    columns are ignored, and no rows give no rows.
    """
    repeat = F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("repeat")
    return (
        _compute_dedup_decisions(docs, chunk_hash)
        .select("*", repeat)
        .select(
            "key.doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("kept") & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows that `exact_copies` keeps, with all their columns and their texts as they were."""
    return select_kept_rows(docs, _compute_dedup_decisions(docs, F.xxhash64))


def _compute_dedup_decisions(
    docs: DataFrame, chunk_hash: Callable[[str], Column]
) -> DataFrame:
    recipes = materialize_as_parquet(_compute_chunk_signatures(docs, chunk_hash))
    groups = recipes.groupBy("recipe").agg(
        F.min("key").alias("first"), F.sum("rows").alias("group_size")
    )
    copied = materialize_as_parquet(groups.filter(F.col("group_size") > 1))
    return join_lookup(recipes, copied, "recipe", how="left").withColumns(
        {
            "first": F.coalesce("first", "key"),
            "group_size": F.coalesce("group_size", "rows"),
            "kept": F.col("first").isNull() | (F.col("first") == F.col("key")),
        }
    )


def _compute_chunk_signatures(
    docs: DataFrame, chunk_hash: Callable[[str], Column]
) -> DataFrame:
    """Per document `key`: its `recipe`, its number of `rows` and `text_sha256`."""
    occurrences = (
        docs.select(
            document_key().alias("key"), normalize_whitespace(text()).alias("text")
        )
        .withColumn("text_sha256", F.sha2("text", 256))
        .select(
            "key",
            "text_sha256",
            F.posexplode(split_into_chunks(F.col("text"))).alias("place", "chunk"),
        )
        .withColumn("hash", chunk_hash("chunk"))
    )
    identifier = F.struct(
        "hash", F.coalesce("variant", F.lit(1)).alias("variant")
    ).alias("id")
    is_first = F.col("place") == 0
    return (
        join_lookup(
            occurrences,
            _resolve_hash_collisions(occurrences),
            "hash",
            "chunk",
            how="left",
        )
        .select(
            "key",
            "place",
            identifier,
            F.when(is_first, F.col("text_sha256")).alias("digest"),
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "id")))["id"].alias("recipe"),
            F.count_if(is_first).alias("rows"),
            F.max("digest").alias("text_sha256"),
        )
    )


def _resolve_hash_collisions(occurrences: DataFrame) -> DataFrame:
    """Number the different chunks that share a hash. Hash and `variant` identify a chunk."""
    dictionary = occurrences.select("hash", "chunk").distinct()
    clashes = materialize_as_parquet(
        dictionary.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    if clashes.isEmpty():
        return dictionary.limit(0).withColumn("variant", F.lit(1))
    clashing = (
        join_lookup(occurrences, clashes, "hash").select("hash", "chunk").distinct()
    )
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    return materialize_as_parquet(clashing.withColumn("variant", variant))
