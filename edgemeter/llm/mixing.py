"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, entropy balancing picks those
closest in relative entropy to one copy of every document. The rates are exp(tilt * size), capped at
the maximum number of copies, with one tilt per source. A downsampled source therefore drops long
documents first and keeps as many documents as possible, while an upsampled source repeats long
documents first.

The tilts minimize a convex dual, solved with Newton's method on a histogram of document sizes.
Tilts and targets are stored in DataFrames, so there is no limit on the number of sources.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.llm.corpus import (
    WORD_PATTERN,
    join_document_results,
    document_key,
    text,
    unique_column_name,
)
from edgemeter.operators.joins import join_lookup
from edgemeter.operators.ranking import with_row_number
from edgemeter.storage.scratch import materialize_as_parquet

_TOLERANCE = 1e-7
_STRATUM_KEYS = ("origin", "size", "rows")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked_sources = with_row_number(sources, "place", [], [F.asc_nulls_last("source")])
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_sources.select(
        "source", weights[(F.col("place") - 1) % len(pattern)].alias("weight")
    )


def build_mixture_plan(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute per-row copy counts so that source word counts are proportional to `weight`.

    The mixture has `share` times the words of `docs`. A source's target is capped at `max_copies`
    times its size, and the excess is redistributed to the others by weight. A source without a
    positive weight has a target of zero. Weights of a source listed more than once are summed.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `rate`, `copies` and `taken`
    (copies times size). `copies` is the rate, deterministically rounded up or down. Each source is
    within half its largest document of its target, unless there are duplicate rows.

    A null source is treated like any other, and null ids are allowed. Text with no words, including
    null, has size 0 and gets one copy. Texts are never truncated. Ties between equally sized
    documents are broken by hash; duplicate rows all count and get the same number of copies. Other
    columns are ignored. Empty input produces empty output.
    """
    return (
        _build_plan(docs, weights, share, max_copies)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "origin.source",
            "rate",
            "copies",
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Resample `docs` using the copy counts from `build_mixture_plan`, preserving all columns."""
    plan = materialize_as_parquet(
        _build_plan(docs, weights, share, max_copies).select("key", "copies")
    )
    plan_col = unique_column_name(docs, "plan")
    copies = F.array_repeat(F.lit(0), F.col(plan_col)["copies"])
    return (
        join_document_results(docs, plan, plan_col, key=_document_source_key())
        .withColumn(plan_col, F.explode(copies))
        .drop(plan_col)
    )


def _document_source_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _null_safe_source_key(source_col: str = "source") -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("source")).alias("origin")


def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise InvalidArgumentError("share must be at least 0 and max_copies at least 1")
    word_count = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize_as_parquet(
        docs.groupBy(_document_source_key().alias("key"), word_count.alias("size")).agg(
            F.count("*").alias("rows")
        )
    ).select("*", _null_safe_source_key("key.source"))
    strata = materialize_as_parquet(
        doc_sizes.groupBy(*_STRATUM_KEYS).agg(F.count("*").alias("documents"))
    )
    sources = _solve_tilts(
        strata, _compute_source_targets(strata, weights, share, max_copies), max_copies
    )
    stratum_rates = join_lookup(strata, sources, "origin").select(
        *strata.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    return _with_copy_counts(
        join_lookup(
            doc_sizes,
            materialize_as_parquet(_with_rounding(stratum_rates)),
            *_STRATUM_KEYS,
        )
    )


def _total_words() -> Column:
    return F.col("documents") * F.col("rows") * F.col("size")


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `target`, and `longest` and `shortest` nonzero size per `origin`."""
    positive_weights = weights.filter(F.col("weight") > 0).groupBy(
        _null_safe_source_key()
    )
    sources = materialize_as_parquet(
        strata.groupBy("origin")
        .agg(
            F.sum(_total_words()).alias("source_size"),
            F.max("size").alias("longest"),
            F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        )
        .join(
            positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    max_words = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words, uncapped_weight = sources.select(
            F.sum(
                F.col("source_size") * share - F.when(is_capped, max_words).otherwise(0)
            ),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_words / uncapped_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = remaining_words / uncapped_weight


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") == 0, 1.0).otherwise(capped_rate)


def _solve_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for the `tilt` at which each source's expected word count meets its target.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    Newton steps use the log of the expected word count, which is nearly linear. `low` and `high`
    bracket the solution, and a step outside the bracket falls back to their geometric midpoint.
    """
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    log_ratio = F.log(F.try_divide(target, "source_size"))
    bounds = (F.try_divide(log_ratio, "longest"), log_ratio / F.col("shortest"))
    is_zero_target = target == 0
    is_capped = target >= F.col("source_size") * max_copies
    initial_tilt = (
        F.when(is_zero_target, -float("inf"))
        .when(is_capped, float("inf"))
        .otherwise(bounds[0])
    )
    source_cols = ("origin", "source_size", "target")
    sources = targets.select(
        *source_cols,
        initial_tilt.alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(max_copies)
    expected = F.col("expected")
    curvature = F.when(rate < max_copies, rate * _total_words() * F.col("size"))
    newton_tilt = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "curvature"
    )
    midpoint = F.signum(high) * F.sqrt(low * high)
    while True:
        sources = materialize_as_parquet(
            join_lookup(strata, sources, "origin")
            .groupBy(*source_cols, "tilt", "low", "high")
            .agg(
                F.sum(rate * _total_words()).alias("expected"),
                F.sum(curvature).alias("curvature"),
            )
            .withColumns(
                {
                    "solved": F.abs(expected - target) <= target * _TOLERANCE,
                    "low": F.when(expected < target, tilt).otherwise(low),
                    "high": F.when(expected > target, tilt).otherwise(high),
                }
            )
            .withColumn(
                "tilt",
                F.when(F.col("solved"), tilt)
                .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
                .otherwise(midpoint),
            )
            .select(*source_cols, "tilt", "low", "high", "solved")
        )
        if sources.filter(~F.col("solved")).isEmpty():
            return sources


def _with_rounding(strata: DataFrame) -> DataFrame:
    """Add `rounded_up`, the number of documents in each stratum whose rate is rounded up.

    Each stratum's rounding error, in words, carries over to the next in descending size order. A
    source with n words has fewer than sqrt(2n) distinct sizes, so its strata fit in one task.
    """

    def diffuse_rounding_error(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("rows", "descending")])
        columns = (
            group[name].to_pylist() for name in ("documents", "rate", "size", "rows")
        )
        residual, counts = 0.0, []
        for num_docs, rate, size, num_rows in zip(*columns):
            residual += rate % 1 * num_docs * size * num_rows
            counts.append(
                min(max(round(residual / (size * num_rows)), 0), num_docs)
                if rate % 1
                else 0
            )
            residual -= counts[-1] * size * num_rows
        return group.append_column("rounded_up", pa.array(counts, pa.int64()))

    schema = strata.withColumn(
        "rounded_up", F.lit(None).cast("long")
    ).schema.toNullable()
    return strata.groupBy("origin").applyInArrow(diffuse_rounding_error, schema)


def _with_copy_counts(docs: DataFrame) -> DataFrame:
    """Add `copies`, rounding up the first `rounded_up` documents of each stratum in hash order."""
    hash_order = [F.xxhash64("key"), "key"]
    is_rounded_up = F.col("place") <= F.col("rounded_up")
    copies = (F.floor("rate") + is_rounded_up.cast("int")).cast("int")
    return with_row_number(docs, "place", _STRATUM_KEYS, hash_order).withColumn(
        "copies", copies
    )
