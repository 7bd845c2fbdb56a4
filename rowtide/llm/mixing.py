"""Mix sources to target weights with hash-threshold histograms, using only built-in DataFrame functions.

Each source reaches its target through zero or more full passes plus one partial pass. The partial pass samples
the documents whose hash (the ``draw`` column) is below a threshold. To find the threshold, word counts are
aggregated by source and hash prefix, and only the bucket that exhausts the budget is refined with a longer
prefix, down to a single document. Documents are then filtered by the threshold, which avoids sorting them.

The hash does not depend on the budget, so mixes are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.texts import WORD_PATTERN, doc_id, text_bytes, row_struct
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

# Hash bits still unresolved before the first histogram and after each one. The first two histograms have 4,096
# buckets per source; the last has one bucket per document in the remaining 1/2^24 of the hash range.
_UNRESOLVED_BITS = (62, 50, 38, 0)


def cyclic_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(map(float, weights)))[source_index % len(weights)]


def listed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    shares: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row and ``share``.

    Sizes are word counts. A share is a budget expressed as a multiple of the corpus size. It is allocated by
    ``weight``, an expression evaluated on one row per ``source`` with its ``source_size``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight. Each
    source ends up within half a document of its target.

    A null source is treated as its own source, and a null text has size 0. Sources with no words or no positive
    weight contribute nothing. Rows with the same id and text are all counted and get the same number of copies,
    so they act as one document at the threshold. The result is independent of partitioning. Empty input produces
    an empty result.
    """
    sizes = _compute_doc_sizes(docs, seed)
    plan = _with_copies(
        sizes, _compute_sampling_thresholds(sizes, weight, shares, max_repeats), sizes
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "share", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows of the mix described by ``plan_mix``, each repeated ``copies`` times."""
    sizes = _compute_doc_sizes(docs, seed)
    rows = docs.select(row_struct(), _source_column(), _sampling_hash(seed))
    with_copies = _with_copies(
        rows, _compute_sampling_thresholds(sizes, weight, [share], max_repeats), sizes
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), text_bytes()), 64 - _UNRESOLVED_BITS[0]
    ).alias("draw")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("long")
    return materialize(
        docs.select(
            doc_id(), _source_column(), size.alias("size"), _sampling_hash(seed)
        )
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, shares: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their caps in ascending order of cap / weight. Each source yields a candidate level (words per
    unit of weight) by assuming that all preceding sources are capped. The true level is the maximum candidate.
    """
    if max_repeats < 1 or not shares or min(shares) < 0:
        raise ValueError(
            "a mix needs at least one share, none of them negative, and max_repeats of 1 or more"
        )
    share_window = Window.partitionBy("share")
    ordered_window = share_window.orderBy(F.try_divide("cap", "weight"), "source")
    capped_words = F.zeroifnull(
        F.sum("cap").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = F.sum("weight").over(
        share_window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("source"))
    )
    budget = F.col("share") * F.sum("source_size").over(share_window)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap", F.expr(f"if(weight > 0, double(source_size * {max_repeats}), 0D)")
        )
        .withColumn("share", F.explode(F.lit(sorted(set(map(float, shares))))))
        .withColumn(
            "level", F.zeroifnull(F.try_divide(budget - capped_words, uncapped_weight))
        )
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(share_window)),
        )
        .select("source", "share", "source_size", "target")
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, weight: Column, shares: Sequence[float], max_repeats: int
) -> DataFrame:
    """Return each source's ``budgets``: the number of full ``passes`` and the partial pass's hash ``threshold``."""
    targets = materialize(
        _compute_source_targets(sizes, weight, shares, max_repeats).selectExpr(
            "*",
            "int(bigint(rint(target)) div greatest(source_size, 1)) AS passes",
            "bigint(rint(target)) % greatest(source_size, 1) AS missing",
        )
    )
    boundaries = targets.filter("missing > 0").selectExpr(
        "source", "share", "missing", "0L AS bucket"
    )
    for coarse_shift, fine_shift in pairwise(_UNRESOLVED_BITS):
        boundaries = _refine_boundaries(
            sizes, _group_budgets_by_source(boundaries), coarse_shift, fine_shift
        )
    # Include the boundary document if that brings the total closer to the target.
    thresholds = boundaries.selectExpr(
        "source", "share", "bucket + int(2 * missing >= words) AS threshold"
    )
    budgets = lookup_join(
        targets.drop("missing"), thresholds, ["source", "share"], null_safe=True
    )
    return _group_budgets_by_source(budgets.fillna(0, "threshold"))


def _refine_boundaries(
    sizes: DataFrame, boundaries: DataFrame, coarse_shift: int, fine_shift: int
) -> DataFrame:
    """Split each boundary bucket and find the sub-bucket where the running word count first exceeds ``missing``."""
    running_total = F.sum("words").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    return (
        _with_budgets(sizes, boundaries, sizes)
        .filter(F.shiftright("draw", coarse_shift) == F.col("bucket"))
        .groupBy(
            "source",
            "share",
            "missing",
            F.shiftright("draw", fine_shift).alias("bucket"),
        )
        .agg(F.sum("size").alias("words"))
        .withColumn("missing", F.col("missing") - running_total + F.col("words"))
        .filter("missing >= 0 AND missing < words")
    )


def _group_budgets_by_source(budgets: DataFrame) -> DataFrame:
    """Materialize one row per source, so that Spark knows the table's size and broadcasts it only if it is small."""
    budget = F.struct(*budgets.drop("source").columns)
    return materialize(
        budgets.groupBy("source")
        .agg(F.collect_list(budget).alias("budgets"))
        .hint("rebalance")
    )


def _with_budgets(
    df: DataFrame, source_budgets: DataFrame, sizes: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df, source_budgets, ["source"], "inner", sample=sizes, null_safe=True
    )
    return joined.select(*df.columns, F.inline("budgets"))


def _with_copies(df: DataFrame, thresholds: DataFrame, sizes: DataFrame) -> DataFrame:
    return _with_budgets(df, thresholds, sizes).withColumn(
        "copies", F.expr("passes + int(draw < threshold)")
    )
