"""Mix sources to target weights with exact word counts, using only built-in Spark functions.

Each source's documents get a deterministic pseudo-random order from a hash of their id. The source is repeated
for as many full epochs as its word budget allows, and the remaining words are sampled in that order. Running
totals are computed per hash range, so no source has to be processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.corpus import (
    WORD_PATTERN,
    hash_join_key,
    deduplicate_by_doc_id,
    join_skewed,
    text_or_empty,
    restore_with_results,
    with_running_total,
)
from wattloom.session import staged

# Bounds on the target number of documents per hash range. Each task processes a few ranges.
_SMALLEST_RANGE, _LARGEST_RANGE = 1_000, 1_000_000


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    partitioned = staged(
        sources.withColumns({"range": F.spark_partition_id(), "one": F.lit(1)})
    )
    ranked = with_running_total(partitioned, "one", [order])
    return ranked.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("before") % len(weights)].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `source`, `size` in words, `source_size`, source `target` and number of words `taken`.

    The budget, `share` times the total word count, is allocated to sources in proportion to `weight`. Each target
    is capped at `max_epochs` times the source's size, and the excess is redistributed by weight. The number of
    words sampled from a source, including repeats, is exactly its target rounded to an integer.

    Null is treated as a regular source, and a source without a positive weight has a target of 0. Null or empty
    text has size 0. Hash ties are broken by id. Rows with a null id are dropped, duplicate rows count
    once, other columns are ignored, and empty input returns an empty result.
    """
    size = F.col("size")
    sampled_words = F.col("epochs") * size + F.least(
        F.greatest("wanted", F.lit(0)), size
    )
    plan = _build_plan(deduplicate_by_doc_id(docs), weights, share, max_epochs, seed)
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per document and zero-based `epoch` that samples it.

    In the one row per source where the budget runs out, `text` is truncated after the last sampled word.
    Other columns pass through; an existing `epoch` column is replaced. Each document's hash only needs to be
    compared with its source's cutoff, so texts are joined to one row per source instead of the full plan.
    """
    docs = deduplicate_by_doc_id(docs)
    cutoff_docs = _build_plan(docs, weights, share, max_epochs, seed).filter(
        "wanted >= 0 AND wanted < size"
    )
    cutoffs = staged(
        cutoff_docs.select(
            "source_key",
            "n_docs",
            "epochs",
            "wanted",
            F.struct("key", "doc_id").alias("cut"),
        )
    )

    sort_key, cutoff, epochs, epoch = map(F.col, ("place", "cut", "epochs", "epoch"))
    sort_expr = F.struct(_random_key(seed).alias("key"), "doc_id").alias("place")
    nonempty = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.struct("*").alias("doc"), _source_key(), sort_expr
    )
    n_copies = epochs + (
        (sort_key < cutoff) | (sort_key == cutoff) & (F.col("wanted") > 0)
    ).cast("int")
    sampled = join_skewed(nonempty, cutoffs, "source_key", "n_docs").filter(
        n_copies > 0
    )
    copies = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies.cast("int") - 1))
    )
    text = F.col("doc.text")
    text = F.when(
        (sort_key == cutoff) & (epoch == epochs),
        _truncate_to_words(text, F.col("wanted")),
    ).otherwise(text)
    return restore_with_results(copies, "doc", {"text": text, "epoch": epoch})


def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return each document with its source's full `epochs` and the partial epoch's budget left before it (`wanted`)."""
    source_key = _source_key()
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = staged(docs.select("doc_id", "source", size.alias("size"))).select(
        "*", source_key
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = staged(
        sources.join(weights, "source_key", "left").fillna({"weight": 0.0})
    )
    n_words, n_docs = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("n_docs")).first()
    )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs_per_range = min(
        max(n_docs // (4 * n_partitions), _SMALLEST_RANGE), _LARGEST_RANGE
    )
    key = _random_key(seed)
    keyed = join_skewed(doc_sizes, sources, "source_key", "n_docs").withColumns(
        {
            "target": _target_word_count(
                sources, share * n_words, F.col("source_size") * float(max_epochs)
            ),
            "key": key,
            "range": F.floor(key * F.ceil(F.col("n_docs") / docs_per_range)),
        }
    )
    running_totals = with_running_total(keyed, "size", ["key", "doc_id"], "source_key")

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", budget, epoch_size)
    remaining_words = budget % epoch_size - F.col("before")
    return running_totals.withColumns({"epochs": epochs, "wanted": remaining_words})


def _source_key() -> Column:
    """Return a non-null join key for `source`, so joins keep rows with a null source."""
    return hash_join_key("source").alias("source_key")


def _random_key(seed: int) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on `seed` and `doc_id`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53


def _target_word_count(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate `budget` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight, level = F.col("weight"), 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, free_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / free_weight if free_weight else level
        )
        if next_level <= level * (1 + 1e-12):
            return F.least(weight * level, cap)
        level = next_level


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` after its first `n_words` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
