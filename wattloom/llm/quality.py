"""Quality filtering using only built-in Spark functions.

Two heuristic rules reject texts that are too short or too repetitive. The rest are scored by the likelihood
ratio of their hashed unigrams and bigrams in trusted documents versus the raw corpus.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.corpus import (
    WORD_PATTERN,
    bounded_sample,
    text_or_empty,
    restore_with_results,
)
from wattloom.operators.records import evaluate_once, with_columns_evaluated_once
from wattloom.session import settings, staging

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Weights are fixed-point integers at this scale, so sums do not depend on summation order.
_UNITS_PER_NAT = 10_000
_HOLDOUT_DIVISOR = 5
_MIN_HOLDOUT_SIZE = 8

# Spark's fast aggregation hash map holds only 2**16 groups by default, half the default number of buckets.
_AGG_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": 17}


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio of each hash bucket, and the minimum mean ratio required to keep a document."""

    weights: tuple[int, ...]
    threshold: float


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 2**17,
    prior: float = 10.0,
    tolerance: float = 4.0,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Fit the raw multinomial on all documents, and the target multinomial on those whose `doc_id` is in `trusted`.

    At most `max_trusted` trusted ids are used. A fifth of them are held out of the target, and the threshold
    is set `tolerance` standard deviations below the mean holdout score. If the holdout set is too small, the
    threshold is negative infinity. `prior` is the pseudocount added to both sides of each bucket's ratio.
    """
    with staging(docs.sparkSession) as stage:
        trusted_ids = stage(
            bounded_sample(trusted.select("doc_id").distinct(), max_trusted)
        )
        is_holdout = F.pmod(F.hash("doc_id"), _HOLDOUT_DIVISOR) == 0
        texts = docs.select("doc_id", "text")
        target_ids = F.broadcast(
            trusted_ids.filter(~is_holdout).withColumn("is_target", F.lit(True))
        )
        ngrams = _explode_ngram_hashes(
            texts.join(target_ids, "doc_id", "left"), "is_target"
        )
        counts = ngrams.groupBy(F.pmod("gram", n_buckets).alias("bucket"))
        with settings(docs.sparkSession, _AGG_HASH_MAP_CONF):
            counts = stage(
                counts.agg(
                    F.count("*").alias("raw"), F.count("is_target").alias("target")
                )
            )

        target_share = (
            counts.agg(F.try_divide(F.sum("target"), F.sum("raw"))).first()[0] or 0.0
        )
        log_ratio = F.log(
            (F.col("target") + prior) / (F.col("raw") * target_share + prior)
        )
        weight_by_bucket = dict(
            counts.select(
                "bucket", F.round(log_ratio * _UNITS_PER_NAT).cast("int")
            ).collect()
        )
        weights = tuple(weight_by_bucket.get(bucket, 0) for bucket in range(n_buckets))

        holdout_docs = texts.join(F.broadcast(trusted_ids.filter(is_holdout)), "doc_id")
        score = evaluate_once(
            _unigram_hashes(_words()), partial(_score_unless_short, n_buckets)
        )
        scores = stage(
            _with_weights(holdout_docs, weights).select(score.alias("score"))
        )
        count, mean, stddev = scores.agg(
            F.count("score"), F.avg("score"), F.stddev("score")
        ).first()
    return QualityModel(
        weights,
        (
            round(mean - tolerance * stddev, 6)
            if count >= _MIN_HOLDOUT_SIZE
            else float("-inf")
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics, `base_failed`, `score` and the `kept` flag to each document, without a shuffle.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain
    a word and duplicate an earlier line) and `n_repeat_words` (words in a trigram that occurs more than once).
    The score is the mean log-likelihood ratio over unigrams and bigrams; the threshold is inclusive.

    A null or empty text gets 0 for every metric and the score, and is not kept. Every row is scored regardless
    of its id. Existing columns with the same names are overwritten. Empty input returns an empty result.
    """
    metrics = evaluate_once(
        _words(), partial(_quality_metrics, F.col("text"), len(model.weights))
    )
    df = _with_weights(docs, model.weights).select("doc", metrics.alias("measured"))
    df = with_columns_evaluated_once(df, {"measures": F.col("measured")}).select(
        "doc", "measures.*"
    )
    n_words, score = F.col("n_words"), F.col("score")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= model.threshold),
        "score": score,
    }
    return restore_with_results(
        df,
        "doc",
        {name: F.col(name) for name in df.drop("doc", "score").columns} | result_cols,
    )


def _quality_metrics(text: Column, n_buckets: int, words: Column) -> Column:
    def build_metrics(hashes: Column, bigrams: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, hashes, bigrams),
        }
        count_cols = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_cols, _score(hashes, bigrams, n_buckets).alias("score"))

    return evaluate_once(
        _unigram_hashes(words),
        lambda hashes: evaluate_once(
            _bigram_hashes(hashes), lambda bigrams: build_metrics(hashes, bigrams)
        ),
    )


def _words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.size(items))


def _unigram_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _bigram_hashes(hashes: Column) -> Column:
    """Hash each pair of adjacent unigram hashes."""
    return F.transform(
        _drop_first(hashes, 1), lambda next_hash, i: F.xxhash64(hashes[i], next_hash)
    )


def _explode_ngram_hashes(texts: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per n-gram hash, with the same values as `_unigram_hashes` and `_bigram_hashes`.

    Avoids higher-order functions so that Spark's codegen can fuse the hashing with the count aggregation.
    """
    word_pairs = F.arrays_zip("words", _drop_first(F.col("words"), 1))
    df = texts.withColumn("words", _words()).select(
        passthrough_col, F.inline(word_pairs).alias("first", "second")
    )
    bigram_hash = F.when(
        F.isnotnull("second"), F.xxhash64("word", F.xxhash64("second"))
    )
    df = df.withColumn("word", F.xxhash64("first")).withColumn("pair", bigram_hash)
    return df.unpivot(passthrough_col, ["word", "pair"], "kind", "gram").filter(
        "gram IS NOT NULL"
    )


def _with_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Wrap each row in a `doc` struct and add its full `text` and the `weights` array.

    A scalar subquery sends the weights to tasks as one packed array; a literal would box every weight, making
    deserialization and lookups slow. The next step must reference `weights` only once: that, and keeping it
    separate from the other columns, prevents the array from being copied into every row.
    """
    weights_df = docs.sparkSession.createDataFrame(
        pa.table({"packed": pa.array([weights], pa.list_(pa.int64()))})
    )
    df = docs.select(F.struct("*").alias("doc"), text_or_empty().alias("whole"))
    return with_columns_evaluated_once(df, {"text": F.col("whole")}).select(
        "doc", "text", weights_df.scalar().alias("weights")
    )


def _score(hashes: Column, bigrams: Column, n_buckets: int) -> Column:
    def sum_weights(weights: Column) -> Column:
        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + weights[F.pmod(ngram, n_buckets)]

        return F.aggregate(
            bigrams,
            F.aggregate(hashes, F.lit(0).cast("bigint"), add_weight),
            add_weight,
        )

    return (
        evaluate_once(F.col("weights"), sum_weights)
        / F.greatest(2 * F.size(hashes) - 1, F.lit(1))
        / _UNITS_PER_NAT
    )


def _score_unless_short(n_buckets: int, hashes: Column) -> Column:
    return F.when(
        F.size(hashes) >= MIN_WORDS, _score(hashes, _bigram_hashes(hashes), n_buckets)
    )


def _count_repeated_words(words: Column, hashes: Column, bigrams: Column) -> Column:
    """Count the words covered by repeated trigrams.

    If any trigrams share a hash, sorting by hash finds the few candidates, which are then compared by their words.
    """

    def resolve_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *(words[pos + offset] for offset in range(3))).alias(
                "run"
            ),
            pos.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        keys = F.transform(
            trigrams, lambda trigram, pos: F.shiftleft(trigram, 32).bitwiseOR(pos)
        )
        candidates = F.transform(
            evaluate_once(F.sort_array(keys), _find_hash_collisions), resolve_trigram
        )
        positions = evaluate_once(F.sort_array(candidates), _filter_duplicate_runs)[
            "at"
        ]
        covered = F.array_distinct(
            F.flatten(
                F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
        return F.when(
            F.size(F.array_distinct(trigrams)) < F.size(trigrams), F.size(covered)
        ).otherwise(0)

    # The last bigram has no third word, which produces a single null that never matches.
    return evaluate_once(
        F.zip_with(
            bigrams,
            _drop_first(hashes, 2),
            lambda bigram, third: bigram.bitwiseXOR(third),
        ),
        count_covered_words,
    )


def _find_hash_collisions(keys: Column) -> Column:
    """Return the sorted keys that share their upper 32 bits with an adjacent key, plus the two at the sign change."""

    def pair_if_colliding(key: Column, next_key: Column) -> Column:
        return F.when(key.bitwiseXOR(next_key) < 2**32, F.array(key, next_key))

    return F.array_distinct(
        F.flatten(
            F.array_compact(F.zip_with(keys, _drop_first(keys, 1), pair_if_colliding))
        )
    )


def _filter_duplicate_runs(suspects: Column) -> Column:
    """Keep the candidates whose trigram (`run`) occurs more than once. `suspects` must be sorted."""

    def is_duplicate(candidate: Column, i: Column) -> Column:
        prev_trigram, next_trigram = (
            F.get(suspects, i + offset)["run"] for offset in (-1, 1)
        )
        return (candidate["run"] == prev_trigram) | (candidate["run"] == next_trigram)

    return F.filter(suspects, is_duplicate)
