"""Toxic passage detection and document-level toxicity scoring.

Each token is scored by its log-odds of coming from a toxic rather than a clean document. A linear scan finds all
maximal scoring segments, so short passages are detected even in very long texts. Extreme-value statistics give
the p-value of those segments for a clean text of the same length, which determines the document's score.

A token is a lowercased sequence of letters and digits. Its Dirichlet prior is centered on its stem, and each
stem's on a shorter stem, so rare and unseen forms of a toxic word are also recognized.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import offsets_to_parent_indices, run_offsets, to_binaries
from wattloom.llm.corpus import (
    bounded_sample,
    with_file_compaction,
    text_or_empty,
    working_tables,
)
from wattloom.llm.segments import log_p_value, maximal_segments
from wattloom.llm.texts import TextBatch, Words, batch_slices, make_text_udf
from wattloom.session import Stage

STEM_LENGTHS = (3, 4, 5, 6)

# A stem or token is significant if its rate in toxic documents exceeds `_MIN_RATE_RATIO` times its rate in clean
# ones, with a log-likelihood ratio of at least `_MIN_EVIDENCE`. Tokens without such a stem share a default log-odds.
_MIN_RATE_RATIO = 4
_MIN_EVIDENCE = 4.5

# The tail distribution for clean documents is fitted on segments scoring above this threshold.
_TAIL_SCORE = 3.0

_EXAMPLES_PER_FILE = 5_000
_TOKEN_END = " "
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_SCAN_SCHEMA = """n_tokens BIGINT, log_chance DOUBLE,
    passages ARRAY<STRUCT<start: INT, end: INT, log_odds: DOUBLE, e_value: DOUBLE>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per stem or whole token, with calibration parameters.

    A clean text of n tokens is expected to have `rate * n * exp(-decay * s)` segments that score s or more.
    """

    log_odds: Mapping[str, float]
    other_log_odds: float
    toxic_share: float
    rate: float
    decay: float = 1.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    max_labels: int = 200_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_labels` documents. `labels` has columns `doc_id` and `toxic` (0 or 1).

    Null labels are ignored and conflicting labels resolve to toxic. Exact and most near duplicates count once.
    `prior` is the Dirichlet prior's pseudo-count in documents. The model keeps the `max_terms` most frequent
    significant terms. If either class has no examples, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    with working_tables(docs.sparkSession) as stage:
        sample = texts.join(
            F.broadcast(bounded_sample(doc_labels, max_labels)), "doc_id"
        )
        signatures = sample.select(
            "doc_id",
            "is_toxic",
            make_text_udf(_min_hashes, "BIGINT")("text").alias("min_hash"),
        )
        deduplicated = signatures.groupBy("min_hash", "is_toxic").agg(
            F.min("doc_id").alias("doc_id")
        )
        # The set of example ids is small enough to broadcast, so write it to a single file.
        deduplicated = stage(
            deduplicated.select("doc_id", "is_toxic").distinct().repartition(1)
        )
        n_docs, n_toxic = deduplicated.agg(F.count("*"), F.count_if("is_toxic")).first()
        stage = with_file_compaction(stage, n_docs, _EXAMPLES_PER_FILE)
        examples = texts.join(F.broadcast(deduplicated), "doc_id").select(
            "is_toxic", "text"
        )
        counts = examples.mapInArrow(
            _count_tokens, "token STRING, toxic BIGINT, clean BIGINT"
        )
        log_odds, other_log_odds = _fit_log_odds(
            stage(_sum_counts(counts, "token")), prior, max_terms, stage
        )
        model = ToxicityModel(
            log_odds,
            other_log_odds,
            toxic_share=min((n_toxic + 1) / (n_docs + 2), 0.5),
            rate=-other_log_odds,
        )
        return _calibrate(model, examples.filter("NOT is_toxic"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    cutoff: float = 0.7,
    max_e_value: float = 0.05,
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= `cutoff`, else 0) and toxic `passages`, without a shuffle.

    The score is the probability that the text is toxic, given how rare its segments are in clean text. Each passage
    has `start` and `end` byte offsets, `log_odds`, and `e_value`: the expected number of such passages in a clean
    text of the same length. Passages with an E-value above `max_e_value` are dropped.

    Only `text` is read. Null or empty text has no passages and, like any text without a significant token, scores
    the model's `toxic_share`. All rows are scored regardless of id. Existing columns with the same names
    are overwritten. Empty input returns an empty result.
    """
    scan = _scan_column(model, F.make_valid_utf8(text_or_empty()))
    score = model.toxic_share / (
        model.toxic_share + (1 - model.toxic_share) * F.exp(scan["log_chance"])
    )
    passages = F.filter(
        scan["passages"], lambda passage: passage["e_value"] <= max_e_value
    )
    return docs.withColumns(
        {
            "score": score,
            "predicted": (score >= cutoff).cast("int"),
            "passages": passages,
        }
    )


def _tokenize(texts: TextBatch) -> tuple[Words, pa.Array, np.ndarray]:
    """Return token boundaries, the batch vocabulary (suffixed with `_TOKEN_END`), and each token's index in it."""
    data = texts.data
    token_mask = (data >= 0x80) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
    # Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F) are also delimiters.
    for is_lead_byte, length in (
        (data == 0xC2, 2),
        ((data[:-1] == 0xE2) & (data[1:] == 0x80), 3),
    ):
        token_mask[np.flatnonzero(is_lead_byte)[:, None] + np.arange(length)] = False
    words = texts.words(token_mask)
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(data))
    raw_tokens = (
        to_binaries(data, boundaries)
        .take(np.arange(0, len(boundaries) - 1, 2))
        .dictionary_encode()
    )
    lowercased = pc.utf8_lower(
        raw_tokens.dictionary.cast(pa.string())
    ).dictionary_encode()
    vocab = pc.binary_join_element_wise(lowercased.dictionary, "", _TOKEN_END)
    return words, vocab, lowercased.indices.to_numpy()[raw_tokens.indices.to_numpy()]


def _min_hashes(batch: pa.Array) -> pa.Array:
    hashes, row_indices, _ = TextBatch(batch).shingles(3, keep_short=True)
    min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, row_indices, hashes.view(np.int64))
    return pa.array(min_hashes)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's toxic and clean document frequencies per batch."""
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            words, vocab, token_ids = _tokenize(TextBatch(batch["text"][rows]))
            pairs = np.sort(offsets_to_parent_indices(words.offsets) << 32 | token_ids)
            row_indices, token_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)
            is_toxic = batch["is_toxic"][rows].to_numpy(zero_copy_only=False)[
                row_indices
            ]
            toxic, clean = (
                np.bincount(token_ids[mask], minlength=len(vocab))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"token": vocab, "toxic": toxic, "clean": clean})


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean"))
    )


def _fit_log_odds(
    tokens: DataFrame, prior: float, max_terms: int, stage: Stage
) -> tuple[dict[str, float], float]:
    """Estimate log-odds for terms that are significant or have a significant stem, and a default for other tokens."""
    n_toxic, n_clean = _sum_counts(tokens).first()
    if not n_toxic or not n_clean:
        return {}, -1.0
    token_terms = F.array_distinct(
        F.array(*(F.left("token", F.lit(n)) for n in STEM_LENGTHS), "token")
    )
    exploded = tokens.withColumn("term", F.explode(token_terms))
    min_share = _MIN_RATE_RATIO * n_toxic / (_MIN_RATE_RATIO * n_toxic + n_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    share = toxic / (toxic + clean)
    evidence = toxic * F.log(share / min_share) + F.nvl(
        clean * F.log((1 - share) / (1 - min_share)), F.lit(0)
    )
    significant = stage(
        _sum_counts(exploded, "term")
        .filter((share > min_share) & (evidence >= _MIN_EVIDENCE))
        .select("term")
    )
    matched = (
        exploded.join(significant, "term")
        .groupBy(*tokens.columns)
        .agg(F.min(F.length("term")).alias("shortest"))
    )
    matched = stage(matched)
    terms = matched.withColumn("term", F.explode(token_terms)).filter(
        F.length("term") >= F.col("shortest")
    )
    terms = (
        _sum_counts(terms, "term")
        .orderBy((toxic + clean).desc(), "term")
        .limit(max_terms)
    )

    toxic_probs: dict[str, float] = {}
    for term, toxic_count, clean_count in sorted(terms.collect()):
        stem_probs = (
            toxic_probs[term[:length]]
            for length in reversed(STEM_LENGTHS)
            if term[:length] in toxic_probs
        )
        prior_mean = next(stem_probs, n_toxic / (n_toxic + n_clean))
        # A stem's counts include the term's own documents, so cap the estimate to avoid double-counting evidence.
        max_prob = max(prior_mean, 1 - prior / 2 / (toxic_count + prior))
        toxic_probs[term] = min(
            (toxic_count + prior * prior_mean) / (toxic_count + clean_count + prior),
            max_prob,
        )
    log_odds = {
        term: math.log(prob / (1 - prob) * n_clean / n_toxic)
        for term, prob in toxic_probs.items()
    }
    matched_toxic, matched_clean = _sum_counts(matched).first()
    other_log_odds = math.log1p(-matched_toxic / (n_toxic + prior)) - math.log1p(
        -matched_clean / (n_clean + prior)
    )
    return log_odds, min(other_log_odds, -1e-3)


def _calibrate(model: ToxicityModel, clean_docs: DataFrame) -> ToxicityModel:
    """Fit an exponential tail to clean segment scores, at least as heavy as the tail under token independence."""
    scan = _scan_column(model, F.col("text"))
    peaks = F.filter(scan["passages"]["log_odds"], lambda score: score > _TAIL_SCORE)
    overshoot = F.aggregate(
        peaks, F.lit(0.0), lambda acc, score: acc + score - _TAIL_SCORE
    )
    doc_stats = clean_docs.select(
        scan["n_tokens"], F.size(peaks), overshoot.cast("decimal(20, 6)")
    )
    totals = doc_stats.toDF("n_tokens", "n_peaks", "overshoot").groupBy().sum().first()
    n_tokens, n_peaks, overshoot = (float(total or 0) for total in totals)
    decay = min((n_peaks + 10) / (overshoot + 10), 1.0)
    return replace(
        model,
        decay=decay,
        rate=max(model.rate, n_peaks * math.exp(decay * _TAIL_SCORE) / (n_tokens + 1)),
    )


def _scan_column(model: ToxicityModel, text: Column) -> Column:
    terms = pa.array(model.log_odds, pa.string())
    log_odds = pa.array(model.log_odds.values(), pa.float64())
    other_log_odds = model.other_log_odds
    rate = model.rate
    decay = model.decay

    def scan_batch(batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        words, vocab, token_ids = _tokenize(texts)
        prefixes = [
            vocab,
            *(
                pc.utf8_slice_codeunits(vocab, 0, length)
                for length in reversed(STEM_LENGTHS)
            ),
        ]
        longest_match = pc.coalesce(
            *(pc.index_in(prefix, terms) for prefix in prefixes)
        )
        # Fixed-point scores (scaled by 1e6) sum exactly, so a text's result does not depend on the rest of its batch.
        scores = np.rint(
            1e6 * log_odds.take(longest_match).fill_null(other_log_odds).to_numpy()
        ).astype(np.int64)[token_ids]
        positions = np.flatnonzero(scores > 0)
        cum_scores = np.cumsum(scores)[positions]
        positives = list(
            zip(
                positions.tolist(),
                (cum_scores - scores[positions]).tolist(),
                cum_scores.tolist(),
                strict=True,
            )
        )

        n_tokens = np.diff(words.offsets)
        log_p_values = []
        passages = []
        for row, (first, last) in enumerate(
            pairwise(np.searchsorted(positions, words.offsets).tolist())
        ):
            text_start = texts.starts[row]
            normalized_scores = []
            doc_passages = []
            for segment in maximal_segments(positives[first:last]):
                start = words.starts[segment.first]
                end = words.ends[segment.last]
                score = segment.score / 1e6
                normalized_scores.append(
                    decay * score - math.log1p(rate * n_tokens[row])
                )
                doc_passages.append(
                    (
                        start - text_start,
                        end - text_start,
                        score,
                        math.exp(-normalized_scores[-1]),
                    )
                )
            log_p_values.append(log_p_value(normalized_scores))
            passages.append(doc_passages)
        fields = [
            n_tokens,
            pa.array(log_p_values),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "log_chance", "passages"]
        )

    return make_text_udf(scan_batch, _SCAN_SCHEMA)(text)
