"""URL filtering with manual allow/block rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on its registered domain,
the domain's on its public suffix, and the suffix's on the whole crawl. Hosts with few labelled pages shrink towards
their prior, while hosts with many rely on their own data. Each level's prior strength is estimated from the data.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.beta import beta_quantiles
from wattloom.llm.corpus import hash_join_key, join_skewed, restore_with_results
from wattloom.session import staged

# Common multi-label public suffixes. For all other hosts, the last label is used as the suffix.
PUBLIC_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr
    edu.au github.io gov.au gov.uk net.au org.au org.uk""".split()
)

_LEVELS = ("suffix", "domain", "site")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Bounds on prior strength, as pseudo-counts of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2, 200
# Cap each node's weight (in pages) when estimating prior strength, so one very large host cannot dominate.
_MAX_NODE_WEIGHT = 50


@dataclass(frozen=True)
class ReputationModel:
    """Fitted model holding the global bad-page rate and each level's prior strength and posteriors."""

    bad_share: float
    strengths: Mapping[str, float]
    posteriors: Mapping[str, DataFrame]
    public_suffixes: Sequence[str]


def fit_reputation(
    labelled_urls: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> ReputationModel:
    """Fit the model on all rows of `url` and boolean `bad` labels, ignoring those with a missing host or label.

    Each node's prior is its parent's posterior excluding the node's own pages, which avoids double counting.
    With no labelled data, every host has a bad-page rate of 0.5 and is allowed.
    """
    hosts = labelled_urls.filter("bad IS NOT NULL").groupBy(_host().alias("host"))
    hosts = hosts.agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")).filter(
        "host != ''"
    )
    hosts = staged(hosts.withColumns(_host_hierarchy(F.col("host"), public_suffixes)))
    count_aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n", "n_bad")
    ]
    global_counts = hosts.agg(*count_aggs).first()
    global_posterior = {
        "bad_mass": F.lit(global_counts.n_bad + 1.0),
        "mass": F.lit(global_counts.n + 2.0),
    }

    n = F.col("n")
    n_bad = F.col("n_bad")
    prior = F.col("prior")
    strengths, posteriors = {}, {}
    for parent, level in zip((None, *_LEVELS), _LEVELS, strict=False):
        if parent:
            nodes = (
                hosts.groupBy(parent, level)
                .agg(*count_aggs)
                .join(posteriors[parent], parent)
            )
        else:
            nodes = hosts.groupBy(level).agg(*count_aggs).withColumns(global_posterior)
        leave_one_out_mean = (F.col("bad_mass") - n_bad) / (F.col("mass") - n)
        nodes = staged(
            nodes.withColumn(
                "prior",
                F.least(F.greatest(leave_one_out_mean, F.lit(1e-6)), F.lit(1 - 1e-6)),
            )
        )
        strengths[level] = strength = _estimate_prior_strength(nodes)
        posterior_cols = (prior * strength + n_bad).alias("bad_mass"), (
            n + strength
        ).alias("mass")
        posteriors[level] = nodes.select(level, *posterior_cols)
    return ReputationModel(
        (global_counts.n_bad + 1) / (global_counts.n + 2),
        strengths,
        posteriors,
        public_suffixes,
    )


def classify_urls(
    pages: DataFrame,
    model: ReputationModel,
    rules: Mapping[str, str] | None = None,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, the matching `rule`, `verdict`, `bad_share` and `bad_share_bound`.

    `rules` maps a host and path prefix, such as 'example.com/en/', to 'allow' or 'block'. Rules also match
    subdomains. The longest match takes precedence, with ties broken alphabetically. If no rule matches, a page is
    blocked when the lower credible bound of its host's bad-page rate exceeds `max_bad_share`. Unseen hosts
    fall back to the prior from their nearest known ancestor. Each host is scored once, and pages from large hosts
    are not shuffled.

    A URL that is null or lacks '://' gets an empty host and path and the global reputation. All rows are classified,
    including duplicates. Output columns overwrite input columns of the same name. Empty input produces an empty result.
    """
    rules = dict(rules or {})
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("rules map 'host/path' to 'allow' or 'block'")
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    host = F.col("host")
    path = F.col("path")
    host_key = hash_join_key("host").alias("host_key")
    hosts = pages.groupBy(_host().alias("host")).agg(F.count("*").alias("n_pages"))
    host_scores = staged(
        _score_hosts(hosts, model, confidence).select(
            host_key, "n_pages", "bad_share", "bound"
        )
    )
    df = pages.select(
        F.struct("*").alias("page"), _host().alias("host"), _url_part(2).alias("path")
    )
    df = join_skewed(df.select("*", host_key), host_scores, "host_key", "n_pages")

    rule = rule_verdict = F.lit(None).cast("string")
    for pattern in sorted(sorted(rules, reverse=True), key=len):
        rule_host, slash, rule_path = pattern.partition("/")
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        rule, rule_verdict = F.when(matches, pattern).otherwise(rule), F.when(
            matches, rules[pattern]
        ).otherwise(rule_verdict)
    lower_bound = F.col("bound")
    verdict = F.coalesce(
        rule_verdict, F.when(lower_bound > max_bad_share, "block").otherwise("allow")
    )
    results = {"host": host, "path": path, "rule": rule, "verdict": verdict}
    return restore_with_results(
        df,
        "page",
        {**results, "bad_share": F.col("bad_share"), "bad_share_bound": lower_bound},
    )


def _score_hosts(
    hosts: DataFrame, model: ReputationModel, confidence: float
) -> DataFrame:
    """Add each host's posterior mean `bad_share` and its lower credible `bound` at the given confidence level."""
    mean = F.col("bad_share")
    dispersion = F.col("spread")
    hosts = hosts.withColumns(_host_hierarchy(F.col("host"), model.public_suffixes))
    hosts = hosts.withColumns(
        {"bad_share": F.lit(model.bad_share), "spread": F.lit(0.0)}
    )
    for level in _LEVELS:
        # `spread` is the beta distribution's dispersion, 1 / (mass + 1). Each unseen level increases it.
        fallback_dispersion = 1 - (1 - dispersion) * (
            1 - 1 / (model.strengths[level] + 1)
        )
        updated_cols = {
            "bad_share": F.coalesce(F.col("bad_mass") / F.col("mass"), mean),
            "spread": F.coalesce(1 / (F.col("mass") + 1), fallback_dispersion),
        }
        hosts = (
            hosts.join(model.posteriors[level], level, "left")
            .withColumns(updated_cols)
            .drop("bad_mass", "mass")
        )
    concentration = 1 / dispersion - 1
    return hosts.withColumn(
        "bound",
        beta_quantiles(
            mean * concentration, (1 - mean) * concentration, 1 - confidence
        ),
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate prior strength by the method of moments, using Var(rate) = prior * (1 - prior) / (strength + 1)."""
    n = F.col("n").cast("double")
    n_bad = F.col("n_bad").cast("double")
    prior = F.col("prior")
    squared_deviation = (
        n_bad * (n_bad - 1) / (n * (n - 1)) - 2 * prior * n_bad / n + prior * prior
    )
    weight = F.least(n - 1, F.lit(_MAX_NODE_WEIGHT))
    variance_ratio = F.sum(weight * squared_deviation) / F.sum(
        weight * prior * (1 - prior)
    )
    correlation = (
        nodes.filter(n > 1).agg(F.coalesce(variance_ratio, F.lit(1.0))).first()[0]
    )
    return round(
        min(max(1 / max(correlation, 1e-9) - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6
    )


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group_index)


def _host() -> Column:
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def _host_hierarchy(host: Column, public_suffixes: Sequence[str]) -> dict[str, Column]:
    """Return the site (host minus userinfo and port), registered domain and suffix. An IP address is its own domain."""
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for n_labels in sorted({name.count(".") + 1 for name in public_suffixes}):
        candidate_suffix = F.substring_index(site, ".", -n_labels)
        is_public_suffix = candidate_suffix.isin(
            [name for name in public_suffixes if name.count(".") + 1 == n_labels]
        )
        suffix = F.when(is_public_suffix, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_public_suffix, F.substring_index(site, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"\A(\[.*\]|[\d.]+)\z")
    return {
        "site": site,
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "(address)").otherwise(suffix),
    }
