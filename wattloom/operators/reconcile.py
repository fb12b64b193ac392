"""Operators for reconciling multiple sources of the same measure."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.reshape import union_by_name


def full_outer_join(
    sources: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join all sources. Rows with a null in any join key are kept but never match."""
    return reduce(
        lambda left, right: left.join(right, list(join_keys), "full"), sources
    )


def union_and_sum(sources: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union the sources and sum every non-key column per key.

    Without null keys, this is equivalent to a `full_outer_join` of the per-source sums, in a single shuffle.
    """
    unioned_df = union_by_name(sources)
    return unioned_df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in unioned_df.columns if name not in key)
    )


def coalesce_with_source(candidates: Sequence[str]) -> Column:
    """Return a struct of the first non-null `value` among the candidates and the name of its `source` column.

    If all candidates are null, `source` is the last one.
    """
    *preferred, fallback = [
        F.struct(F.col(name).alias("value"), F.lit(name).alias("source"))
        for name in candidates
    ]
    return F.coalesce(
        *(F.when(candidate["value"].isNotNull(), candidate) for candidate in preferred),
        fallback
    )


def coalesce_with_source_by_code(
    code_col: str, rules: Mapping[str, Sequence[str]]
) -> Column:
    """Apply `coalesce_with_source` with candidates selected by `code_col`. Codes without a rule yield null."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for code, candidates in rules.items():
        groups.setdefault(tuple(candidates), []).append(code)
    return F.coalesce(
        *(
            F.when(F.col(code_col).isin(codes), coalesce_with_source(rule))
            for rule, codes in groups.items()
        )
    )
