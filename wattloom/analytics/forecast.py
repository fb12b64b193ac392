"""Forecast hourly demand per zone with ridge regression on hour, weekday and month features.

Spark aggregates the history to a count and a sum per cell (a combination of calendar features), at most a few
thousand per zone. These are sufficient statistics for least squares, so fitting is cheap. Feature selection
and per-factor regularisation are tuned for each zone, using its latest training hours as the validation set.
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, utc_day
from wattloom.operators.resample import compute_hourly_means
from wattloom.session import staged
from wattloom.sinks.specs import TableSpec
from wattloom.sinks.warehouse import Warehouse

MIN_HISTORY_HOURS = 48
HOLDOUT_DIVISOR = 5

MODEL = TableSpec(
    "demand_model",
    {"bidding_zone": "string", "mean_mw": "double", "effects": "array<double>"},
    ("bidding_zone",),
)

# Categorical factors: the SQL expression for each factor's zero-based level, mapped to its number of levels.
_FACTORS = {
    "month(day) - 1": 12,
    "weekday(day)": 7,
    "weekend": 2,
    "24 * weekend + local_hour": 48,
    "utc_hour": 24,
    "local_hour": 24,
}
# Candidate L2 penalties, each equivalent to that many hours with zero effect. The first effectively drops the factor.
_SHRINKAGES = (10**12, 256, 64, 16, 4, 1)

_Shrinkages = tuple[int, ...]


def split_history(zone_demand: DataFrame) -> DataFrame:
    """Compute hourly mean demand per zone, flag the latest 20% as `held_out` and drop zones with too little history.

    The result has at most 8,784 rows per zone and year, regardless of the input resolution.
    """
    hourly_demand = compute_hourly_means(
        zone_demand.filter("load_mw IS NOT NULL"), ["bidding_zone"], ["load_mw"]
    )
    return (
        _with_holdout_flag(hourly_demand, "held_out")
        .filter(f"hours >= {MIN_HISTORY_HOURS}")
        .drop("hours")
    )


def fit(hourly_demand: DataFrame, areas: DataFrame) -> DataFrame:
    """Fit one model per zone with `load_mw` as the target."""
    # Sum in sorted order so that the model is deterministic. Each cell has only a few hours per year to collect.
    mwh = F.expr(
        "aggregate(sort_array(collect_list(load_mw)), 0D, (total, load) -> total + load)"
    )
    flagged = _with_holdout_flag(hourly_demand, "validates")
    by_cell = _with_features(flagged, areas).groupBy(
        "bidding_zone", "validates", "features"
    )
    cells = by_cell.agg(F.count("*").alias("hours"), mwh.alias("mwh"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MODEL.columns.items()
    )
    return cells.groupBy("bidding_zone").applyInArrow(_fit_zone, schema)


def predict(df: DataFrame, model: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `baseline_mw` (the zone's mean) and `predicted_mw` to rows with a `bidding_zone` and a `for_date`."""
    with_model = _with_features(df, areas).join(model, "bidding_zone")
    prediction_expr = "aggregate(features, mean_mw, (mw, feature) -> mw + effects[feature]) AS predicted_mw"
    return with_model.selectExpr(*df.columns, "mean_mw AS baseline_mw", prediction_expr)


def backtest(
    zone_demand: DataFrame, areas: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit a model on each zone's earlier hours, save it and use it to predict the holdout set."""
    history = staged(split_history(zone_demand))
    model = (
        warehouse.table(MODEL)
        .overwrite(fit(history.filter("NOT held_out"), areas))
        .table.read()
    )
    held_out = history.filter("held_out").selectExpr(
        "bidding_zone", "for_date", "load_mw AS actual_mw"
    )
    return predict(held_out, model, areas)


def _with_holdout_flag(df: DataFrame, flag_col: str) -> DataFrame:
    """Add each zone's row count as `hours`, and flag its latest 20% of rows in `flag_col`."""
    latest_first = Window.partitionBy("bidding_zone").orderBy(F.desc("for_date"))
    row_count = F.count("*").over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "hours": row_count,
            flag_col: F.row_number().over(latest_first) * HOLDOUT_DIVISOR <= row_count,
        }
    )


def _with_features(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the indices of each row's active one-hot features. Invalid time zones fall back to UTC."""
    timezone_expr = "min(nvl2(try_to_timestamp('2000-01-01 00:00:00 ' || tz, 'yyyy-MM-dd HH:mm:ss VV'), tz, 'UTC'))"
    timezones = areas.groupBy(F.col("name").alias("bidding_zone")).agg(
        F.expr(timezone_expr).alias("tz")
    )
    local_time = F.from_utc_timestamp("for_date", F.col("tz"))
    calendar_cols = {
        "day": utc_day(local_time),
        "weekend": (F.weekday(utc_day(local_time)) >= 5).cast("int"),
        "local_hour": _hour_of_day(local_time),
        "utc_hour": _hour_of_day(F.col("for_date")),
    }
    offsets = accumulate(_FACTORS.values(), initial=0)
    feature_indices = (
        F.expr(f"{offset} + {level}")
        for level, offset in zip(_FACTORS, offsets, strict=False)
    )
    with_calendar = df.join(timezones, "bidding_zone").withColumns(calendar_cols)
    return with_calendar.select(
        *df.columns, F.array(*feature_indices).alias("features")
    )


def _hour_of_day(timestamp: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(timestamp) / HOUR), F.lit(24)).cast("int")


def _fit_zone(cells: pa.Table) -> pa.Table:
    """Fit a ridge regression to the zone's mean-centred demand, weighting each cell by its hour count."""
    features, validation_mask = (
        np.array(cells["features"].to_pylist()),
        cells["validates"].to_numpy(),
    )
    order = np.lexsort([*features.T, validation_mask])
    hours, mwh, validation_mask = (
        cells["hours"].to_numpy()[order],
        cells["mwh"].to_numpy()[order],
        validation_mask[order],
    )
    n_levels = list(_FACTORS.values())
    design_matrix = np.zeros((len(order), sum(n_levels)))
    np.put_along_axis(design_matrix, features[order], 1.0, axis=1)

    def solve_ridge(
        train_mask: np.ndarray, shrinkages: _Shrinkages
    ) -> tuple[float, np.ndarray]:
        x_train = design_matrix[train_mask]
        mean = mwh[train_mask].sum() / hours[train_mask].sum()
        normal_matrix = x_train.T @ (x_train * hours[train_mask, None]) + np.diag(
            np.repeat(shrinkages, n_levels)
        )
        return mean, np.linalg.solve(
            normal_matrix, x_train.T @ (mwh - mean * hours)[train_mask]
        )

    def validation_error(shrinkages: _Shrinkages) -> float:
        mean, effects = solve_ridge(~validation_mask, shrinkages)
        return np.abs(mwh - hours * (mean + design_matrix @ effects))[
            validation_mask
        ].sum()

    mean, effects = solve_ridge(
        np.ones_like(validation_mask), _best_shrinkages(validation_error)
    )
    return pa.table(
        {
            "bidding_zone": cells["bidding_zone"][:1],
            "mean_mw": [mean],
            "effects": [effects],
        }
    )


def _best_shrinkages(loss_fn: Callable[[_Shrinkages], float]) -> _Shrinkages:
    """Find the best shared shrinkage, then tune each factor with one pass of coordinate descent."""
    best = min(((value,) * len(_FACTORS) for value in _SHRINKAGES), key=loss_fn)
    for index in range(len(_FACTORS)):
        best = min(
            ((*best[:index], value, *best[index + 1 :]) for value in _SHRINKAGES),
            key=loss_fn,
        )
    return best
