"""Min-max scaling of metrics within cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, log1p

from creatorgauge.functions.arithmetic import all_finite
from creatorgauge.operators.joins import join_aggregated

# Rounding error in a distributed sum depends on summation order. Bounds within this relative
# tolerance are treated as equal, so floating-point noise is not scaled up to the full score range.
_FLOAT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scale:
    """Configuration for min-max scaling raw values to scores.

    A cohort's minimum maps to `low` and its maximum to `high`; if they are equal, every row
    scores `tie`. Metrics in `logged` are first transformed with ln(1 + x), which is null for
    x <= -1. Metrics in `reversed` score `high` minus their scaled value; `tie` is not reversed.
    """

    low: float = 1.0
    high: float = 5.0
    tie: float = 3.0
    logged: str | Sequence[str] = ()
    reversed: str | Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.low >= self.high:
            raise ValueError(f"a scale must ascend, got {self.low} to {self.high}")
        for option in ("logged", "reversed"):
            names = getattr(self, option)
            object.__setattr__(
                self, option, (names,) if isinstance(names, str) else tuple(names)
            )

    def score(self, metric: str) -> Column:
        """Build the score expression for `metric`. Requires the cohort's `bounds` column on each row."""
        value = f"`{metric}`"
        min_value = f"bounds.`{metric}`.least"
        max_value = f"bounds.`{metric}`.greatest"
        normalized = f"try_divide({value} - {min_value}, {max_value} - {min_value})"
        scaled = f"{normalized} * {self.high - self.low}D + {self.low}D"
        if metric in self.reversed:
            scaled = f"{self.high}D - ({scaled})"
        return expr(
            f"""CASE WHEN {max_value} - {min_value} > abs({max_value}) * {_FLOAT_TOLERANCE} THEN {scaled}
                     WHEN {value} IS NOT NULL THEN {self.tie}D END"""
        )


ONE_TO_FIVE = Scale()


def filter_scalable_rows(
    df: DataFrame, cohort_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the rows whose cohort keys are non-null and whose metrics are all finite."""
    finite_df = df.where(all_finite(metrics))
    return finite_df.dropna(subset=list(cohort_cols)) if cohort_cols else finite_df


def compute_cohort_bounds(
    df: DataFrame, cohort_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute each cohort's `cohort_size` and a `bounds` struct of per-metric min (`least`) and max (`greatest`)."""
    bounds_sql = ", ".join(
        f"struct(min(`{name}`) AS least, max(`{name}`) AS greatest) AS `{name}`"
        for name in metrics
    )
    return df.groupBy(*cohort_cols).agg(
        expr("count(*) AS cohort_size"), expr(f"struct({bounds_sql}) AS bounds")
    )


def scale_within_cohort(
    df: DataFrame,
    cohort_cols: Sequence[str],
    metrics: Sequence[str],
    scale: Scale = ONE_TO_FIVE,
) -> DataFrame:
    """Min-max scale each metric within its cohort, keeping only rows that pass `filter_scalable_rows`.

    With no cohort columns, all rows are scaled together. Cohorts are few and large, so their
    bounds are aggregated and joined back instead of computed over a window. This reads `df` twice,
    so materialize it first if it is expensive to compute.
    """
    unknown_metrics = {*scale.logged, *scale.reversed} - {*metrics}
    if unknown_metrics:
        raise ValueError(
            f"cannot log or reverse {sorted(unknown_metrics)}: not among {list(metrics)}"
        )

    valid_df = filter_scalable_rows(df, cohort_cols, metrics).withColumns(
        {name: log1p(name) for name in scale.logged}
    )
    bounds = compute_cohort_bounds(valid_df, cohort_cols, metrics).drop("cohort_size")
    joined = (
        join_aggregated(valid_df, bounds, cohort_cols)
        if cohort_cols
        else valid_df.withColumn("bounds", bounds.scalar())
    )
    return joined.withColumns({name: scale.score(name) for name in metrics}).select(
        df.columns
    )
