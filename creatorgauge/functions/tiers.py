"""Follower tiers: the follower-count buckets within which creators are compared."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from creatorgauge.functions import ColumnOrName, as_column

TIER_COLUMN = "influencer_scale_type"


@dataclass(frozen=True)
class TierScheme:
    """Upper follower-count thresholds for each tier. Anything above `macro_through` is mega."""

    nano_below: int
    micro_through: int
    mid_through: int
    macro_through: int

    def __post_init__(self) -> None:
        thresholds = list(astuple(self))
        if thresholds != sorted(thresholds):
            raise ValueError(f"tier thresholds must ascend, got {thresholds}")


STANDARD_TIERS = TierScheme(1_000, 10_000, 100_000, 500_000)
WIDE_TIERS = TierScheme(10_000, 50_000, 500_000, 1_000_000)


def follower_tier(
    followers: ColumnOrName, scheme: TierScheme = STANDARD_TIERS
) -> Column:
    """Return the tier for a follower count, or null if the count is null."""
    count = as_column(followers)
    return (
        when(count < scheme.nano_below, "nano")
        .when(count <= scheme.micro_through, "micro")
        .when(count <= scheme.mid_through, "mid")
        .when(count <= scheme.macro_through, "macro")
        .when(count.isNotNull(), "mega")
    )
