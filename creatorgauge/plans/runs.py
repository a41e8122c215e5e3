"""Select the input snapshots for scoring runs and check that they are available."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from creatorgauge.functions.times import WEEK_COLUMNS, in_weeks, load_day, loaded_on
from creatorgauge.periods import ONE_DAY, Week
from creatorgauge.session import run_concurrently
from creatorgauge.sources.schemas import OWN_FEED
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Tables

log = logging.getLogger(__name__)

Period = TypeVar("Period", Week, date)


class MissingSnapshotError(LookupError):
    """Raised when a table has no rows for a period that the run requires."""


@dataclass(frozen=True)
class Snapshots(ABC, Generic[Period]):
    """Periodic snapshots of the input tables. A run reads two periods and is identified by the later one."""

    tables: Tables

    KIND: ClassVar[type]
    # Tables read for the run's period (LATER, posts table first) and for the previous period (EARLIER).
    LATER: ClassVar[tuple[str, ...]]
    EARLIER: ClassVar[tuple[str, ...]]

    @staticmethod
    @abstractmethod
    def previous(period: Period) -> Period:
        """Return the previous period."""

    @staticmethod
    @abstractmethod
    def cut(tables: Tables, table_name: str, periods: Sequence[Period]) -> Tables:
        """Return the tables with `table_name` filtered to the given periods."""

    @staticmethod
    @abstractmethod
    def periods_in(df: DataFrame) -> set[Period]:
        """Return the distinct periods in `df`."""

    def _needs(self, run: Period) -> list[tuple[str, Period]]:
        previous_snapshots = [(table, self.previous(run)) for table in self.EARLIER]
        return previous_snapshots + [(table, run) for table in self.LATER]

    def _filtered(self, runs: Sequence[Period]) -> Tables:
        required = [snapshot for run in runs for snapshot in self._needs(run)]
        inputs = self.tables
        for table in {*self.LATER, *self.EARLIER}:
            inputs = self.cut(
                inputs, table, [period for name, period in required if name == table]
            )
        return inputs

    def inputs(self, runs: Sequence[Period]) -> Tables:
        """Return the tables filtered to the periods that the runs read."""
        return self._filtered(runs)

    def _lacks(self, run: Period, available: Container[tuple[str, Period]]) -> str:
        return ", ".join(
            "{} for {}".format(*snapshot)
            for snapshot in self._needs(run)
            if snapshot not in available
        )

    def _missing(self, inputs: Tables, run: Period) -> str:
        required = self._needs(run)
        snapshot_dfs = [
            self.cut(inputs, name, [period])[name] for name, period in required
        ]
        empty_flags = run_concurrently(
            snapshot_dfs[0].sparkSession, lambda df: df.isEmpty(), snapshot_dfs
        )
        return self._lacks(
            run,
            [
                snapshot
                for snapshot, is_empty in zip(required, empty_flags)
                if not is_empty
            ],
        )

    def require(self, run: Period) -> Tables:
        """Return the `inputs` for one run, raising `MissingSnapshotError` if a required snapshot is missing."""
        inputs = self.inputs([run])
        if missing := self._missing(inputs, run):
            raise MissingSnapshotError(f"cannot score {run}: no rows in {missing}")
        return inputs

    def expect(self, runs: Sequence[Period]) -> Tables:
        """Return the `inputs` for the runs, logging a warning for each run with a missing snapshot."""
        inputs = self.inputs(runs)
        for run in runs:
            if missing := self._missing(inputs, run):
                log.warning(
                    "the result for %s is incomplete: no rows in %s", run, missing
                )
        return inputs

    def _unscored(
        self, posts_table: str, is_scored: Callable[[Period], bool]
    ) -> DataFrame:
        """Return the posts table, pruning scored periods by partition directory name where possible."""
        periods = self.tables.list_periods(posts_table)
        if periods is None:
            return self.tables[posts_table]
        return self._filtered(
            [
                run
                for run in periods
                if isinstance(run, self.KIND) and not is_scored(run)
            ]
        )[posts_table]

    def pending(self, is_scored: Callable[[Period], bool]) -> list[Period]:
        """Return unscored periods that have posts, oldest first. Log and skip any with a missing snapshot.

        For tables partitioned by period, only the files needed by the pending runs are opened.
        """
        posts_table, *other_tables = dict.fromkeys(self.LATER + self.EARLIER)
        post_periods = self.periods_in(self._unscored(posts_table, is_scored))
        runs = sorted(period for period in post_periods if not is_scored(period))
        inputs = self._filtered(runs)
        other_periods = run_concurrently(
            inputs[posts_table].sparkSession,
            lambda name: self.periods_in(inputs[name]),
            other_tables,
        )
        available = {
            (name, period)
            for name, periods in zip(
                [posts_table, *other_tables], [post_periods, *other_periods]
            )
            for period in periods
        }
        ready_runs = []
        for run in runs:
            if missing := self._lacks(run, available):
                log.warning("skipping %s: no rows in %s", run, missing)
            else:
                ready_runs.append(run)
        return ready_runs


class WeeklySnapshots(Snapshots[Week]):
    """Public data, collected once per ISO week."""

    KIND = Week
    LATER = ("posts", "post_counters", "profile_snapshots")
    EARLIER = ("accounts", "profile_snapshots")

    previous = staticmethod(Week.earlier)

    @staticmethod
    def cut(tables: Tables, table_name: str, periods: Sequence[Week]) -> Tables:
        return tables.needing_only([table_name], periods).where(
            [table_name], in_weeks(periods)
        )

    @staticmethod
    def periods_in(df: DataFrame) -> set[Week]:
        return {Week(*week) for week in df.select(WEEK_COLUMNS).distinct().collect()}

    @classmethod
    def of_feeds(
        cls, tables: Tables, feeds: Sequence[str] = (OWN_FEED,)
    ) -> WeeklySnapshots:
        return cls(tables.of_feeds(feeds))


class TrackedSnapshots(WeeklySnapshots):
    """Public data for scoring all tracked accounts, which also requires the current week's profiles."""

    LATER = (*WeeklySnapshots.LATER, "accounts")


class CampaignSnapshots(WeeklySnapshots):
    """Public data for the campaign report, which measures engagement with the previous week's posts."""

    LATER = ("posts", "accounts", "profile_snapshots")
    EARLIER = ("posts", "post_counters", "profile_snapshots")


class DailySnapshots(Snapshots[date]):
    """Insights for connected accounts, loaded once per day."""

    KIND = date
    LATER = ("post_insights", "profile_insights", "follow_events", "profile_snapshots")
    EARLIER = ("profile_snapshots",)

    @staticmethod
    def cut(tables: Tables, table_name: str, periods: Sequence[date]) -> Tables:
        return tables.needing_only([table_name], periods).where(
            [table_name], loaded_on(periods)
        )

    @staticmethod
    def previous(period: date) -> date:
        return period - ONE_DAY

    @staticmethod
    def periods_in(df: DataFrame) -> set[date]:
        return {row.load_day for row in df.select(load_day()).distinct().collect()}

    def inputs(self, runs: Sequence[date]) -> Tables:
        """Return the filtered tables, materializing `post_insights` to scratch storage in a single scan.

        It is the largest table, several metrics read it, and a load time filter cannot prune
        unpartitioned files. Captions are stored as hashes, since they only distinguish edits of a post.
        """
        inputs = self._filtered(runs)
        insights = inputs["post_insights"].withColumn("media_cn", xxhash64("media_cn"))
        return inputs.replacing(post_insights=materialize(insights))
