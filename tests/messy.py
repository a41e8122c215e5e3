"""Generate small input tables with far more data quality issues than production data.

All handles, captions and metrics are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from creatorgauge.periods import Week
from creatorgauge.sources.schemas import COLUMNS

WEEKS = [
    Week(2020, 53),
    Week(2021, 1),
    Week(2024, 49),
    Week(2024, 51),
    Week(2024, 52),
    Week(2025, 1),
]
DAYS = [date(2024, 12, 19) + timedelta(days=offset) for offset in range(12)]
INSIGHT_DAYS = DAYS[5:9]
NULL_FEED_WEEK = None, None, None

NEVER_NULL = {
    "accounts": {"feed", "iso_year", "iso_week"},
    "posts": {"feed", "iso_year", "iso_week"},
    "post_counters": {"feed", "iso_year", "iso_week"},
    "profile_insights": {"reg_date"},
    "post_insights": {"reg_date"},
    "follow_events": {"reg_date"},
}
FOLLOWER_COUNTS = [
    0,
    1,
    32,
    999,
    1_000,
    5_000,
    10_000,
    10_001,
    50_001,
    100_000,
    500_001,
    1_000_001,
]
INVALID_TIMESTAMPS = [
    "",
    "NaT",
    "2024-02-30T09:00:00+0000",
    "2024-12-03T09:15:22+0900",
    "2024-12-03T25:00:00+0000",
    "2024-12-03T09:15:22+0000\n",
    " 2024-12-03T09:15:22+0000",
    "0000-01-01T00:00:00+0000",
]
CAPTIONS = [
    "",
    " ",
    "NULL",
    'say "hi", \\ok',
    "two\r\nlines\n",
    "\t봄 #봄옷 🌿",
    "#Tag #tag",
    "@",
    "\\N",
]
INTERESTS = [
    "",
    "\u3000",
    "BEAUTY",
    "FOOD@SPORTS",
    "@FOOD",
    "패션@패션@",
    "TEST 카테고리.. TEST",
    " food",
]
HANDLE_INPUT_FORMATS = ["{}"] * 6 + [
    "https://gram.example/{}/",
    "gram.example//gram.example/{}?x=1",
    "\u00a0{}\n",
    "",
]


class _MessyTablesBuilder:
    def __init__(self, seed: int, num_creators: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.handles = [f"maker.{i}" for i in range(num_creators)]
        self.tables: dict[str, list[dict]] = {table: [] for table in COLUMNS}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def visits(self) -> range:
        """Return a range over simulated fetches of a source: usually one, sometimes zero or two."""
        return range(self.pick([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2]))

    def add(self, table: str, *values: object) -> None:
        row = {
            column: (
                None
                if column not in NEVER_NULL.get(table, ()) and self.chance(0.015)
                else value
            )
            for column, value in zip(COLUMNS[table], values, strict=True)
        }
        for _ in range(self.pick([1] * 9 + [2, 3])):
            surrogate_key = {"uid": len(self.tables[table]) + 1} if "uid" in row else {}
            self.tables[table].append(row | surrogate_key)

    def counter(self, null_rate: float, typical_max: int) -> int | None:
        if self.chance(null_rate):
            return None
        if typical_max > 2 and self.chance(0.15):
            return self.pick([0, -1, 5_000, 70_000])
        return self.random.randint(0, typical_max)

    def followers(self, baseline: int) -> int:
        return self.pick(
            [
                baseline,
                baseline,
                baseline + 1,
                baseline - 3,
                baseline + 7,
                baseline * 2 + 25,
                baseline // 2,
                0,
            ]
        )

    def load_time(self, day: date) -> datetime:
        return datetime.combine(
            day, self.pick([time.min, time(4), time(4), time(4, 30), time.max])
        )

    def name(self, handle: str) -> str:
        return (
            self.pick([*self.handles, "", handle + "_new"])
            if self.chance(0.03)
            else handle
        )

    def add_public_data(
        self,
        account_id: str,
        handle: str,
        is_linked: bool,
        follower_count: int,
        posts: list[tuple],
    ) -> None:
        feed = self.pick(["own", "own", "own", "external", "external_2"])
        null_rates = [self.pick([0, 0, 0, 0.3, 0.3, 0.6, 1]) for _ in range(2)]
        typical_max_likes = self.pick([2, 90, 90, 90, 9_000])
        for week in WEEKS:
            for _ in self.visits():
                linked_flag = (
                    self.pick("YNn") if self.chance(0.1) else "Y" if is_linked else "N"
                )
                feed_week = (self.pick([feed] * 9 + ["external"]), *week)
                post_count = self.random.randint(0, 14)
                profile = (
                    self.name(handle),
                    linked_flag,
                    self.followers(follower_count),
                    9,
                    post_count,
                )
                self.add("accounts", account_id, *profile, *feed_week)
                snapshot_date = week.monday + timedelta(days=self.pick([0, 1]))
                self.add(
                    "profile_snapshots",
                    account_id,
                    snapshot_date,
                    self.followers(follower_count),
                    post_count,
                    *feed_week,
                    None,
                )
            for post_id, caption, posted_at in posts:
                for _ in self.visits():
                    timestamp = (
                        self.pick(INVALID_TIMESTAMPS)
                        if self.chance(0.1)
                        else f"{posted_at.isoformat()}+0000"
                    )
                    self.add(
                        "posts",
                        account_id,
                        post_id,
                        self.pick([caption] * 6 + ["edit"]),
                        timestamp,
                        feed,
                        *week,
                    )
                for _ in self.visits():
                    snapshot_date = week.monday + timedelta(days=self.pick([1, 2]))
                    counters = self.counter(
                        null_rates[0], typical_max_likes
                    ), self.counter(null_rates[1], 9)
                    self.add(
                        "post_counters", post_id, snapshot_date, *counters, feed, *week
                    )

    def add_insights(
        self, account_id: str, handle: str, follower_count: int, posts: list[tuple]
    ) -> None:
        typical_maxima = 60, 9, 5, 5, self.pick([0, 900, 900]), 700
        counter_specs = [
            (self.pick([0] * 9 + [0.4] * 10 + [1]), typical_max)
            for typical_max in typical_maxima
        ]
        for day in DAYS:
            for _ in self.visits():
                loaded_at = self.load_time(
                    day + timedelta(days=self.pick([0] * 12 + [1, 2, 3]))
                )
                post_count = self.random.randint(0, 14)
                self.add(
                    "profile_snapshots",
                    account_id,
                    day,
                    self.followers(follower_count),
                    post_count,
                    *NULL_FEED_WEEK,
                    loaded_at,
                )
            for _ in self.visits():
                self.add("profile_insights", account_id, handle, self.load_time(day))
            for follow_type in (
                "FOLLOWER",
                "NON_FOLLOWER",
                self.pick(["UNKNOWN", "follower", "FOLLOWER"]),
            ):
                for _ in self.visits():
                    loaded_at = self.load_time(
                        day + timedelta(days=self.pick([0] * 8 + [1, 2]))
                    )
                    event = self.name(handle), day, follow_type, self.counter(0, 20)
                    self.add("follow_events", account_id, *event, loaded_at)
        for day in INSIGHT_DAYS:
            for post_id, caption, posted_at in posts:
                for _ in self.visits():
                    counters = [self.counter(*spec) for spec in counter_specs]
                    post_metadata = (
                        self.name(handle),
                        post_id,
                        self.pick([caption] * 6 + ["edit"]),
                        posted_at,
                    )
                    self.add(
                        "post_insights",
                        account_id,
                        *post_metadata,
                        *counters,
                        self.load_time(day),
                    )

    def add_shop_data(self, account_id: str, handle: str, is_linked: bool) -> None:
        for _ in self.visits():
            member_uid = len(self.tables["members"]) + 1
            login = f"login{self.random.randrange(900)}"
            linked_account_id = (
                account_id if is_linked or self.chance(0.1) else self.pick(["", None])
            )
            self.add(
                "members",
                0,
                login,
                linked_account_id,
                self.pick(HANDLE_INPUT_FORMATS).format(handle),
                self.pick("yn"),
            )
            for _ in self.visits():
                self.add("sellers", login, self.pick(INTERESTS))
            for _ in range(self.pick([0, 1, 3, 6])):
                totals = (
                    self.counter(0, 50),
                    self.counter(0, 30),
                    self.counter(0, 9_000),
                )
                reported_at = datetime.combine(
                    self.pick([date(2019, 1, 1), *DAYS[6:8]]), time(4)
                )
                self.add(
                    "seller_stats",
                    0,
                    member_uid,
                    login,
                    self.pick(["st-1", "st-2"]),
                    reported_at,
                    *totals,
                )
        for _ in self.visits():
            label = self.name(handle), self.pick(["뷰티", "푸드"]), self.pick("ab")
            self.add("category_labels", account_id, *label, "n")
        for _ in range(self.pick([0, 1, 1, 3])):
            campaign_metrics = self.counter(0.2, 900), self.counter(0.2, 30)
            self.add(
                "campaign_revenue",
                self.name(handle),
                self.pick(["own", "other"]),
                *campaign_metrics,
            )

    def add_creator(self, creator_index: int, handle: str) -> None:
        account_id = (
            self.pick(["", "007", "한", "x" * 20])
            if self.chance(0.04)
            else str(10**16 + creator_index)
        )
        is_linked = self.chance(0.4)
        follower_count = self.pick(FOLLOWER_COUNTS)
        start_time = datetime(2024, 3, 8, 2, 30)
        interval_hours = self.pick([1, 12, 23, 24, 100])
        posts = [
            (
                (
                    self.pick(["", "shared"])
                    if self.chance(0.03)
                    else f"{creator_index}00{post_index}"
                ),
                (
                    self.pick(CAPTIONS)
                    if self.chance(0.6)
                    else f"with @{self.pick(self.handles)}!"
                ),
                start_time + timedelta(hours=interval_hours * self.random.randrange(8)),
            )
            for post_index in range(self.pick([0, 1, 2, 3, 4, 5, 6, 7, 8, 30]))
        ]
        self.add_public_data(account_id, handle, is_linked, follower_count, posts)
        if is_linked:
            self.add_insights(account_id, handle, follower_count, posts)
        self.add_shop_data(account_id, handle, is_linked)


def generate_messy_tables(seed: int, num_creators: int = 500) -> dict[str, list[dict]]:
    builder = _MessyTablesBuilder(seed, num_creators)
    for creator_index, handle in enumerate(builder.handles):
        builder.add_creator(creator_index, handle)
    for rows in builder.tables.values():
        builder.random.shuffle(rows)
    return builder.tables
