"""Metric definitions: DataFrame transformations that do not depend on paths or run dates."""

ACCOUNT_WEEK_KEYS = ["iso_year", "iso_week", "acnt_id"]
POST_WEEK_KEYS = ["iso_year", "iso_week", "media_id"]
ACCOUNT_DAY_KEYS = ["load_day", "acnt_id"]
