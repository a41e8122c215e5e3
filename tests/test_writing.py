"""Tests for writing rows to period partitions without a task buffering them all. All IDs are synthetic."""

from __future__ import annotations

import pytest

from creatorgauge.session import default_setting


def test_default_setting_persists_until_outermost_exit_and_preserves_existing_config(
    spark,
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_setting(session, config_key, "5"):
        with default_setting(session, config_key, "5"):
            pass
        assert session.conf.get(config_key) == "5"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "2")
    with default_setting(session, config_key, "5"):
        assert session.conf.get(config_key) == "2"
    assert session.conf.get(config_key) == "2"
