from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from creatorgauge import cli
from creatorgauge.functions.tiers import TierScheme
from creatorgauge.jobs import JOBS


@pytest.mark.parametrize(
    "arguments", [[], *[[name] for name in JOBS]], ids=["overview", *JOBS]
)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_options_are_parsed_into_job_arguments():
    command_line = "score_connected_wide_tiers --run-date 2025-02-03 --tiers 1,2,3,4 --zero-views skip --output out"
    args = cli.build_parser().parse_args(command_line.split())
    assert (args.run_date, args.tiers, args.zero_views) == (
        date(2025, 2, 3),
        TierScheme(1, 2, 3, 4),
        "skip",
    )


def test_clean_handles_matches_members_who_entered_profile_urls(spark, messy, tmp_path):
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "member_lookup",
            "--data",
            messy,
            "--clean-handles",
            "gram.example",
            "--save",
            output_path,
        ]
    )
    assert (
        spark.read.parquet(output_path)
        .where("member_uid <> cleaned_member_uid")
        .isEmpty()
    )
