from __future__ import annotations

import inspect
import random

import pytest
from pyspark.errors import AnalysisException

from creatorgauge.llm import cli, reports, warc
from tests.llm.corpus import create_documents_df, generate_text, make_document_rows
from tests.support import create_df


def test_steps_can_be_chained(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 30) for _ in range(4)]
    create_documents_df(
        spark, make_document_rows([*clean_texts, clean_texts[0], "too short"])
    ).write.parquet(str(tmp_path / "0"))
    steps = [
        ["keep_good_documents"],
        ["drop_near_duplicates", "--percent", "90"],
        ["drop_repeated_passages"],
        ["mix_sources", "--weights", '{"web": 1}', "--volume", "2"],
        [
            "pack_sequences",
            "--vocabulary",
            str(reports.default_vocabulary()),
            "--capacity",
            "4096",
        ],
    ]
    for i, step in enumerate(steps):
        cli.main([*step, str(tmp_path / str(i)), str(tmp_path / str(i + 1))], spark)
    (sequence,) = spark.read.parquet(str(tmp_path / str(len(steps)))).collect()
    assert sorted(sequence.doc_ids) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_reads_archive_directory_and_refuses_to_overwrite_output(spark, tmp_path):
    pages = create_df(
        spark,
        "page_id long, url string, html string",
        [(1, "https://a.example", "<p>")],
    )
    warc.write_pages(pages, str(tmp_path / "crawl"), reports.UNKNOWN_CAPTURE_TIME)
    args = ["read_archives", str(tmp_path / "crawl"), str(tmp_path / "records")]
    cli.main(args, spark)
    assert [row.payload for row in spark.read.parquet(args[-1]).collect()] == [b"<p>"]
    cli.main(["restore_pages", str(tmp_path / "crawl"), str(tmp_path / "pages")], spark)
    assert spark.read.parquet(str(tmp_path / "pages")).collect() == pages.collect()
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args, spark)


@pytest.mark.parametrize(
    "name",
    [
        "scan_licenses",
        "keep_known_languages",
        "remove_repeats",
        "earlier_matches",
        "redact_secrets",
    ],
)
def test_parsed_options_match_step_signature(name):
    options = vars(cli.build_parser().parse_args([name, "in", "out"]))
    step, *_ = (options.pop(key) for key in ("step", "read", "input", "output"))
    inspect.signature(step).bind("docs", **options)
