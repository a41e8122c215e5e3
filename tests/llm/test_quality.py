from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import avg, col, count_if, lit

from creatorgauge.llm import quality, reports, reports_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    read_sample_rows,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, create_df, get_initial_plan


def test_metrics_match_hand_computed_values(spark):
    filler = " ".join(f"w{i:02}" for i in range(40))
    texts = [
        "a b c d e f a b c d e",
        "x x x x x x",
        "é\U0001f600 <#>\n\n \né\U0001f600 <#>\n \né\U0001f600 <#>\r",
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[4:]} a b c d e",
        None,
    ]
    metrics_df = quality.compute_quality_metrics(
        create_documents_df(spark, make_document_rows(texts)), col("source")
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    expected = [
        (0, 11, 11, 0, 0, 10, True),
        (1, 6, 6, 0, 0, 6, True),
        (2, 6, 15, 9, 1, 0, True),
        (3, 50, 130, 0, 0, 10, False),
        (4, 49, 127, 0, 0, 10, True),
        (5, 0, 0, 0, 0, 0, True),
    ]
    assert_rows(metrics_df.select(columns), expected)
    assert "Python" not in get_initial_plan(metrics_df)


def test_evaluation_lists_each_failed_rule(spark):
    twenty_words = " ".join(f"w{i}" for i in range(20))
    texts = [f"{twenty_words}#$", f"{twenty_words}#$%", "x " * 20, "# # # # # #", None]
    evaluated_df = quality.evaluate_documents(
        create_documents_df(spark, make_document_rows(texts)), lit(None).cast("string")
    )
    expected = [
        (0, [], False, True),
        (1, ["symbols"], False, False),
        (2, ["repetitive"], True, False),
        (3, ["short", "repetitive", "symbols"], True, False),
        (4, ["short"], True, False),
    ]
    assert_rows(
        evaluated_df.select("doc_id", "failed_rules", "base_failed", "kept"), expected
    )


def test_filter_decisions_agree_with_labels(spark, sample_data):
    sample_dir = sample_data / "sf0.01"
    labels = spark.read.parquet(str(sample_dir / "labels.parquet"))
    labelled_df = reports.document_quality(spark, str(sample_dir)).join(
        labels, "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.95


def test_filter_returns_passing_rows_unchanged(spark, odd, empty):
    for sf_dir, rows in ((odd, make_edge_case_rows()), (empty, [])):
        docs = reports.read_documents(spark, sf_dir)
        filtered_df = quality.keep_good_documents(docs, col("source"))
        assert filtered_df.dtypes == docs.dtypes
        assert_rows(
            filtered_df.select(docs.columns[:5]),
            [row for row in rows if len((row[1] or "").split()) >= 10],
        )


def test_low_quality_host_is_dropped_unless_sample_is_small(spark):
    rng = random.Random(3)
    hosts = {
        "spam": (5, 45),
        "small": (1, 2),
        None: (2, 30),
        **{f"site{n}": (19, 1) for n in range(30)},
    }
    rows = [
        (0, generate_text(rng, size), "aa", host, 0)
        for host, (num_passing, num_failing) in hosts.items()
        for size in [40] * num_passing + [3] * num_failing
    ]
    evaluated_df = quality.evaluate_documents(
        create_documents_df(spark, rows), col("source")
    )
    retained_counts = dict(evaluated_df.groupBy("host").agg(count_if("kept")).collect())
    assert retained_counts == {
        host: num_passing for host, (num_passing, _) in hosts.items()
    } | {"spam": 0}
    filtered_df = quality.keep_good_documents(
        create_documents_df(spark, rows), col("source")
    )
    assert (
        dict(filtered_df.groupBy("source").count().collect()) | {"spam": 0}
        == retained_counts
    )


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(4)
    sizes = [rng.randint(5, 200) for _ in range(4_000)]
    rows = [(size, rng.binomialvariate(size, rng.betavariate(2, 18))) for size in sizes]
    prior = quality.fit_prior(
        create_df(spark, "host_documents long, host_failures long", rows)
    )
    assert prior == pytest.approx((0.1, 20), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = create_df(
        spark, "url string", [["https://WWW.Example.org:8/a?b"], ["not a url"], [None]]
    )
    assert_rows(
        urls.select(quality.extract_host(col("url"))), [["example.org"], [None], [None]]
    )


def test_report_matches_sql(spark, sample_data, odd, empty):
    for sf_dir in (str(sample_data / "sf0.01"), odd, empty):
        assert_matches_sql(
            reports.document_quality(spark, sf_dir),
            sf_dir,
            reports_sql.DOCUMENT_QUALITY,
        )


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    passes = not base_failed and 10 * n_symbols <= len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        passes,
    )


def test_report_matches_reference_implementation(spark, sample_data, odd):
    sample_dir = sample_data / "sf0.01"
    for sf_dir, rows in (
        (str(sample_dir), read_sample_rows(sample_dir)),
        (odd, make_edge_case_rows()),
    ):
        metrics, failures = [
            reference_quality_metrics(row[1]) for row in rows
        ], defaultdict(list)
        for row, (*_, passes) in zip(rows, metrics):
            failures[row[3]].append(not passes)
        failures.pop(None, None)
        rates, sampling_noise = list(map(fmean, failures.values())), fmean(
            1 / len(flags) for flags in failures.values()
        )
        correlation = (
            pvariance(rates) / (fmean(rates) * (1 - fmean(rates))) - sampling_noise
        ) / (1 - sampling_noise)
        prior_strength = (
            min(max(1 / correlation - 1, 2), 1_000) if correlation > 0 else 1_000
        )
        smoothed_rates = {
            host: (sum(flags) + fmean(rates) * prior_strength)
            / (len(flags) + prior_strength)
            for host, flags in failures.items()
        }
        expected = [
            (
                row[0],
                *counts,
                passes and smoothed_rates.get(row[3], 0) <= 0.5,
                row[3],
                smoothed_rates.get(row[3]),
            )
            for row, (*counts, passes) in zip(rows, metrics)
        ]
        assert_rows(
            reports.document_quality(spark, sf_dir).drop("failed_rules"), expected
        )
