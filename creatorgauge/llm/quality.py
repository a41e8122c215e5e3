"""Quality rules for documents and for the hosts that they come from, in SQL functions alone.

A host whose documents mostly fail the rules is not trusted with those that happen to pass. Its
failure rate is shrunk towards that of all hosts by a beta prior fitted to them, so that a small
host is not condemned for a few documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from creatorgauge.llm.columns import WORD, document_key, let, text_or_empty, split_words
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize

MIN_WORDS = 10
# At most this percentage of the words may lie in windows of five words that the text repeats.
MAX_REPEAT_PERCENT, REPEAT_WINDOW = 20, 5
# At most this many symbols may come with a hundred words (after Rae et al., 2021).
MAX_SYMBOL_PERCENT, SYMBOLS = 10, "[#*$%&|<>]"
MAX_HOST_FAILURE_RATE = 0.5
# The prior counts as this many documents at least, and at most, whatever the fit says.
MIN_PRIOR_DOCUMENTS = 2.0
MAX_PRIOR_DOCUMENTS = 1_000.0

_FAILS_ANY_RULE = "array_size(failed_rules) > 0"


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL without a leading `www.`, or null where there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _count_duplicates(values: Column) -> Column:
    """How many of the values equal an earlier one."""
    return let(
        values, lambda listed: array_size(listed) - array_size(array_distinct(listed))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Sorting brings equal windows together, which keeps a long text from costing quadratic time."""

    def repeated(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            neighbours = (get(ordered, place + step)["words"] for step in (-1, 1))
            return entry["words"].isin(*neighbours)

        return F.filter(ordered, has_twin)["start"]

    numbered = transform(
        windows, lambda text, start: struct(text.alias("words"), start.alias("start"))
    )
    starts = let(sort_array(numbered), repeated)
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1))
    )
    return when(
        _count_duplicates(windows) > 0, array_size(array_distinct(covered))
    ).otherwise(0)


def _word_counts(listed: Column) -> Column:
    count = array_size(listed)
    windows = transform(
        sequence(lit(0), count - REPEAT_WINDOW),
        lambda start: concat_ws(
            " ", *(listed[start + step] for step in range(REPEAT_WINDOW))
        ),
    )
    repeats = when(
        count > REPEAT_WINDOW, let(windows, _count_words_in_repeats)
    ).otherwise(0)
    return struct(
        count.cast("long").alias("n_words"),
        length(concat_ws("", listed)).cast("long").alias("word_chars"),
        repeats.cast("long").alias("n_repeat_words"),
    )


def compute_quality_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Each row's `doc_id`, `host` and counts, and its `failed_rules` among `short`, `repetitive`, `symbols`.

    `word_chars` counts the code points in words, `n_symbols` the characters of `SYMBOLS`,
    `n_dup_lines` the lines with a word that equal an earlier line, and `n_repeat_words` the words
    in windows that occur twice or more. All are 0 for a null text, which is therefore short.
    `base_failed` says whether it is short or repetitive, the two rules that suit code and markup too.
    A very long text is measured whole, which takes a sort of its windows and memory for them all.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id",
        host.alias("host"),
        regexp_count(text, lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _count_duplicates(lines).cast("long").alias("n_dup_lines"),
        inline_outer(array(let(split_words(text), _word_counts))),
    )
    fails = {
        "short": col("n_words") < MIN_WORDS,
        "repetitive": 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words"),
        "symbols": 100 * col("n_symbols") > MAX_SYMBOL_PERCENT * col("n_words"),
    }
    names = array_compact(
        array(*(when(failed, name) for name, failed in fails.items()))
    )
    return counted.withColumns(
        {"base_failed": fails["short"] | fails["repetitive"], "failed_rules": names}
    )


class BetaPrior(NamedTuple):
    """A failure rate, and the number of documents that it counts as."""

    mean: float
    documents: float


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the beta-binomial model to the hosts' `host_documents` and `host_failures` by its moments.

    Hosts count alike, so the largest does not become the norm. The more their rates vary beyond
    what sampling explains, the weaker the prior.
    """
    rate = col("host_failures") / col("host_documents")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_documents"))
    ).first()
    if mean in (None, 0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_DOCUMENTS)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    documents = 1 / max(correlation, 1 / (MAX_PRIOR_DOCUMENTS + 1)) - 1
    return BetaPrior(mean, max(documents, MIN_PRIOR_DOCUMENTS))


def evaluate_hosts(
    measured: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Per `host`: its documents and failures, the shrunk `host_failure_rate`, and `host_rejected`."""
    hosts = materialize(
        measured.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            count_if(expr(_FAILS_ANY_RULE)).alias("host_failures"),
        )
    )
    mean, documents = fit_prior(hosts)
    shrunk = F.round(
        (col("host_failures") + mean * documents) / (col("host_documents") + documents),
        9,
    )
    return hosts.withColumns(
        {"host_failure_rate": shrunk, "host_rejected": shrunk > max_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame, host: Column, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Each row's measures beside its host's verdict. It is `kept` if neither it nor its host failed.

    A row whose `host` is null is judged alone. A repeated row counts each time, and a host whose
    rate equals the limit passes.
    """
    measured = materialize(compute_quality_metrics(docs, host))
    judged = join_aggregated(
        measured, evaluate_hosts(measured, max_failure_rate), ["host"], "left"
    )
    return judged.withColumn(
        "kept", expr(f"NOT ({_FAILS_ANY_RULE} OR host_rejected IS TRUE)")
    )


def keep_good_documents(
    docs: DataFrame, host: Column, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns. Texts are measured once."""
    key = struct(document_key().alias("document"), host.alias("host"))
    judged = evaluate_documents(
        docs.select(key.alias("doc_id"), "text"), col("doc_id.host"), max_failure_rate
    )
    rejected = judged.where("NOT kept").selectExpr("doc_id AS key").distinct()
    rows = docs.select(
        key.cast(rejected.schema["key"].dataType).alias("key"), struct("*").alias("row")
    )
    return join_aggregated(rows, rejected, ["key"], "left_anti").select("row.*")
