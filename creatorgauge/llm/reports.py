"""Reports that run each operator over a full table with production settings, returning one row per input.

`data_dir` contains `documents.parquet`, `pages.parquet` and `embeddings.parquet`. Texts, spans and token
ids are reported as digests, so that two runs can be compared without keeping a copy of the corpus.
"""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    get,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from creatorgauge.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    secret_scan,
    shared_passages,
    vector_codes,
    warc,
    whitening,
)
from creatorgauge.llm.columns import document_key, text_bytes, text_or_empty
from creatorgauge.llm.exact_duplicates import ExactDuplicates, collapse_white_space
from creatorgauge.llm.near_duplicates import JaccardJoin
from creatorgauge.llm.vectors import to_fixed_point
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize, new_scratch_path
from creatorgauge.sources.tables import table_path

MIXTURE = mixing.Mixture(mixing.cyclic_weights([3, 1, 2]), volume=1.5, max_repeats=2)
VOCABULARY = "byte_bpe_50k.json"
# The pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
# Embeddings are reported as fixed-point integers in steps of 1 / 1024, so their sums are exact.
EMBEDDING_SCALE = 1024
WHITENING_OFFSET, WHITENED_COMPONENTS = 100_000, 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(
    spark: SparkSession, data_dir: str, *extra_cols: str, offset: int = 0
) -> DataFrame:
    """Read the embeddings as fixed-point integers, materialized because fitting scans them several times."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return materialize(
        embeddings.select(
            "vec_id",
            to_fixed_point(EMBEDDING_SCALE, offset).alias("embedding"),
            *extra_cols,
        )
    )


def default_vocabulary() -> Path:
    """Return the vocabulary file path in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, permitted usage and matching sentence ids."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "usage", "sentence_ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. A fifth are `held_out` of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", coalesce(fold == 0, lit(True))
    )
    model = language.train_languages(docs.where("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filter, using `source` as the host."""
    evaluated = quality.evaluate_documents(
        read_documents(spark, data_dir), col("source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        failed_rules,
        "host",
        "host_failure_rate",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the group of exact and near duplicates that each document belongs to."""
    return JaccardJoin(read_documents(spark, data_dir)).groups()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicate substrings of 400 bytes.

    `shares_passage` flags documents that share over 50 consecutive words with another, which can be under 400 bytes.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = length(text_bytes()).cast("long")
    shared_flags = shared_passages.find_shared_passage_keys(docs).withColumn(
        "shares_passage", lit(True)
    )
    removal_stats = repeats.remove_repeats(docs).select(
        document_key().alias("document"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        join_aggregated(removal_stats, shared_flags, ["document"], "left")
        .fillna({"shares_passage": False})
        .drop("document")
    )


def packing_layout(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report the position of every document chunk after packing into sequences of 1,024 tokens."""
    chunks = packing.tokenise_and_split(
        read_documents(spark, data_dir), vocabulary or default_vocabulary()
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write all pages to WARC archives in `output_dir` (scratch by default) and return an index of their contents."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    archives = warc.write_pages(
        spark.read.parquet(table_path(data_dir, "pages")), output_dir, captured_at
    )
    (max_record_bytes,) = archives.agg(zeroifnull(F.max("max_record_bytes"))).first()
    return warc.page_index(
        warc.read_archives(spark, output_dir, max_record_bytes=max_record_bytes)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact duplicate group, after collapsing whitespace."""
    digest = sha2(collapse_white_space(text_or_empty()), 256).alias("text_sha256")
    groups = ExactDuplicates(read_documents(spark, data_dir), carried=[digest]).groups()
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _scaled_squared_deviation(moments: whitening.Moments) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by n^2, with up to 38 digits.

    Decimal arithmetic is slow, so it is used only for rows that overflow 64 bits. The result is null if
    the decimal also overflows, and for all rows if a sum is too large to represent exactly as a double.
    """
    sums = array(
        *(lit(int(total) if abs(total) < 2**53 else None) for total in moments.sums)
    ).cast("array<long>")
    deviations = zip_with(
        "embedding",
        sums,
        lambda x, total: try_subtract(try_multiply(x, lit(moments.n)), total),
    )

    def sum_of_squares(data_type: str) -> Column:
        def add_square(acc: Column, deviation: Column) -> Column:
            return try_add(acc, try_multiply(deviation.cast(data_type), deviation))

        return aggregate(deviations, lit(0).cast(data_type), add_square)

    return coalesce(sum_of_squares("long"), sum_of_squares("decimal(38)"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top eight whitened components of each valid embedding, one per row, with the fit error.

    `deviation` grows quadratically with the row count. It is null when it overflows 64 bits, in
    which case the value is only available in `wide_deviation`.
    """
    vectors = read_embeddings(spark, data_dir, offset=WHITENING_OFFSET)
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    projected = whitening.whiten(vectors, model)
    whitened = materialize(
        projected.select(
            "vec_id",
            "whitened",
            _scaled_squared_deviation(model.fitted).alias("deviation"),
        )
    )
    explained = array(*map(lit, model.explained.tolist())).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.fitted.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(explained, "place").alias("explained"),
        lit(whitening.identity_error(whitened, model)).alias("identity_error"),
        col("deviation").cast("string").alias("wide_deviation"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's four-byte code, its quantization error and the total error for its label.

    Errors that overflow 64 bits are null.
    """
    vectors = read_embeddings(spark, data_dir, "label")
    codebooks = vector_codes.train_codebooks(vectors)
    encoded = vector_codes.encode_vectors(vectors, codebooks)
    # Nulls inside structs compare equal, so wrapping the label makes the join null-safe.
    codes = materialize(
        encoded.select("vec_id", "code", "error", struct("label").alias("label"))
    )
    label_error = when(count("error") == count("code"), try_sum("error"))
    totals = codes.groupBy("label").agg(label_error.alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_aggregated(codes.where("code IS NOT NULL"), totals, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
