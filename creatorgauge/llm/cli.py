"""Run one operator from the command line: `python -m creatorgauge.llm STEP INPUT OUTPUT`.

Steps read and write Parquet, so the output of one that returns documents is the input of the next.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from creatorgauge.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    secret_scan,
    warc,
    winnowing,
)
from creatorgauge.llm.exact_duplicates import PREFIX_BYTES, ExactDuplicates
from creatorgauge.llm.near_duplicates import JaccardJoin
from creatorgauge.llm.shared_passages import MIN_WORDS, flag_shared_passages
from creatorgauge.llm.shingles import Similarity
from creatorgauge.llm.vector_codes import (
    ENTRIES,
    PARTS,
    ROUNDS,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from creatorgauge.llm.vectors import to_fixed_point
from creatorgauge.llm.whitening import (
    extend_whitening,
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)
from creatorgauge.session import build_session


def keep_known_languages(docs: DataFrame, min_score: float) -> DataFrame:
    """Learn the languages from the labelled documents, and drop those that are in none of them."""
    return language.keep_known_languages(
        docs, language.train_languages(docs), min_score
    )


def keep_good_documents(
    docs: DataFrame, host: str, max_failure_rate: float
) -> DataFrame:
    """Drop the documents that fail a quality rule, and all those of hosts that fail too often."""
    return quality.keep_good_documents(docs, col(host), max_failure_rate)


def drop_exact_duplicates(docs: DataFrame, prefix_bytes: int) -> DataFrame:
    """Keep the document with the least id among those that differ in white space at most."""
    return ExactDuplicates(docs, prefix_bytes=prefix_bytes).deduplicated()


def drop_near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the document with the least id of each group of exact and near copies."""
    return JaccardJoin(docs, Similarity(width, percent)).deduplicated()


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    volume: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    return mixing.mix(
        docs, mixing.Mixture(mixing.named_weights(weights), volume, max_repeats, seed)
    )


def pack_sequences(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, one to a row."""
    return packing.assemble_sequences(
        packing.pack(
            packing.tokenise_and_split(docs, vocabulary, capacity, end_id), capacity
        )
    )


def whiten_embeddings(
    vectors: DataFrame, components: int | None, model: str | None, extend: str | None
) -> DataFrame:
    """Add each embedding's values on the leading principal components, scaled to variance 1."""
    if extend:
        fitted = extend_whitening(
            load_whitening(vectors.sparkSession, extend), vectors, components
        )
    else:
        fitted = fit_whitening(vectors, components)
    if model:
        save_whitening(vectors.sparkSession, fitted, model)
    return whiten(vectors, fitted)


def apply_whitening(vectors: DataFrame, model: str) -> DataFrame:
    """Whiten embeddings by a stored model, so that they compare with those whitened before."""
    return whiten(vectors, load_whitening(vectors.sparkSession, model))


def compress_embeddings(
    vectors: DataFrame,
    codebooks: str,
    scale: int,
    parts: int,
    entries: int,
    rounds: int,
) -> DataFrame:
    """Replace each embedding by a code of one byte per part, and store the codebooks that decode it."""
    integers = vectors.withColumn("embedding", to_fixed_point(scale))
    books = replace(train_codebooks(integers, parts, entries, rounds), scale=scale)
    save_codebooks(vectors.sparkSession, books, codebooks)
    return encode_vectors(integers, books).drop("embedding")


def encode_embeddings(vectors: DataFrame, codebooks: str) -> DataFrame:
    """Replace each embedding by its code in stored codebooks, so that it compares with those coded before."""
    books = load_codebooks(vectors.sparkSession, codebooks)
    return encode_vectors(
        vectors.withColumn("embedding", to_fixed_point(books.scale)), books
    ).drop("embedding")


def decode_embeddings(codes: DataFrame, codebooks: str) -> DataFrame:
    """Add the embedding that each code stands for, in the middle of the steps that it was rounded down to."""
    books = load_codebooks(codes.sparkSession, codebooks)
    embedding = transform("decoded", lambda entry: (entry + 0.5) / books.scale)
    return (
        decode_vectors(codes, books).withColumn("embedding", embedding).drop("decoded")
    )


def read_archives(records: DataFrame) -> DataFrame:
    """List the records of the Zstandard WARC archives in a folder. A damaged one fails the step."""
    return records.drop("error")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m creatorgauge.llm", description="Prepare text for training."
    )
    steps = parser.add_subparsers(required=True, metavar="STEP")

    def add(
        step: Callable[..., DataFrame], **defaults: float | str
    ) -> argparse.ArgumentParser:
        summary = step.__doc__.splitlines()[0]
        command = steps.add_parser(step.__name__, help=summary, description=summary)
        command.set_defaults(step=step, read=_read_parquet)
        command.add_argument("input", help="the file or folder to read")
        command.add_argument("output", help="a new folder for the result")
        for name, value in defaults.items():
            flag = "--" + name.replace("_", "-")
            command.add_argument(
                flag, type=type(value), default=value, help=f"default {value}"
            )
        return command

    add(read_archives).set_defaults(read=warc.read_archives)
    add(warc.restore_pages).set_defaults(read=warc.read_archives)
    add(licenses.scan_licenses)
    add(keep_known_languages, min_score=language.MIN_SCORE)
    add(
        keep_good_documents,
        host="source",
        max_failure_rate=quality.MAX_HOST_FAILURE_RATE,
    )
    add(drop_exact_duplicates, prefix_bytes=PREFIX_BYTES)
    add(drop_near_duplicates, width=Similarity.width, percent=Similarity.percent)
    add(repeats.remove_repeats, min_length=repeats.MIN_LENGTH)
    add(repeats.drop_repeated_passages, min_length=repeats.MIN_LENGTH)
    add(flag_shared_passages, min_words=MIN_WORDS)
    add(winnowing.earlier_matches, k=winnowing.GRAM_LENGTH, window=winnowing.WINDOW)
    add(secret_scan.redact_secrets)
    mix = add(
        mix_sources,
        volume=mixing.Mixture.volume,
        max_repeats=mixing.Mixture.max_repeats,
        seed=0,
    )
    mix.add_argument(
        "--weights",
        type=json.loads,
        required=True,
        help='as {"books": 3}; other sources are left out',
    )
    pack = add(
        pack_sequences, capacity=packing.SEQUENCE_TOKENS, end_id=packing.END_OF_DOCUMENT
    )
    pack.add_argument(
        "--vocabulary", required=True, help="a JSON file of the tokenizers library"
    )
    fit = add(whiten_embeddings)
    fit.add_argument("--components", type=int, help="default all")
    fit.add_argument("--model", help="a new folder for the fitted model")
    fit.add_argument(
        "--extend",
        help="a stored model, whose vectors count in the fit without being read",
    )
    add(apply_whitening).add_argument(
        "--model", required=True, help="the folder that whiten_embeddings wrote"
    )
    compress = add(
        compress_embeddings, scale=1024, parts=PARTS, entries=ENTRIES, rounds=ROUNDS
    )
    compress.add_argument(
        "--codebooks", required=True, help="a new folder for the codebooks"
    )
    for step in (encode_embeddings, decode_embeddings):
        add(step).add_argument(
            "--codebooks",
            required=True,
            help="the folder that compress_embeddings wrote",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = vars(build_parser().parse_args(arguments))
    step, read, source, output = (
        options.pop(name) for name in ("step", "read", "input", "output")
    )
    step(read(spark or build_session(), source), **options).write.parquet(output)
