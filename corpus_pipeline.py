"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input folder. Its result is
materialised as Parquet in the shared folder, so losing an executor recomputes at most part of one
stage. With a work folder, completed stages also survive an application failure. Extra columns of
any name pass through all stages but the last, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT [--work FOLDER]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creatorgauge.llm import language, mixing, packing, secret_scan
from creatorgauge.llm.near_duplicates import JaccardJoin
from creatorgauge.llm.reports import MIXTURE, default_vocabulary, read_documents
from creatorgauge.session import build_session
from creatorgauge.sources import files
from creatorgauge.sources.scratch import materialize_step, release
from creatorgauge.sources.stores import list_committed_folders, next_numbered_folder
from creatorgauge.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. A missing `lang` is filled in, with
    ties going to the first language. Duplicate rows are kept, and long texts are not truncated.
    """
    return language.keep_known_languages(docs, language.train_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text count as one.
    A text with no words is never a duplicate of another. Long texts are compared without truncation.
    """
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving the surrounding text.

    All rows are kept, including duplicates. Rows without secrets, such as null or empty texts, are unchanged.
    """
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    A null source is treated as its own source. Null and empty texts have no words and are sampled at their
    source's rate, which is 0 if the source has no words at all. Duplicate rows are sampled individually.
    """
    return mixing.mix(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields one chunk containing the end token, and a long text is split into
    multiple chunks. Each duplicate row gets its own chunks.
    """
    # The earlier stages have grown the executor heaps, which leaves less memory for tokenisation.
    return packing.pack(
        packing.tokenise_and_split(docs, default_vocabulary(), bytes_at_once=2 << 20)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _load_or_run_step(
    spark: SparkSession, step: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Load the latest committed output of `step` from `folder`, or run a new attempt if there is none."""
    if committed_paths := list_committed_folders(spark, f"{folder}/attempt=*"):
        return spark.read.parquet(committed_paths[-1])
    return materialize_step(step, next_numbered_folder(spark, f"{folder}/attempt"))


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing the final result to `output` if given.

    Intermediate results stay in scratch storage until the next stage completes. If `work` is set, they
    are checkpointed there, and a rerun on the same input files resumes after the last completed stage.
    Adding or changing a file reruns all stages. Use a new work folder after changing a stage or its settings.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = (
        work
        and f"{work}/input={files.compute_listing_digest(spark, table_path(sf_dir, 'documents'))}"
    )
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        step = partial(stage, spark, docs, sf_dir)
        output_path = output if stage_number == len(STAGES) else None
        if checkpoint_dir and not output_path:
            result_df = _load_or_run_step(
                spark, step, f"{checkpoint_dir}/{stage_number}-{name}"
            )
        else:
            result_df = materialize_step(step, output_path)
        release(docs)
        docs = result_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, to resume from after a stop",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, arguments.output, arguments.work)
