"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram's vector is the product of its letter
vectors, each rotated by its position, and a text's vector is the sum over its trigrams. A language's
prototype is the same sum over all its training texts, and a text is assigned to the prototype with
the highest cosine similarity. Trigrams are weighted by the square root of their count so that a few
frequent words do not dominate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from creatorgauge.llm.batches import Columns, batch_udf, map_batches
from creatorgauge.llm.columns import (
    join_lookup_column,
    document_key,
    text_or_empty,
    unique_column_name,
)
from creatorgauge.operators.joins import union_by_name
from creatorgauge.sources.scratch import materialize

UNDETERMINED = "und"
DIMENSIONS = 4_096
# Prototypes are sent to tasks in blocks of this size (8 MB). Each block requires one pass over the texts.
LANGUAGES_PER_BLOCK = 256
# Three standard deviations above chance: the cosine of unrelated vectors has mean 0 and standard deviation 1/64.
MIN_SCORE = 3 / DIMENSIONS**0.5

# A long text's vector is the sum of its segment vectors. Segments are processed in chunks to bound memory use.
_SEGMENT_CHARS = 1 << 16
_CHUNK_CHARS = 1 << 20
_CHUNK_SEGMENTS = 256
_TRIGRAM_BATCH_SIZE = 512
_CODE_POINT_BITS = 21


def _letter_bits(code_points: np.ndarray) -> np.ndarray:
    """Generate a bit-packed vector for each code point using SplitMix64. A set bit represents -1."""
    num_words = DIMENSIONS // 64
    state = (code_points[:, None] * num_words + np.arange(num_words)).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state ^ state >> 31).astype("<u8").view(np.uint8)


def _bind(trigrams: np.ndarray) -> np.ndarray:
    """Return each trigram's vector as bits. Multiplying signs is equivalent to XOR on their bits."""
    packed_bits = np.zeros((len(trigrams), DIMENSIONS // 8), np.uint8)
    for position in range(3):
        letters, inverse = np.unique(
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1,
            False,
            True,
        )
        packed_bits ^= np.roll(_letter_bits(letters), position, axis=1)[inverse]
    return np.unpackbits(packed_bits, axis=1)


def _bundle(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dtype: type,
) -> np.ndarray:
    """Sum the weighted trigram vectors of each group. Integer weights make the sums order-independent."""
    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
    weights = np.rint(8 * np.sqrt(counts))
    negative_sums = np.zeros((num_groups, DIMENSIONS), dtype)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        batch = unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        in_batch = (inverse >= start) & (inverse < start + len(batch))
        weight_matrix = np.zeros((num_groups, len(batch)), dtype)
        weight_matrix[group_ids[in_batch], inverse[in_batch] - start] = weights[
            in_batch
        ]
        negative_sums += weight_matrix @ _bind(batch).astype(dtype)
    return np.bincount(group_ids, weights, num_groups)[:, None] - 2 * negative_sums


def _count_trigrams(
    segments: Sequence[str], group_ids: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return group IDs, trigrams and counts. Trigrams are centred on a letter; non-letters count as spaces."""
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [0, *(point for point in unique_points if chr(point).isalpha())]
    )
    code_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    base = len(alphabet)
    code_lookup[alphabet] = np.arange(base)
    codes = code_lookup[code_points]
    lengths = np.array(list(map(len, segments)))
    is_middle = codes > 0
    is_middle[lengths.cumsum() - lengths] = is_middle[lengths.cumsum() - 1] = False
    keys = (
        (np.repeat(group_ids, lengths)[1:-1] * base + codes[:-2]) * base + codes[1:-1]
    ) * base + codes[2:]
    keys, counts = np.unique(keys[is_middle[1:-1]], return_counts=True)
    trigrams = sum(
        alphabet[keys // base**position % base] << position * _CODE_POINT_BITS
        for position in range(3)
    )
    return keys // base**3, trigrams, counts


def _iter_text_chunks(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield chunks of overlapping, lower-cased segments with the index of each segment's source text."""
    text_indices, segments, num_chars = [], [], 0
    for text_index, text in enumerate(texts):
        padded = f" {text.lower()} "
        for start in range(0, len(padded) - 2, _SEGMENT_CHARS):
            text_indices.append(text_index)
            segments.append(padded[start : start + _SEGMENT_CHARS + 2])
            num_chars += len(segments[-1])
            if num_chars >= _CHUNK_CHARS or len(segments) == _CHUNK_SEGMENTS:
                yield text_indices, segments
                text_indices, segments, num_chars = [], [], 0
    if segments:
        yield text_indices, segments


def vectorise_texts(texts: Sequence[str]) -> np.ndarray:
    """Encode each text as a row of `DIMENSIONS` values. Texts without letters get a zero vector."""
    vectors = np.zeros((len(texts), DIMENSIONS))
    for text_indices, segments in _iter_text_chunks(texts):
        trigram_counts = _count_trigrams(segments, range(len(segments)))
        for text_index, vector in zip(
            text_indices, _bundle(*trigram_counts, len(segments), np.float32)
        ):
            vectors[text_index] += vector
    return vectors


@dataclass(frozen=True)
class Prototypes:
    """A block of languages in alphabetical order, with their prototypes as unit-norm rows."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        vectors = vectorise_texts(texts)
        for dot_products, norm in zip(
            vectors @ self.prototypes.T, np.linalg.norm(vectors, axis=1)
        ):
            if norm and self.languages:
                scores = np.maximum(dot_products / norm, 0).round(9)
                yield self.languages[scores.argmax()], scores.max()
            else:
                yield UNDETERMINED, 0.0


@dataclass(frozen=True)
class LanguageModel:
    """A materialised `table` with one prototype `vector` per `lang`. `size` is the number of languages."""

    table: DataFrame
    size: int

    def blocks(self) -> Iterator[Prototypes]:
        """Collect the prototypes one block at a time. An empty model yields one empty block."""
        remaining = self.table
        for _ in range(0, max(self.size, 1), LANGUAGES_PER_BLOCK):
            languages = [
                row.lang
                for row in remaining.select("lang")
                .orderBy("lang")
                .take(LANGUAGES_PER_BLOCK)
            ]
            vectors_by_lang = dict(
                self.table.where(col("lang").isin(languages)).collect()
            )
            vectors = np.array([vectors_by_lang[lang] for lang in languages]).reshape(
                len(languages), DIMENSIONS
            )
            yield Prototypes(
                tuple(languages),
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            )
            remaining = self.table.where(col("lang") > max(languages, default=""))


def _count_trigrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, segments in _iter_text_chunks(text.as_py() for text in texts):
                _, trigrams, counts = _count_trigrams(segments, [0] * len(segments))
                yield {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }


def _compute_partial_prototypes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            trigrams = language_rows["trigram"].to_numpy()
            counts = language_rows["count"].to_numpy()
            vectors = _bundle(np.zeros_like(counts), trigrams, counts, 1, np.float64)
            yield {"lang": [language.as_py()], "vector": list(vectors)}


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a prototype for each `lang` on all its texts. Rows with no language or no letters are ignored."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    counts = map_batches(
        labelled, _count_trigrams_by_language, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    table = materialize(
        map_batches(
            totals, _compute_partial_prototypes, "lang string, vector array<double>"
        )
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"].alias("vector"))
    )
    return LanguageModel(table, table.count())


def _predict_language(block: Prototypes) -> Column:
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, _CHUNK_SEGMENTS)
            for start in range(0, len(texts), _CHUNK_SEGMENTS)
        )
        return pa.array(
            [
                prediction
                for chunk in chunks
                for prediction in block.predict(chunk.to_pylist())
            ],
            result_type,
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again when filtering on its result.
    return batch_udf(
        predict, "struct<lang_pred: string, score: double>"
    ).asNondeterministic()(text_or_empty())


def _predict_across_blocks(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the best prediction (`value`) per document `key`. Each pass is materialised so tasks hold only one block."""
    key = document_key().alias("key")
    predictions = union_by_name(
        materialize(docs.select(key, _predict_language(block).alias("value")))
        for block in model.blocks()
    )
    return predictions.groupBy("key").agg(
        expr("min_by(value, struct(-value.score, value.lang_pred)) AS value")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its cosine similarity from 0 to 1 (`score`).

    Predictions use the full text and nothing else, and support any number of languages. Ties are
    broken alphabetically. A text without letters gets `und` with a score of 0, as does every text
    if the model is empty.
    """
    prediction_col = unique_column_name(docs, "prediction")
    if model.size <= LANGUAGES_PER_BLOCK:
        predicted = docs.withColumn(
            prediction_col, _predict_language(next(model.blocks()))
        )
    else:
        predicted = join_lookup_column(
            docs, document_key(), _predict_across_blocks(docs, model), prediction_col
        )
    return predicted.withColumns(
        {field: col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score`, which by default excludes chance matches.

    A null `lang` is filled with the prediction. An empty model cannot score documents, so every
    document that contains a letter is retained.
    """
    if not model.size:
        return docs.where(col("text").rlike(r"\p{L}"))
    predicted = identify_languages(
        docs.select("doc_id", "text", struct("*").alias("row")), model
    )
    identified = predicted.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return identified.select(labelled_row.alias("row")).select("row.*")
