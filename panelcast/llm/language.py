"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights over its hashed character 1- to 3-grams. Each language
is clustered into a few centroids, so that its scripts, registers or dialects need not share one.
The language of the centroid with the largest cosine wins, and a text is rejected if it lies much
farther from that centroid than training texts of its length do.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from panelcast.llm.arrays import changes
from panelcast.llm.tables import unique_column_name, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
_LENGTH_BANDS = 33
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class Vectorizer:
    """Turns a text into a sparse unit vector. Whatever is not part of a word counts as one space."""

    in_words: np.ndarray
    idf: np.ndarray

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's features, ascending, and how often each occurs."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        in_word = self.in_words.take(points, mode="clip")
        points = np.where(in_word, points, np.uint32(ord(" ")))[
            in_word | changes(in_word)
        ]
        hashes = np.zeros(len(points) + 1, np.uint32)
        features = []
        for shift in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ points[shift:]) * np.uint32(
                0x9E3779B1
            )
            features.append(hashes >> (32 - _FEATURE_BITS))
        features = np.sort(np.concatenate(features))
        starts = np.flatnonzero(changes(features))
        return features[starts], np.diff(starts, append=len(features))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """The text's features, their weights, and its length band: about log2 of its letters."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return (
            features,
            weights / np.sqrt(weights @ weights),
            (int(counts.sum()) // _LONGEST_NGRAM).bit_length(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as the columns of a matrix, the language of each, and the cosines usual for them.

    ``usual[language][band]`` is the mean cosine of the training texts of that length band.
    """

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: list[str]
    usual: dict[str, np.ndarray]

    def predict(self, text: Column) -> Column:
        """A struct for a non-null text: ``language``, ``score``, ``band`` and ``usual_score``."""
        fields = [
            ("language", pa.string()),
            ("score", pa.float64()),
            ("band", pa.int32()),
        ]
        result = pa.struct([*fields, ("usual_score", pa.float64())])

        @arrow_udf("language string, score double, band int, usual_score double")
        def nearest(texts: pa.Array) -> pa.Array:
            return pa.array([self._nearest(text.as_py()) for text in texts], result)

        return nearest(text)

    def _nearest(self, text: str) -> tuple[str, float, int, float | None]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, 0, None
        features, weights, band = self.vectorizer.vector(text)
        cosines = weights @ self.centroids.take(features, axis=0)
        language = self.languages[cosines.argmax()]
        usual = self.usual[language][band] if language in self.usual else 0.0
        return language, min(round(float(cosines.max()), 5), 1.0), band, usual


def identify_language(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.3
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``, from the text alone.

    A text is rejected if its score is below ``min_closeness`` times the usual score of its language
    and length; ``lang_pred`` still names the nearest language. A text without a letter, and any text
    if the model has no language, is ``und`` with score 0, and rejected. Of equally near languages, the
    one whose label sorts first wins.
    """
    name = unique_column_name(docs, "prediction")
    found = col(name)
    results = {
        "lang_pred": found.language,
        "score": found.score,
        "rejected": coalesce(
            found.score < min_closeness * found.usual_score, lit(True)
        ),
    }
    return (
        docs.withColumn(name, model.predict(sanitized_text()))
        .withColumns(results)
        .drop(name)
    )


def fit_language_model(
    labelled: DataFrame,
    label: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
) -> LanguageModel:
    """Learn from the rows that have a label and a letter.

    Document frequencies and usual scores come from all of them. Only the centroids are clustered
    from a sample, of at most ``sample_per_language`` distinct texts drawn by their hash.
    """
    rows = labelled.select(
        col(label).cast("string").alias("language"), sanitized_text().alias("text")
    )
    rows = rows.filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53)
    sizes = (
        rows.groupBy("language")
        .agg(F.count("*"), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label} has more than {MAX_LANGUAGES} distinct labels."
        )

    vectorizer = _fit_vectorizer(rows, sum(count for _, count, _ in sizes))
    if not sizes:
        return LanguageModel(vectorizer, np.zeros((_FEATURES, 0), np.float32), [], {})
    # The lowest draw always counts, in case a language consists of copies of a few texts.
    shares = {
        language: max(sample_per_language / count, lowest)
        for language, count, lowest in sizes
    }
    sample = _draw_sample(rows, shares, sample_per_language)
    model = LanguageModel(
        vectorizer, *_fit_centroids(sample, vectorizer, centroids_per_language), {}
    )
    return replace(model, usual=_compute_baseline_scores(rows, model))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _word_character_mask() -> np.ndarray:
    """Whether each code point is a letter or a mark. There is no letter beyond the fourth plane."""
    return np.array(
        [unicodedata.category(chr(point))[0] in "LM" for point in range(0x40000)]
    )


def _fit_vectorizer(rows: DataFrame, n_rows: int) -> Vectorizer:
    plain = Vectorizer(_word_character_mask(), np.ones(_FEATURES, np.float32))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                documents[plain.counts(text.as_py())[0]] += 1
        seen = np.flatnonzero(documents)
        yield pa.record_batch({"feature": seen, "documents": documents[seen]})

    counted = rows.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    counted = (
        counted.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    documents = np.zeros(_FEATURES)
    documents[counted["feature"].to_numpy()] = counted["documents"].to_numpy()
    return replace(
        plain, idf=(1 + np.log((1 + n_rows) / (1 + documents))).astype(np.float32)
    )


def _draw_sample(rows: DataFrame, shares: dict[str, float], most: int) -> DataFrame:
    share = create_map(*(lit(value) for pair in shares.items() for value in pair))[
        col("language")
    ]
    place = row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    return (
        rows.filter(col("draw") <= share)
        .distinct()
        .withColumn("place", place)
        .filter(col("place") <= most)
    )


def _fit_centroids(
    sample: DataFrame, vectorizer: Vectorizer, k: int
) -> tuple[np.ndarray, list[str]]:
    def cluster(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = {
            place.as_py(): vectorizer.vector(text.as_py())[:2]
            for batch in batches
            for place, text in zip(batch["place"], batch["text"], strict=True)
        }
        centroids = _spherical_kmeans([vectors[place] for place in sorted(vectors)], k)
        yield pa.record_batch(
            {"language": [key[0].as_py()], "centroids": [centroids.tobytes()]}
        )

    # A fixed partition count keeps the languages from being coalesced into one task.
    groups = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, "language"
    ).groupBy("language")
    fitted = sorted(
        groups.applyInArrow(cluster, "language string, centroids binary").collect()
    )
    matrices = {
        language: np.frombuffer(values, np.float32).reshape(_FEATURES, -1)
        for language, values in fitted
    }
    languages = [
        language
        for language, matrix in matrices.items()
        for _ in range(matrix.shape[1])
    ]
    return np.hstack(list(matrices.values())), languages


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Up to ``k`` unit centroids, as columns, of sparse unit vectors in random order."""
    features, weights = (np.concatenate(part) for part in zip(*vectors, strict=True))
    lengths = [len(own) for own, _ in vectors]
    clusters = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            features * k + np.repeat(clusters, lengths), weights, _FEATURES * k
        ).reshape(-1, k)
        sums = sums[:, np.unique(clusters)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        nearest = np.array(
            [(values @ centroids.take(own, axis=0)).argmax() for own, values in vectors]
        )
        if np.array_equal(nearest, clusters):
            break
        clusters = nearest
    return centroids


def _compute_baseline_scores(
    rows: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Mean scores by length band. Bands without a text are interpolated, from 0 at length 0."""
    predicted = rows.select(model.predict(col("text")).alias("found")).select("found.*")
    seen: dict[str, dict[int, float]] = {}
    for language, band, score in sorted(
        predicted.groupBy("language", "band").avg("score").collect()
    ):
        seen.setdefault(language, {0: 0.0})[band] = round(score, 6)
    bands = np.arange(_LENGTH_BANDS)
    return {
        language: np.interp(bands, list(scores), list(scores.values()))
        for language, scores in seen.items()
    }
