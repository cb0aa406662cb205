"""Language identification with string kernels: which n-grams occur, Nyström landmarks and ridge regression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.llm.words import distinct, grouped

#: Lengths, in bytes, of the n-grams of the blended spectrum.
LENGTHS = (1, 2, 3, 4)
#: Labelled texts taken for each language: as landmarks, and for fitting the weights.
LANDMARKS, EXAMPLES = 24, 400
UNKNOWN = "und"
_LETTER = re.compile("[A-Za-z]")


def ngram_sets(text: bytes) -> list[np.ndarray]:
    """The distinct n-grams of each length, as integers of their bytes."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    sets, codes = [], np.zeros(len(data) + 1, dtype=np.uint32)
    for n in LENGTHS:
        codes = (codes[:-1] << np.uint32(8)) | data[n - 1 :] if len(data) >= n else data[:0]
        sets.append(distinct(codes))
    return sets


class Landmarks:
    """N-grams of the landmark texts, and the part that each plays in the kernel with each landmark.

    The kernel of two texts is the mean over all lengths of the number of n-grams that both have,
    divided by the root of the product of their numbers.
    """

    def __init__(self, texts: list[bytes]):
        sets = [ngram_sets(t) for t in texts]
        self.ngrams = [distinct(np.concatenate([s[k] for s in sets])) for k in range(len(LENGTHS))]
        self.starts = np.cumsum([0, *map(len, self.ngrams)])
        self.parts = np.zeros((self.starts[-1], len(texts)), dtype=np.float32)
        for i, own in enumerate(sets):
            for k, grams in enumerate(own):
                self.parts[self.starts[k] + np.searchsorted(self.ngrams[k], grams), i] = 1 / np.sqrt(max(1, len(grams))) / len(LENGTHS)

    def kernel(self, texts: list[bytes], batch: int = 64) -> np.ndarray:
        """The kernel of each text with each landmark, as products of batches of presence rows."""
        out = np.empty((len(texts), self.parts.shape[1]), dtype=np.float32)
        present = np.zeros((min(batch, len(texts)), len(self.parts)), dtype=np.float32)
        for i in range(0, len(texts), batch):
            part = texts[i : i + batch]
            present[:] = 0
            for row, text in zip(present, part):
                for k, grams in enumerate(ngram_sets(text)):
                    known = self.ngrams[k]
                    if len(grams) and len(known):
                        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                        row[self.starts[k] + at[known[at] == grams]] = 1 / np.sqrt(len(grams))
            out[i : i + len(part)] = present[: len(part)] @ self.parts
        return out


class LanguageModel(NamedTuple):
    """``weights`` turn a row of kernel values, with a one behind it, into a score for each language."""

    languages: list[str]
    landmarks: list[bytes]
    weights: np.ndarray


def fit_weights(landmark_kernel: np.ndarray, kernel: np.ndarray, targets: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """One-versus-rest ridge regression on Nyström features, folded into weights on kernel values.

    The features are kernel values times the inverse root of the landmarks' own kernel.
    """
    values, vectors = np.linalg.eigh(landmark_kernel.astype(float))
    kept = values > 1e-6 * values.max()
    inverse_root = vectors[:, kept] / np.sqrt(values[kept])
    features = np.column_stack([kernel @ inverse_root, np.ones(len(kernel))])
    penalty = ridge * len(features) * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return np.vstack([inverse_root @ solved[:-1], solved[-1:]])


def _lowered(column: pa.Array) -> list[bytes]:
    return pc.utf8_lower(column.cast(pa.large_string()).fill_null("")).cast(pa.large_binary()).to_pylist()


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def train_language_model(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", landmarks: int = LANDMARKS, examples: int = EXAMPLES
) -> LanguageModel:
    """Fit on up to ``landmarks + examples`` whole texts of each language, chosen by the hashes of their ids.

    Rows without text, language or id are not used. Without any others, the model knows no language.
    """
    spark = labelled.sparkSession
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull() & F.col(id_column).isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = usable.select(F.col(id_column).cast("long").alias("doc_id"), F.col(language_column).alias("lang"))
    # hashes are spread evenly, so about twice the texts wanted lie below this bound, however many a language has
    bound = 2.0**64 * 2 * (landmarks + examples) / F.col("count") - 2.0**63
    counts = F.broadcast(named.groupBy("lang").count())  # a row for each language, of which the model holds whole texts
    low = named.join(counts, "lang").where(F.xxhash64("doc_id") <= bound)
    chosen = low.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("place") <= landmarks + examples).dropDuplicates(["doc_id"])
    texts = _rows(usable, id_column, text_column).join(F.broadcast(chosen), "doc_id")  # at most landmarks + examples ids of each language
    first = sorted(texts.where(F.col("place") <= landmarks).collect())
    if not first:
        return LanguageModel([], [], np.zeros((1, 0)))
    held = [t.lower().encode() for _, t, _, _ in first]
    sent = spark.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            own = own or Landmarks(sent.value)
            kernel = own.kernel(_lowered(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(kernel), pa.list_(pa.float32()))], names=["lang", "kernel"])

    rows = texts.select("lang", "text").mapInArrow(run, "lang string, kernel array<float>").collect()
    languages = sorted({row.lang for row in rows})
    targets = np.array([[1.0 if row.lang == lang else -1.0 for lang in languages] for row in rows])
    weights = fit_weights(Landmarks(held).kernel(held), np.array([row.kernel for row in rows]), targets)
    return LanguageModel(languages, held, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from the whole text alone.

    ``score`` is from 0 to 1, the regression's value for the best language moved from -1 and 1. A text
    that is null or has no letter is ``und`` with a score of 0, and so is every text if the model knows no
    language; equal values go to the language that comes first. Repeated rows give repeated results.
    """
    if not model.languages:
        return _rows(docs, id_column, text_column).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, held, weights = sent.value
        own = None
        for batch in batches:
            own = own or Landmarks(held)
            done = 0
            for texts in grouped(_lowered(batch.column("text"))):
                scores = own.kernel(texts) @ weights[:-1] + weights[-1]
                named = [bool(_LETTER.search(t) or any(map(str.isalpha, t))) for t in map(bytes.decode, texts)]
                best = scores.argmax(axis=1).tolist()
                columns = [
                    pa.array([languages[b] if n else UNKNOWN for b, n in zip(best, named)], pa.string()),
                    pa.array([min(1.0, max(0.0, (float(row[b]) + 1) / 2)) if n else 0.0 for row, b, n in zip(scores, best, named)], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), *columns], names=["doc_id", "lang_pred", "score"])
                done += len(texts)

    return _rows(docs, id_column, text_column).mapInArrow(run, "doc_id long, lang_pred string, score double")
