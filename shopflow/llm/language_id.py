"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, all else counts as a space, and each run of one to
three characters falls into one of ``BUCKETS`` features. Training sums these
features per language on the cluster; the matrix of log-probabilities has
``BUCKETS`` rows and a column per language, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.rows import with_computed

BUCKETS = 1 << 16
UNKNOWN = "und"
#: About how many labelled documents of each language a model is fitted on.
TRAINING_DOCUMENTS = 5000
#: Most languages that are learned: the model has a column for each.
MOST_LANGUAGES = 500
_SLICE_CHARACTERS = 1 << 17
_SALTS = ((2654435761,), (2246822519, 3266489917), (668265263, 374761393, 2869860233))


@dataclass
class LanguageModel:
    """``weights`` has a row of log-probabilities per feature; row 0 is neutral."""
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the character itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def _slices(text: pa.Array, limit: int) -> Iterator[list[str]]:
    """Lower-cased texts between spaces, in lists of at most ``limit`` characters, or of
    one text if it is longer. No more than a list is held."""
    rows, size = [], 0
    for value in text:
        row = f" {(value.as_py() or '').lower()}  "
        if rows and size + len(row) > limit:
            yield rows
            rows, size = [], 0
        rows.append(row)
        size += len(row)
    if rows:
        yield rows


def _features(text: pa.Array, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of slices of rows: an array per n-gram length side by side, where
    each row starts, and whether it has a letter."""
    for rows in _slices(text, limit):
        codes = _letters()[np.frombuffer("".join(rows).encode("utf-32-le", "replace"), np.uint32)]
        ends = np.cumsum([len(r) for r in rows])
        starts = np.append(0, ends[:-1])
        letter = codes != 32
        grams = np.zeros((len(_SALTS), len(codes)), np.uint32)
        for row, salts in zip(grams, _SALTS):
            size = len(codes) - len(salts) + 1
            used = np.zeros(size, bool)
            for i, salt in enumerate(salts):
                row[:size] += codes[i:i + size] * np.uint32(salt)
                used |= letter[i:i + size]
            row[:size] = np.where(used, np.maximum((row[:size] ^ (row[:size] >> 15)) * np.uint32(2246822519) >> 16, 1), 0)
        grams[:, ends - 1] = 0
        grams[:, ends - 2] = 0
        yield grams, starts, np.logical_or.reduceat(letter, starts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("lang").to_pylist()
        for label in sorted(set(labels)):
            own = batch.column("text").filter(pa.array([x == label for x in labels]))
            counts = np.zeros(BUCKETS, np.int64)
            for grams, _, _ in _features(own, _SLICE_CHARACTERS):
                counts += np.bincount(grams.ravel(), minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen])],
                ["lang", "feature", "n"])


def fit_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, languages: int = MOST_LANGUAGES) -> LanguageModel:
    """A model of the languages in ``lang``, learned from ``text``.

    Rows without text or language are left out. Of each language, a fixed random
    choice of about ``documents`` rows is read. Beyond the ``languages`` with the most
    rows, languages are not learned, and their texts get the likeliest learned one.
    Without labelled rows the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), "text", "doc_id")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents / sizes[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    found = (chosen.select("lang", "text").mapInArrow(_counted, "lang string, feature long, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["feature"].to_numpy(int), np.searchsorted(languages, found["lang"].to_numpy(str))] = found["n"]
    counts[0] = 0
    weights = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS))
    weights[0] = 0
    prior = np.log([sizes[k] / sum(sizes.values()) for k in languages])
    return LanguageModel(languages, prior, weights.astype(np.float32))


def score_languages(model: LanguageModel, text: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    names, scores, columns = [], [], len(model.languages)
    for grams, starts, lettered in _features(text, max(1, 4 * _SLICE_CHARACTERS // max(4, columns))):
        if not columns:
            names += [UNKNOWN] * len(starts)
            scores.append(np.zeros(len(starts)))
            continue
        total = np.tile(model.prior, (len(starts), 1))
        for row in grams:
            total += np.add.reduceat(model.weights[row], starts, axis=0, dtype=np.float64)
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        scores.append(np.where(lettered, posterior, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Ties go to the first language by name.
    Columns of these two names are replaced; all others pass unread.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores = score_languages(shared.value, batch.column("text"))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_computed(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()}, compute, by_parts=True)


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``divisor``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents from a model that never saw a third of them."""
    docs = docs.select("doc_id", "text", "lang").withColumn("held_out", id_remainder(3) == 1)
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters; a missing ``lang`` is filled in with
    the likeliest learned language, also where the text is in another one.

    Learns from the labelled rows of ``docs``. If there are none, every text with
    a letter stays as it is.
    """
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))
