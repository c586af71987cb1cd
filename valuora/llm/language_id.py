"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on a bounded sample of labelled
documents; scoring reads every whole text against the broadcast matrix of
log-probabilities, whose size is bounded by its two parameters (buckets and
languages), never by the corpus.

Null texts and texts without a letter are ``und`` with score 0, and so is
everything when no labelled text exists. Equal texts get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
NGRAMS = (2, 3)
BUCKET_BITS = 15
SLICE_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket (rows) and language (columns), and log-priors."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The hash buckets of all character n-grams of the lower-cased text, slice by slice."""
    text = text.lower()
    for at in range(0, len(text), SLICE_CHARS):
        part = text[at:at + SLICE_CHARS + max(NGRAMS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le"), "<u4").astype(np.uint32)
        for n in NGRAMS:
            count = min(SLICE_CHARS, len(codes) - n + 1)
            if count > 0:
                mixed = np.full(count, n, np.uint32)
                for k in range(n):
                    mixed = (mixed ^ codes[k:k + count]) * np.uint32(0x9E3779B1)
                    mixed ^= mixed >> np.uint32(15)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


def train_language_model(labelled: DataFrame, sample_per_language: int = 4_000,
                         max_languages: int = 256) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), on an expected ``sample_per_language`` texts each.

    The sample is chosen by a hash of the id. Beyond ``max_languages`` labels
    the most frequent ones are learned.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    totals = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
              .limit(max_languages).collect())
    size, names = 1 << BUCKET_BITS, sorted(row.lang for row in totals)
    if not names:
        return LanguageModel((), np.zeros((size, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for row in totals
                           for x in (row.lang, min(1.0, sample_per_language / row["count"]))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = counts.setdefault(lang, np.zeros(size, "<i8"))
                for buckets in ngram_buckets(text):
                    held += np.bincount(buckets, minlength=size)
        for lang, held in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([held.tobytes()])],
                                             names=["lang", "counts"])

    parts = (labelled.where(draw < F.try_element_at(share, F.col("lang"))).select("lang", "text")
             .repartition(8).mapInArrow(count, "lang string, counts binary"))
    counts = np.zeros((size, len(names)))
    for row in parts.toLocalIterator():
        counts[:, names.index(row.lang)] += np.frombuffer(row.counts, "<i8")
    smooth = counts + 0.5
    documents = {row.lang: row["count"] for row in totals}
    prior = np.array([documents[n] for n in names], float)
    return LanguageModel(tuple(names), np.log(smooth / smooth.sum(axis=0)).astype(np.float32),
                         np.log(prior / prior.sum()))


def predicted_language(spark: SparkSession, model: LanguageModel) -> Column:
    """A struct of lang_pred and score, the posterior probability, for the column ``text``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m, out = shared.value, []
        for text in texts:
            if not text or not m.languages or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0))
                continue
            total = m.log_prior.copy()
            for buckets in ngram_buckets(text):
                total += m.log_likelihood[buckets].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            out.append((m.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict("text")


def held_out() -> Column:
    """Whether a document belongs to the third that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told, unchanged; the model learns from their labels.

    Without labels to learn from, every document with a letter in its text stays.
    """
    model = train_language_model(documents.where(~held_out()))
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    language = predicted_language(documents.sparkSession, model)
    return documents.where(language["lang_pred"] != UNDETERMINED)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document: doc_id, held_out, lang_pred, score."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(documents.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             predicted_language(spark, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
