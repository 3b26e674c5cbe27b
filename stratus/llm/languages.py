"""Language identification by error-correcting output codes.

Every learned language gets a codeword. One binary classifier per bit tells the
languages with a 1 there from those with a 0, by hashed letter n-grams. The
predicted bits, weighted by the loss that each codeword would take on them,
decide for the nearest codeword; a close second makes the answer ambiguous.

Letter counts are gathered over all labelled texts; only one row per language
and n-gram bucket reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table

BUCKETS = 1 << 14
UNKNOWN = "und"
FEW_LANGUAGES = 5  # up to here every way to split the languages in two is a bit
CODE_BITS = 31  # beyond, so many seeded random splits
AMBIGUOUS = 0.8  # answers with a lower score are ambiguous
LEAST_SHARE = 0.01  # of the labelled documents; rarer languages are too little to train on
OTHERS = "(others)"
PIECE = 1 << 20  # bytes of a text looked at at a time

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the 2- and 3-byte runs of the lower-case text; what isn't a letter counts as a space."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data), PIECE):
        b = _PLAIN[data[start : start + PIECE + 2]]
        two = b[:-1] * np.uint32(256) + b[1:]
        three = two[:-1] * np.uint32(256) + b[2:]
        used = np.concatenate([two[two != 0x2020], three[(three & 0xFFFF) != 0x2020] + np.uint32(1 << 24)])
        yield (used * np.uint32(2654435761)) >> np.uint32(18)


def _letter_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all texts of (lang, text) rows, summed in each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for grams in _grams(text):
                    sums[lang] = sums.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype("int32"), "n": n[used].astype("int64")})

    return labelled.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; every column splits the languages."""
    if languages <= FEW_LANGUAGES:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    order = np.random.default_rng(0).permuted(np.tile(np.arange(languages), (CODE_BITS + 4 * languages.bit_length(), 1)), axis=1)
    return np.where(order.T < languages // 2, 1, -1)


def has_letter(text: str | None) -> bool:
    """Whether any character of ``text`` is a letter, in any script."""
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds for each n-gram bucket and bit the log odds that the bit is 1."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and how clearly its codeword is nearest, 0 to 1."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        odds = sum(np.take(self.weights, grams, axis=0).sum(axis=0, dtype=np.float64) for grams in _grams(text))
        losses = np.logaddexp(0, -self.codes * odds).sum(axis=1)
        likely = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return self.languages[best], float(likely[best] / likely.sum())


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learns from every row of (text, lang); rows without either teach nothing."""
    rows = _letter_counts(labelled.filter("lang is not null and text is not null")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else [], rows["bucket"].to_numpy()), rows["n"].to_numpy())
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    of = [np.log(np.stack([shares[codes[:, bit] == side].mean(axis=0) for bit in range(codes.shape[1])], axis=1)) if codes.shape[1] else np.zeros((BUCKETS, 0)) for side in (1, -1)]
    return LanguageModel(languages, codes, (of[0] - of[1]).astype(np.float32))


def language_of(model: LanguageModel, text: Column) -> Column:
    """(lang, score) of a text column."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    udf: Callable[[Column], Column] = F.pandas_udf(predict, "lang string, score double", F.PandasUDFType.SCALAR_ITER)
    return udf(text)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``ambiguous`` to the documents' doc_id, learned from ``labelled``.

    Only the text decides. A text that is null or has no letter, and every text
    if nothing was learned, is "und" with score 0.
    """
    found = documents.select("doc_id", language_of(fit_languages(labelled), F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), (F.col("found.score") < AMBIGUOUS).alias("ambiguous"))


def in_fold(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` when divided by ``folds``; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = read_corpus_table(spark, tables, "documents")
    found = identify_languages(documents, documents.filter(~in_fold(F.col("doc_id"), 4)))
    return found.select("doc_id", in_fold(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score", "ambiguous")


def _common_languages(labelled: DataFrame, least_share: float) -> list[str]:
    """The labels that at least ``least_share`` of the labelled texts have: at most 1 / ``least_share``."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(r["lang"] for r in counts.filter(F.col("n") >= least_share * total).collect())


def keep_languages(documents: DataFrame, languages: list[str] | None = None, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents, all their columns kept, whose text is in one of ``languages``.

    Without a choice those are the languages that at least ``least_share`` of the
    labelled documents have; the others together are learned as one. The text
    decides, not the document's own ``lang``, which may be null or wrong. Texts that
    are null or have no letter go. If there is no ``lang`` to learn from, every text
    with a letter stays.
    """
    model = None
    if "lang" in documents.columns:
        labelled = documents.select("text", F.col("lang").cast("string").alias("lang")).filter("lang is not null and text is not null")
        common = _common_languages(labelled, least_share)
        known = F.col("lang").isin(sorted({*common, *(languages or ())}))
        model = fit_languages(labelled.withColumn("lang", F.when(known, F.col("lang")).otherwise(OTHERS)))
    if model is None or not model.languages:
        return documents.filter(F.pandas_udf(lambda texts: texts.map(has_letter).astype(bool), "boolean", F.PandasUDFType.SCALAR)(F.col("text")))
    found = language_of(model, F.col("text"))
    return documents.filter((found["score"] > 0) & found["lang"].isin(common if languages is None else list(languages)))
