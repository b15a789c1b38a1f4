"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent n-grams of one to three letters, most frequent first.
A document's own most frequent n-grams are ranked the same way, and each profile is scored by
the out-of-place distance: how far every n-gram of the document lies from its rank in the
profile, with the profile's length for one that is missing. The nearest profile wins.

Profiles are counted over every labelled document: each task counts its rows, Spark adds the
counts up. Only the finished profiles, a few hundred n-grams a language, reach the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CHUNK_CHARS = 250_000
PROFILE_SIZE = 400
# Every letter is its code point, so three of them fit into one 64-bit n-gram. 0 parts the words.
_BITS = 21


def _letter_table() -> np.ndarray:
    """Number of each code point's lower-case letter; 0 for everything that is no letter."""
    table = np.zeros(0x110000, dtype=np.int32)
    for c in range(0x110000):
        if unicodedata.category(chr(c))[0] == "L":
            table[c] = ord(chr(c).lower()[0])
    return table


_table: np.ndarray | None = None


def letters(text: str) -> np.ndarray:
    """The letters of ``text`` as small letters' code points, each run of other characters as a single 0."""
    global _table
    if _table is None:
        _table = _letter_table()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.zeros(len(points) + 2, np.int32)
    codes[1:-1] = _table[points]
    return codes[(codes != 0) | np.concatenate(([True], codes[:-1] != 0))]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters in ``text`` and how often each occurs."""
    a = letters(text).astype(np.int64)
    if not a.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = (a[:-1] << _BITS) | a[1:]
    three = (two[:-1] << _BITS) | a[2:]
    # A gram of fewer letters has zeros in front, so those that start with a gap count only once.
    grams = np.concatenate((a[a != 0], two[a[:-1] != 0], three[a[:-2] != 0]))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ranked n-grams of each language in ``docs`` (columns text and lang).

    Rows with a null text or language teach nothing. Every other row counts.
    """
    known = docs.filter("text is not null and lang is not null").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                # Texts are counted a few at a time, which bounds the memory of a large batch.
                for _, some in texts.groupby(texts.str.len().cumsum() // CHUNK_CHARS):
                    grams, counts = ngrams("\n".join(some))
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    sums = known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = sums.withColumn("rank", rank).filter(F.col("rank") <= size)
    rows = rows.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    return {r["lang"]: [g["gram"] for g in r["grams"]] for r in rows.collect()}


def identify(docs: DataFrame, learned: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of any columns of these names.

    ``score`` is 1 for a text ranked just like its profile and 0 for one that shares nothing
    with it. A null text, one without a letter, and any text if nothing was learned get ``und``
    and 0. Equal distances go to the first language by name. Texts are read whole.
    """
    names = sorted(learned)
    # All profiles in one table sorted by n-gram, so its size grows with the profiles alone.
    every = np.array([g for k in names for g in learned[k]], dtype=np.int64)
    order = np.argsort(every, kind="stable")
    every = every[order]
    owner = np.repeat(np.arange(len(names)), [len(learned[k]) for k in names])[order]
    place = np.array([i for k in names for i in range(len(learned[k]))], dtype=np.int64)[order]

    def nearest(text: str | None) -> tuple[str, float]:
        own = _ranked(*ngrams(text or ""), size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        first = np.searchsorted(every, own)
        found = np.searchsorted(every, own, side="right") - first
        rank = np.repeat(np.arange(len(own)), found)
        at = np.arange(len(rank)) + np.repeat(first - np.cumsum(found) + found, found)
        far = size * len(own) - np.bincount(owner[at], size - np.abs(place[at] - rank), len(names))
        best = int(far.argmin())
        return names[best], float(1 - far[best] / (size * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # Spark repeats a deterministic function below a filter on its result: every text would be ranked
    # twice, by two Python processes a task.
    out = docs.select(*rest, predict.asNondeterministic()("text").alias("_found"))
    return out.select(*rest, "_found.lang_pred", "_found.score")


def held_out():
    """True for the third of documents that no profile learns from, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    learned = profiles(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
