"""Quality rules for documents: how far a text's letter and word use lies from its language.

Two histograms of each document are compared with references built from the whole corpus, one
per language: the share of each character class, and the share of each common word. The
Jensen-Shannon distance (square root of the divergence in bits, 0 to 1) is small for running
text and large for tables, symbol noise, shouting and word lists. Everything is Spark SQL: no
row leaves the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITE = r"[ \x09-\x0D]+"
# What to delete to leave one character class, in the order of the histogram. The last class is
# all the rest, mostly small letters and blanks.
CLASSES = {"n_symbols": r"[^#*$%&|<>]+", "_upper": r"[^\p{Lu}]+", "_digit": r"[^\p{Nd}]+", "_mark": r"""[^.,;:!?'"()\-]+"""}
COMMON_WORDS = 20
# Guards: shorter texts have histograms too coarse to judge.
MIN_CHARS, MIN_WORDS = 200, 50
# Clean texts reach a word distance of 0.31; one without any common word has 0.33 or more where
# the common words make up a fifth of a language.
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.32

REFERENCE = "array<struct<lang:string,classes:array<double>,words:map<string,double>,share:double>>"


def _classes(text: str) -> list[Column]:
    """Number of characters of each class in column ``text``."""
    return [F.length(F.regexp_replace(text, p, "")) for p in CLASSES.values()]


def language_references(docs: DataFrame, top: int = COMMON_WORDS) -> DataFrame:
    """One row per language: its class shares, its ``top`` common words' shares and their sum.

    All documents with a language and a text count, however few a language has.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    names = [f"c{i}" for i in range(len(CLASSES))]
    chars = known.select("lang", F.length("text").alias("chars"), *[c.alias(n) for c, n in zip(_classes("text"), names)])
    chars = chars.groupBy("lang").agg(F.sum("chars").alias("chars"), *[F.sum(n).alias(n) for n in names])
    rest = F.col("chars") - sum((F.col(n) for n in names[1:]), F.col(names[0]))
    chars = chars.select("lang", F.transform(F.array(*names, rest), lambda c: c / F.col("chars")).alias("classes"))
    words = known.select("lang", F.explode(F.split("text", WHITE)).alias("w")).filter("w != ''").groupBy("lang", "w").count()
    w = Window.partitionBy("lang")
    words = words.select("lang", "w", "count", F.sum("count").over(w).alias("n"))
    words = words.withColumn("rank", F.row_number().over(w.orderBy(F.desc("count"), "w")))
    words = words.filter(F.col("rank") <= top).groupBy("lang", "n").agg(
        F.map_from_entries(F.collect_list(F.struct("w", F.col("count") / F.col("n")))).alias("words"), (F.sum("count") / F.col("n")).alias("share")
    )
    return words.join(chars, "lang").select("lang", "classes", "words", "share")


def _term(p: Column, q: Column) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence, in bits."""
    half = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(F.lit(0.0))
    return half(p) + half(q)


def _distance(twice: Column) -> Column:
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def divergence(docs: DataFrame, references: DataFrame, *keep: str) -> DataFrame:
    """Word statistics of each document and its distances to a language reference.

    Columns: ``keep``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    ``reference``, ``char_distance`` and ``word_distance``. The reference is that of the document's
    own language, or the nearest if that one is unknown or too far away. A null text has no words;
    distances are NULL for a text without words, or if there is no reference at all.
    """
    refs = references.select(F.to_json(F.collect_list(F.struct("lang", "classes", "words", "share"))).alias("j")).first()["j"]
    common = sorted({w for r in json.loads(refs) for w in r["words"]})
    known = F.from_json(F.lit(refs), REFERENCE)
    text = F.coalesce(F.col("text"), F.lit(""))
    d = docs.select(*keep, F.col("lang").alias("_lang"), text.alias("_text"), F.array_remove(F.split(text, WHITE), "").alias("_words"))
    words, names = F.col("_words"), [*CLASSES]
    d = d.select(
        *keep, "_lang", "_text", "_words", F.length("_text").alias("_chars"), F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        *[c.cast("long").alias(n) for c, n in zip(_classes("_text"), names)],
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]")).alias("_lines"),
        F.sort_array(F.filter(words, lambda w: w.isin(common))).alias("_common"),
        # Each window of three words as one number; its place in the array is its place in the text.
        F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))).alias("_windows"),
    )
    d = d.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.get(F.col("_sorted"), i)["h"].eqNullSafe(x["h"])
    again = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    uses = F.array_distinct("_common")
    starts = F.transform(uses, lambda w: F.array_position("_common", w))
    rest = F.col("_chars") - sum((F.col(n) for n in names[1:]), F.col(names[0]))
    d = d.withColumns({
        "_classes": F.array(*names, rest),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(F.size(covered)).cast("long"),
        "_uses": uses, "_starts": starts,
    })
    ends = lambda i: F.coalesce(F.get(F.col("_starts"), i + 1), F.size("_common") + 1)
    d = d.withColumn("_uses", F.transform("_uses", lambda w, i: F.struct(w.alias("w"), ((ends(i) - F.get(F.col("_starts"), i)) / F.col("n_words")).alias("p"))))

    def sums(r: Column) -> Column:
        by_class = F.aggregate(
            F.zip_with("_classes", r["classes"], lambda c, q: _term(c / F.col("_chars"), q)), F.lit(0.0), lambda a, x: a + x
        )
        hits = F.filter(F.transform("_uses", lambda u: F.struct(u["p"].alias("p"), F.element_at(r["words"], u["w"]).alias("q"))), lambda u: u["q"].isNotNull())
        # A common word that the text lacks adds its own share; those it has replace that part.
        by_word = F.aggregate(
            hits, F.struct(r["share"].alias("js"), F.lit(0.0).alias("p")),
            lambda a, u: F.struct((a["js"] + _term(u["p"], u["q"]) - u["q"]).alias("js"), (a["p"] + u["p"]).alias("p")),
        )
        return F.struct(r["lang"].alias("lang"), F.greatest(1 - r["share"], F.lit(0.0)).alias("q"), by_class.alias("c"), by_word.alias("w"))

    def distances(r: Column) -> Column:
        c, w = _distance(r["c"]), _distance(r["w"]["js"] + _term(F.greatest(1 - r["w"]["p"], F.lit(0.0)), r["q"]))
        return F.struct((c + w).alias("sum"), r["lang"].alias("lang"), c.alias("c"), w.alias("w"))

    # In steps, since a lambda computes anew whatever it names twice. The text's own language
    # comes first; the others are only measured if that one is unknown or far away.
    own = F.filter(known, lambda r: r["lang"] == F.col("_lang"))
    d = d.withColumn("_sums", F.when(F.col("n_words") > 0, F.transform(own, sums)))
    d = d.withColumn("_best", F.array_min(F.transform("_sums", distances)))
    lost = F.col("_best").isNull() | (F.col("_best.c") > MAX_CHAR_DISTANCE) | (F.col("_best.w") > MAX_WORD_DISTANCE)
    d = d.withColumn("_sums", F.when(lost & (F.col("n_words") > 0), F.transform(known, sums)))
    d = d.withColumn("_best", F.coalesce(F.array_min(F.transform("_sums", distances)), "_best"))
    return d.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_chars",
        F.col("_best.lang").alias("reference"), F.col("_best.c").alias("char_distance"), F.col("_best.w").alias("word_distance"),
    )


def judge(docs: DataFrame, *keep: str) -> DataFrame:
    """``divergence`` of ``docs`` against the references of ``docs`` itself, with the verdict.

    ``base_failed``: under 50 words, or over half of the words lie in repeated windows of three.
    ``kept``: not ``base_failed``, and both distances within their limits. A text under the
    guards' length isn't judged by its distances. Columns of ``docs`` other than ``keep``, text
    and lang play no part; repeated rows are judged one by one; an empty table gives no rows.

    Save the result before filtering it: Spark moves a filter below the steps that compute its
    columns and then computes them many times over.
    """
    d = divergence(docs, language_references(docs), *keep)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("_chars") >= MIN_CHARS) & (F.col("char_distance") > MAX_CHAR_DISTANCE)
    far = far | ((F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return d.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word statistics and whether its text reads like running language."""
    d = judge(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return d.select(*first, "reference", "char_distance", "word_distance")
