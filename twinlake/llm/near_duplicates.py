"""Near-duplicate documents by DartMinHash signatures, banded joining and an exact check.

A text is the set of its shingles (five words in a row), each with a weight. Darts fall on the
plane of weight and rank above every shingle, at places that depend on the shingle alone. Those
within a shingle's weight count, and each coordinate of the signature keeps the dart of lowest
rank that names it. Two texts agree in a coordinate with a chance equal to their weighted
Jaccard similarity. About ``k log k`` darts fill all ``k`` coordinates, whatever the length.

Equal texts form one class from the start and only their first document goes on. Texts that
agree in a whole band of coordinates meet in a bucket. There every text is compared with one
leader, the text that meets most others. Texts of different classes that are alike all the same
meet in their rarest shingles. Matches are confirmed on the full shingle sets, and linked texts
form a class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.operators.graph import components
from twinlake.session import cut_lineage, small_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 32 bands of 5 coordinates: texts 0.8 alike share fewer than two bands once in 20,000 pairs.
BANDS, ROWS, SHARED_BANDS = 32, 5, 2

_U64 = np.uint64


_STEP = _U64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number (the splitmix finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


# A number for every byte, 0 for white space, and the powers that weigh a byte's place in its word.
_BYTES = _mix(np.arange(1, 257, dtype=_U64) * _STEP)
_BYTES[[*b" \t\n\x0b\x0c\r"]] = 0
_powers = np.ones(1, _U64)

# Darts of a cell of area 1 by the first 16 bits of its hash: Poisson distributed with mean 1.
_AT_MOST = np.cumsum(np.exp(-1.0) / np.concatenate(([1.0], np.cumprod(np.arange(1.0, 18.0)))))
_DARTS = np.searchsorted(_AT_MOST, (np.arange(1 << 16) + 0.5) / (1 << 16), side="right")


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order; white space parts the words."""
    global _powers
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    values = _BYTES[data]
    starts = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))[::2]
    if not len(starts):
        return np.empty(0, _U64)
    lengths = np.diff(starts, append=len(data))
    if lengths.max() > len(_powers):
        factors = np.full(2 * lengths.max(), _STEP)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return _mix(np.add.reduceat(values[starts[0] :] * _powers[place], starts - starts[0]))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words is one shingle. A text without a word has none.
    """
    h = word_hashes(text) if text else np.empty(0, _U64)
    if not len(h):
        return h
    n = max(1, len(h) - size + 1)
    out = np.zeros(n, _U64)
    for i in range(min(size, len(h))):
        out = out * _STEP + h[i : i + n]
    return np.unique(_mix(out))


def dart_minhash(items: np.ndarray, weights: np.ndarray | None = None, k: int = BANDS * ROWS) -> np.ndarray:
    """The weighted signature: for each of ``k`` coordinates the dart of lowest rank.

    ``items`` are distinct hashes, ``weights`` their positive weights (1 if left out). Unit cells
    of the plane hold a Poisson number of darts, drawn from the item and the cell. Ranks are
    searched up to where about ``k log k + 2k`` darts lie, and further if a coordinate still has
    none, so the result doesn't depend on where the search stops.
    """
    signature = np.zeros(k, _U64)
    if not len(items):
        return signature
    height = np.zeros(len(items), _U64)
    if weights is not None:
        cells = np.ceil(weights).astype(np.int64)
        height = (np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)).astype(_U64)
        items, weights = np.repeat(items, cells), np.repeat(weights, cells)
    seeds = _mix(items + _mix(height + _STEP))
    reach = k * (np.log(k) + 2) / len(items)
    while True:
        levels = np.arange(np.ceil(reach), dtype=_U64)
        cell = _mix(np.add.outer((levels + _U64(1)) * _STEP, seeds)).ravel()
        darts = _DARTS[(cell >> _U64(48)).astype(np.int64)]
        at = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(1, len(at) + 1) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _mix(cell[at] + nth.astype(_U64) * _STEP)
        # The upper half of a dart's hash is its rank within the cell, the lower half its coordinate.
        rank = at // len(seeds) + (dart >> _U64(32)) / 2.0**32
        hit = rank < reach
        if weights is not None:
            place = at % len(seeds)
            hit &= height[place] + (_mix(dart) >> _U64(32)) / 2.0**32 < weights[place]
        dart, rank = dart[hit], rank[hit]
        coordinate = ((dart & _U64(0xFFFFFFFF)) % _U64(k)).astype(np.int64)
        if len(np.unique(coordinate)) == k:
            last_first = np.argsort(-rank, kind="stable")
            signature[coordinate[last_first]] = dart[last_first]
            return signature
        reach *= 2


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; the band's number is part of it."""
    bands = signature.reshape(-1, rows)
    key = np.arange(len(bands), dtype=_U64)
    for r in range(rows):
        key = _mix(key + bands[:, r] + _U64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; two empty ones are unlike."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if both else 0.0


def _signed(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for t in texts:
        s = shingles(t)
        # Equal sets have equal digests; a text without words has only its exact copies.
        rows.append((xxhash.xxh3_128_digest(s.tobytes() if len(s) else b"text" + t.encode()) if t is not None else None,
                     band_keys(dart_minhash(s)) if len(s) else []))
    return pd.DataFrame(rows, columns=["digest", "keys"])


def _packed(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)


def _unpacked(sets: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(s, np.int64) for s in sets], dtype=object)


def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    sets = ((np.frombuffer(a, _U64), np.frombuffer(b, _U64)) for a, b in zip(left, right))
    return pd.Series([similarity(a, b) for a, b in sets], dtype="float64")


def _brief(keys: str, name: str) -> Column:
    """15 bits of every band's key: enough to count the bands that two texts share."""
    return F.transform(keys, lambda k: k.bitwiseAND(F.lit(0x7FFF)).cast("short")).alias(name)


def similar_pairs(texts: DataFrame, signed: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Links (src, dst) between the texts of ``signed`` (id, keys) that are ``threshold`` alike.

    The links join every class, but aren't all its pairs. In a bucket each text is compared with
    one leader, which joins most of a large group at little cost. Whatever is alike but still lies
    in two classes is then found by ``links_across``.
    """
    entries = signed.select("id", F.posexplode("keys").alias("band", "key"))
    near, met = _with_leaders(entries)
    pairs = _sharing_bands(near, signed)
    sets = _shingle_sets(texts, met)
    links = _confirmed(pairs.select(F.col("id").alias("src"), F.col("leader").alias("dst")), sets, threshold)
    label = components(sets.select("id"), links, "id")
    return links.unionByName(links_across(sets.join(label, "id"), threshold))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose shingle sets are ``threshold`` alike."""
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("set").alias("a")), "src")
    both = both.join(sets.select(F.col("id").alias("dst"), F.col("set").alias("b")), "dst")
    return cut_lineage(both.filter(F.pandas_udf(_alike, "double")("a", "b") >= threshold).select("src", "dst"))


def links_across(sets: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """All links (src, dst) between texts of ``sets`` (id, set, label) that differ in their label.

    Shingles are put in one order for all texts: first those found under a single label, then the
    rarest. Two texts that are alike share so many that the first one they share comes early in
    the larger text, and still earlier in the smaller one. Only texts that meet so are compared. Texts
    around one passage that aren't alike have enough shingles of their own before the passage: it
    comes too late in all of them, however many they are.
    """
    size = (F.length("set") / 8).cast("int")
    marks = cut_lineage(sets.select("id", "label", size.alias("size"), F.explode(F.pandas_udf(_unpacked, "array<long>")("set")).alias("mark")))
    across = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("a"), F.max("label").alias("b")).filter("a != b")
    ranked = marks.join(across.select("mark", "n"), "mark").groupBy("id", "label", "size").agg(F.sort_array(F.collect_list(F.struct("n", "mark"))).alias("marks"))
    # A text's place ``at`` counts all its shingles, also those that no other label has.
    early = ranked.select("id", "label", "size", F.posexplode("marks").alias("nth", "m"), (F.col("size") - F.size("marks")).alias("before"))
    early = early.select("id", "label", "size", F.col("m.mark").alias("mark"), (F.col("before") + F.col("nth")).alias("at"))
    early = cut_lineage(early.filter(F.col("at") <= (1 - threshold) * F.col("size") + 1e-6))
    # Of two labels one isn't the most common at this shingle: a large class isn't paired with itself.
    most = early.groupBy("mark", "label").count().groupBy("mark").agg(F.max_by("label", F.struct("count", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
    early = cut_lineage(early.join(most.filter("labels > 1"), "mark").select("mark", "id", "label", "size", "at", (F.col("label") != F.col("most")).alias("few")))
    # Of equally large texts the one with the smaller id counts as the smaller.
    first = early.filter(F.col("at") <= (1 - threshold) / (1 + threshold) * F.col("size") + 1e-6)
    first = first.select("mark", *[F.col(c).alias(f"{c}_") for c in ("id", "label", "size", "at", "few")])
    shared = F.least(F.col("size") - F.col("at"), F.col("size_") - F.col("at_"))
    enough = shared >= threshold / (1 + threshold) * (F.col("size") + F.col("size_")) - 1e-6
    ordered = F.struct("size_", "id_") < F.struct(F.col("size").alias("size_"), F.col("id").alias("id_"))
    either = first.filter("few_").join(early, "mark").unionByName(first.filter("not few_").join(early.filter("few"), "mark"))
    met = either.filter((F.col("label") != F.col("label_")) & ordered & enough)
    pairs = cut_lineage(met.select(F.greatest("id", "id_").alias("src"), F.least("id", "id_").alias("dst")).distinct())
    return _confirmed(pairs, sets, threshold)


def _with_leaders(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text (id, leader, band) of a shared bucket, with the text that leads the bucket.

    The second table holds the texts (id) that share enough buckets to be like another text.

    The leader is the text that meets most others over all its buckets. Copies that were changed
    each in its own way may match the text they came from but not one another; that text leads.
    """
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = cut_lineage(entries.join(shared, "key"))
    # The low bits, from the id's hash, part those that meet equally many.
    rank = F.shiftleft(F.sum("n"), 20) + F.xxhash64("id").bitwiseAND(F.lit(0xFFFFF))
    ranked = met.join(met.groupBy("id").agg(rank.alias("rank")), "id")
    near = met.join(ranked.groupBy("key").agg(F.max_by("id", "rank").alias("leader")), "key").filter("id != leader")
    often = met.groupBy("id").count().filter(F.col("count") >= SHARED_BANDS).select("id")
    return cut_lineage(near.select("id", "leader", F.col("band").cast("byte").alias("band"))), cut_lineage(often)


def _sharing_bands(near: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (id, leader) of ``near`` that share enough bands to be worth a comparison.

    Most pairs met by chance or by one passage and share no other band. They need no text.
    """
    met = cut_lineage(near.groupBy("id", "leader").agg(F.count(F.lit(1)).alias("bands")))
    brief = signed.select("id", _brief("keys", "a"))
    once = met.filter(F.col("bands") < SHARED_BANDS).join(brief, "id")
    once = once.join(brief.select(F.col("id").alias("leader"), F.col("a").alias("b")), "leader")
    shared = F.size(F.filter(F.zip_with("a", "b", lambda a, b: a == b), lambda same: same))
    often = met.filter(F.col("bands") >= SHARED_BANDS).select("id", "leader")
    return cut_lineage(often.unionByName(once.filter(shared >= SHARED_BANDS).select("id", "leader")))


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The packed shingles (id, set) of the texts in ``wanted`` (id)."""
    sets = texts.join(wanted, "id", "left_semi").select("id", F.pandas_udf(_packed, "binary")("text").alias("set"))
    return cut_lineage(sets.dropDuplicates(["id"]))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near duplicates.

    A document without duplicates is a class of its own, and so is one with a null text. Texts
    without a word are duplicates only if they are equal. Rows repeated with the same id and text
    count once. Other columns of ``docs`` play no part.
    """
    # Every step that reads texts or shingles in Python ends in a table, so it runs in here.
    with small_batches(docs.sparkSession):
        return _classes(docs, id_col, threshold)


def _classes(docs: DataFrame, id_col: str, threshold: float) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), "text").filter("id is not null")
    signed = rows.select("id", F.pandas_udf(_signed, "digest binary, keys array<long>")("text").alias("s")).select("id", "s.*")
    signed = cut_lineage(signed.withColumn("digest", F.coalesce("digest", F.col("id").cast("string").cast("binary"))))
    first = signed.groupBy("digest").agg(F.min("id").alias("first"))
    member = cut_lineage(signed.select("id", "digest").join(first, "digest").select("id", "first").distinct())
    ones = signed.join(member.filter("id = first").select("id"), "id", "left_semi").dropDuplicates(["id"]).select("id", "keys")
    links = similar_pairs(rows, cut_lineage(ones), threshold)
    vertices = links.select(F.col("src").alias("first")).unionByName(links.select(F.col("dst").alias("first"))).distinct()
    label = components(vertices, links, "first")
    return member.join(label, "first", "left").select(F.col("id").alias(id_col), F.coalesce("label", "first").alias("class_id"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that with the smallest id.

    Rows with a null id stay. The ids that go are kept as a table, so that Spark knows its size: while
    it is small, no text is shuffled and sorted to leave them out.
    """
    extra = cut_lineage(duplicate_classes(docs, id_col).filter(F.col(id_col) != F.col("class_id")).select(id_col))
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
