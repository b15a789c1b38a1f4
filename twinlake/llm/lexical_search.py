"""Ranked full-text search: the best documents for each item, exactly, by ball trees.

A document's score for an item is the inner product of two sparse vectors over the item's terms:
how much each term weighs in the collection, and how much it says about the document. Every task
sorts its documents into trees of balls, each with a centre and a radius. No document of a ball can
score more than its centre's score plus the radius times the item's length, nor more than if it had
the ball's largest value of every term. The search opens balls from the most promising on and skips
those that can't reach the best documents found so far. Scores themselves are computed in whole
numbers at the leaves.

Documents are read once. What is kept of each are its length and the terms that some item has.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.session import cut_lineage

BEST = 50
# Terms of the items that are searched for in one pass over the documents, about. The pass keeps them in memory.
PASS_TERMS = 100_000
# Documents of a tree and of a leaf, at most.
TREE, LEAF = 4096, 64

# Runs of letters and digits; everything outside ASCII is part of a term.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The same for UTF-8 bytes: ASCII letters in lower case, a blank for what separates terms.
FOLD = bytes(c + 32 if chr(c) in UPPER else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


class BallTree:
    """Sparse vectors (``rows``, ``columns``, ``values``; whole numbers) in nested balls, for inner products with ``weights``.

    Node i has the children 2i+1 and 2i+2. Both sides of a product are measured in units of the
    square root of the weights, which keeps it as it is and makes rare terms count more for distances.
    """

    def __init__(self, n: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.scale = np.sqrt(weights.astype(np.float64))
        self.values = values * self.scale[columns]
        self.starts, self.columns = np.searchsorted(rows, np.arange(n + 1)), columns
        self.squares = np.bincount(rows, self.values**2, minlength=n)
        self.depth = max(0, math.ceil(math.log2(max(1, n) / LEAF)))
        nodes = 2 ** (self.depth + 1) - 1
        self.centres, self.largest, self.radii = np.zeros((nodes, len(weights))), np.zeros((nodes, len(weights))), np.zeros(nodes)
        leaf = np.empty(n, dtype=np.int64)
        self._split(0, 0, np.arange(n), leaf)
        # Entries by leaf and term, so that a leaf's entries for a term are neighbours.
        keys = leaf[rows] * len(weights) + columns
        order = np.argsort(keys, kind="stable")
        self.keys, self.leaf_rows, self.leaf_values = keys[order], rows[order], values[order]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of ``rows``, and for each the place of its row there."""
        return spread(self.starts[rows], self.starts[rows + 1])

    def _distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distances of ``rows`` to a point, rounded up."""
        at, row = self._entries(rows)
        products = np.bincount(row, self.values[at] * to[self.columns[at]], minlength=len(rows))
        both = self.squares[rows] + to @ to
        return np.maximum(both - 2 * products, 0) + 1e-9 * both

    def _point(self, row: int) -> np.ndarray:
        p = np.zeros(self.centres.shape[1])
        at = slice(self.starts[row], self.starts[row + 1])
        p[self.columns[at]] = self.values[at]
        return p

    def _split(self, node: int, level: int, rows: np.ndarray, leaf: np.ndarray) -> None:
        if len(rows):
            at, _ = self._entries(rows)
            self.centres[node] = np.bincount(self.columns[at], self.values[at], minlength=self.centres.shape[1]) / len(rows)
            far = self._distances(rows, self.centres[node])
            self.radii[node] = math.sqrt(far.max())
            np.maximum.at(self.largest[node], self.columns[at], self.values[at])
        if level == self.depth:
            leaf[rows] = node
            return
        if len(rows):
            # Between the row farthest from the centre and the one farthest from that.
            a = self._distances(rows, self._point(rows[far.argmax()]))
            b = self._distances(rows, self._point(rows[a.argmax()]))
            rows = rows[np.argsort(a - b, kind="stable")]
        self._split(2 * node + 1, level + 1, rows[: len(rows) // 2], leaf)
        self._split(2 * node + 2, level + 1, rows[len(rows) // 2 :], leaf)

    def bounds(self, nodes: slice, item: np.ndarray) -> np.ndarray:
        """The most that a row of each node can score for an item, with room for rounding."""
        q = self.scale[item]
        ball = self.centres[nodes, item] @ q + self.radii[nodes] * math.sqrt(q @ q)
        return np.minimum(ball, self.largest[nodes, item] @ q) * (1 + 1e-9) + 1

    def leaf_scores(self, node: int, item: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of a leaf that have a term of the item, and their exact scores."""
        keys = node * len(self.scale) + item
        at, term = spread(np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right"))
        rows, place = np.unique(self.leaf_rows[at], return_inverse=True)
        scores = np.zeros(len(rows), dtype=np.int64)
        np.add.at(scores, place, self.leaf_values[at] * weights[item[term]])
        return rows, scores


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the given ranges, and for each the number of its range."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(which)) + (starts - np.cumsum(sizes) + sizes)[which], which


class Finder:
    """The best documents of each item over all trees that one task builds."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, best: int = BEST):
        self.items, self.weights, self.best = items, weights, best
        self.scores = [np.empty(0, dtype=np.int64) for _ in items]
        self.ids = [np.empty(0, dtype=np.int64) for _ in items]

    def search(self, ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        """Look for better documents among ``ids``, whose term values are given by row."""
        tree = BallTree(len(ids), rows, columns, values, self.weights)
        inner = 2**tree.depth - 1
        for i, item in enumerate(self.items):
            open_nodes = [(-float(tree.bounds(slice(0, 1), item)[0]), 0)]
            while open_nodes:
                bound, node = heapq.heappop(open_nodes)
                if len(self.ids[i]) == self.best and -bound < self.scores[i][-1]:
                    break
                if node < inner:
                    for k, b in enumerate(tree.bounds(slice(2 * node + 1, 2 * node + 3), item).tolist()):
                        heapq.heappush(open_nodes, (-b, 2 * node + 1 + k))
                else:
                    self._keep(i, ids, *tree.leaf_scores(node, item, self.weights))

    def _keep(self, i: int, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= (self.scores[i][-1] if len(self.ids[i]) == self.best else 1)
        if good.any():
            s, d = np.append(self.scores[i], scores[good]), np.append(self.ids[i], ids[rows[good]])
            order = np.lexsort((d, -s))[: self.best]
            self.scores[i], self.ids[i] = s[order], d[order]


def item_terms(items: DataFrame) -> DataFrame:
    """Columns id and terms: the different terms of each item. Rows with one id are one item."""
    found = F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(TERM), F.lit(0)))
    rows = items.select(F.col("id"), F.explode(found).alias("term")).distinct()
    return rows.groupBy("id").agg(F.collect_list("term").alias("terms"))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document (columns id, text): its number of terms, and which of the vocabulary it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, ends, found, times = [], [0], [], []
            for text in b.column("text").cast(pa.binary()):
                words = terms(text.as_py() or b"")
                known, n = np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], dtype=np.int32), return_counts=True)
                lengths.append(len(words))
                ends.append(ends[-1] + len(known))
                found.append(known)
                times.append(n.astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *x]))) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _search_pass(docs: DataFrame, items: list, best: int) -> DataFrame:
    """Search for a bounded number of items (id, terms) in one pass over the documents."""
    vocabulary = {t: i for i, t in enumerate(sorted({t.encode() for r in items for t in r["terms"]}))}
    ids = [r["id"] for r in items]
    counts = cut_lineage(term_counts(docs, vocabulary))
    n_docs, n_terms = counts.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    places = [np.array([vocabulary[t.encode()] for t in r["terms"]], dtype=np.int64) for r in items]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(places, weights, best)
        for b in batches:
            for at in range(0, len(b), TREE):
                part = b.slice(at, TREE)
                known, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                sizes = known.value_lengths().to_numpy()
                length = 50 + 50 * part.column("n").to_numpy() * n_docs // max(1, n_terms)
                rows = np.repeat(np.arange(len(part)), sizes)
                values = 1_000_000_000 * times // (1000 * times + 20 * length[rows])
                finder.search(part.column("id").to_numpy(), rows, known.flatten().to_numpy().astype(np.int64), values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(ids)), [len(x) for x in finder.ids]).tolist(), pa.int32()), pa.array(np.concatenate(finder.ids)), pa.array(np.concatenate(finder.scores))],
            ["item", "doc_id", "score"],
        )

    found = counts.filter("size(terms) > 0 and id is not null").mapInArrow(find, "item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", rank).filter(F.col("rank") <= best)
    names = F.array(*[F.lit(i).cast("long") for i in ids])
    return top.select(F.get(names, F.col("item")).alias("item_id"), "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    Both sides have columns id (long) and text. Equal scores go to the smaller document id. Only
    documents that share a weighty term with the item are ranked, so an item without terms has no
    row. Null and empty texts have no terms. Documents without an id count for the weights only;
    repeated documents each take a place. Items that exceed one pass get further passes.
    """
    items = cut_lineage(item_terms(items))
    passes = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for p in range(passes):
        some = items.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == p).collect()
        if some:
            found = found.unionByName(_search_pass(docs, some, best))
    return found


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return search(docs, items)
