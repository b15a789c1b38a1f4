"""Packing documents into training sequences of fixed length, best fit first.

Documents become token ids, each with a closing id. Those longer than a sequence are first cut
into full windows. What is left over is packed by best-fit decreasing: the longest piece first,
each into the open sequence that it fills best. A segment tree over remaining capacities finds
that sequence in a few steps. Pieces are dealt into groups of about equal size that are packed side
by side. Their number follows from the number of pieces, so neither a group's memory nor the padding
depends on the session or on the size of the corpus.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.session import cut_lineage

SEQUENCE_TOKENS = 2048
# Pieces packed together, about: a few megabytes, and thousands of sequences.
GROUP_PIECES = 65_536
CLOSING_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def tokenizer(vocabulary_file: str):
    """The byte-level tokenizer of a rank file, with its end-of-text mark as one id."""
    import tiktoken

    with open(vocabulary_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


class Capacities:
    """How many open sequences have each remaining capacity, as a tree of sums."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.sums = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        at = capacity + self.leaves
        while at:
            self.sums[at] += n
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The smallest capacity of at least ``need`` that an open sequence has."""
        at = need + self.leaves
        if self.sums[at]:
            return need
        # Up until a subtree to the right holds something, then down to its first leaf.
        while at > 1 and (at & 1 or not self.sums[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at + (not self.sums[2 * at])
        return at - self.leaves


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS, copy: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are at most ``size``, the longest first.

    ``copy`` is true where a piece is the same as the one before it. No sequence takes two copies:
    one that has a copy is closed until all others have their place.
    """
    tree, open_, closed = Capacities(size), {}, []
    sequence, offset, n = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    again = np.zeros(len(lengths), dtype=bool) if copy is None else copy
    for i, (length, same) in enumerate(zip(lengths.tolist(), again.tolist())):
        if not same:
            for room, at in closed:
                open_.setdefault(room, []).append(at)
                tree.add(room, 1)
            closed.clear()
        room = tree.tightest(length)
        if room is None:
            room, at, n = size, n, n + 1
        else:
            at = open_[room].pop()
            tree.add(room, -1)
        sequence[i], offset[i] = at, size - room
        if room > length:
            closed.append((room - length, at))
    return sequence, offset


PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, vocabulary_file: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Every document's token ids cut into windows of ``size``, the last one shorter.

    One row per piece with a checksum of its ids as little-endian 32-bit numbers. A null text
    counts as empty and gives one piece, the closing id.
    """

    def cut(texts: pd.Series) -> pd.Series:
        encode = tokenizer(vocabulary_file).encode
        out = []
        for t in texts:
            ids = np.array([*encode(t or "", allowed_special="all"), CLOSING_ID], dtype="<u4")
            out.append([
                {"start": s, "length": min(size, len(ids) - s), "ids_crc32": zlib.crc32(ids[s : s + size].tobytes()), "doc_tokens": len(ids)}
                for s in range(0, len(ids), size)
            ])
        return pd.Series(out, dtype=object)

    cuts = F.pandas_udf(cut, f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    return docs.select(F.col(id_col), F.explode(cuts("text")).alias("p")).select(id_col, "p.*")


def pack(docs: DataFrame, vocabulary_file: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """The pieces of ``docs`` with the ``sequence_id`` and ``offset`` at which each lies.

    Repeated rows are packed as often as they come, each copy of a piece into another sequence. A
    piece's group and place depend on the pieces alone, so a task that runs again gives the same
    sequences. An empty table gives no row.
    """
    cut = cut_lineage(pieces(docs, vocabulary_file, size, id_col))
    n = cut.count() // GROUP_PIECES + 1
    # Copies are counted, then dealt to different groups, so that many copies don't fill one.
    copies = cut.groupBy(*cut.columns).agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.select(*cut.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    key = F.pmod(F.xxhash64(id_col, "start", "ids_crc32") + F.col("copy"), F.lit(n))
    id_type = docs.schema[id_col].dataType.simpleString()
    same = [id_col, "start", "length", "ids_crc32"]

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        # A text with many copies needs many sequences with room, so all its copies count for its place.
        room = pdf["length"] * pdf.groupby(same)["copy"].transform("size")
        pdf = pdf.assign(copy=room).sort_values(["copy", *same], ascending=[False, True, True, False, True])
        sequence, offset = best_fit(pdf["length"].to_numpy(), size, pdf.duplicated(same).to_numpy())
        # Groups number their sequences in turns, so no two share a number.
        return pdf.assign(sequence_id=sequence * n + pdf["group"].to_numpy(), offset=offset).drop(columns=["group", "copy"])

    return copies.withColumn("group", key).groupBy("group").applyInPandas(place, f"`{id_col}` {id_type}, {PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens. ``vocabulary_dir`` defaults to TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
