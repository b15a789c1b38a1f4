"""Token counts under a unigram model, computed once per shared word prefix.

A text is cut at white space into words, each with a leading boundary mark. The best
segmentation of a word is the sequence of vocabulary pieces with the highest summed score, found
by dynamic programming from left to right. That forward score of a prefix is the same in every
word that starts with it, so the distinct words of a batch are walked in sorted order, which is
the depth-first order of their trie: only the letters beyond the prefix shared with the word
before are computed. The count at a word's last letter is stored and serves all its uses.

The vocabulary is that of a given SentencePiece model; nothing is trained. Piece scores follow
Zipf's law over the pieces' ranks. A character without a piece costs one token per UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOUNDARY = "▁"
VOCABULARY = "piece_bpe_32k.model"
# Words whose counts a worker keeps. Beyond it the store starts anew, which changes no result.
MAX_STORED = 1_000_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each ordinary piece of a SentencePiece model, by Zipf's law of ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


class PrefixCounter:
    """Counts of tokens per word, with the forward scores of the trie path last walked."""

    def __init__(self, scores: dict[str, float]):
        # Endings of pieces are listed too: where a run of letters ends no piece, no longer one does.
        self.endings = dict.fromkeys((p[i:] for p in scores for i in range(1, len(p))), -math.inf) | scores
        # A byte is less likely than any piece, so bytes serve only where no piece fits.
        self.byte_score = 2 * min(scores.values(), default=-1.0)
        self.stored: dict[str, int] = {}

    def add(self, words: Iterable[str]) -> None:
        """Store the counts of ``words``."""
        endings, before = self.endings, ""
        best, tokens = [0.0], [0]
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end])
                    if score is None:
                        break
                    if best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if not count:
                    n = len(word[end - 1].encode("utf-8", "surrogatepass"))
                    top, count = best[end - 1] + n * self.byte_score, tokens[end - 1] + n
                best.append(top)
                tokens.append(count)
            self.stored[word] = tokens[-1]
            before = word

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; a null or blank text has none."""
        bags = [Counter((BOUNDARY + w for w in t.split())) if t else {} for t in texts]
        if len(self.stored) > MAX_STORED:
            self.stored = {}
        self.add({w for b in bags for w in b if w not in self.stored})
        return [sum(n * self.stored[w] for w, n in b.items()) for b in bags]


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PrefixCounter:
    """The counter that all tasks of one Python worker share."""
    return PrefixCounter(piece_scores(model_file))


def with_token_counts(docs: DataFrame, model_file: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of ``text`` in ``column``, which replaces one of that name.

    ``model_file`` must be readable on every executor. Repeated rows keep their own counts.
    """
    rest = [c for c in docs.columns if c != column]

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series(counter.count(texts), dtype="int64")

    return docs.select(*rest, F.pandas_udf(count, "long", F.PandasUDFType.SCALAR_ITER)("text").alias(column))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How many tokens every document has. ``vocabulary_dir`` defaults to TOKENIZER_DIR."""
    model_file = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, model_file).select("doc_id", "n_tokens")
