"""Mixing sources to target weights by temperature, in DataFrame operations only.

A source's weight is its share of all tokens, raised to an exponent and normalised. At 1 the mix
is that of the corpus, at 0 all sources weigh the same. A search that narrows an interval finds
the most even mix that repeats no source more often than allowed, or the mix closest to the
corpus that reaches a target entropy.

The weights are realised as passes over each source, without dropping a document: the largest
source is seen once, the others as often as their weight asks for. Documents are dealt into
blocks, which a hash puts in random order. A source's last pass takes blocks in that order until
its budget is met, and ends inside a block at the document that meets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlake.session import cut_lineage

# Four passes over the same text do about as well as new text; more add little.
MAX_REPEATS = 4.0
BLOCKS = 4096
# Each search step looks at this many exponents in one job, and leaves one part in as many.
SECTIONS, STEPS = 64, 5


def source_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent from 0 to 1 for ``sources`` (one row each, with its number of ``tokens``).

    It is the smallest one that repeats no source more than ``max_repeats`` times. With a
    ``target_entropy`` in bits it is the largest that reaches it, but no smaller than that. An
    entropy out of reach gives the most even mix allowed.
    """
    n = F.col("tokens").cast("double")

    def last(true_at_first) -> float:
        """The largest exponent at which a condition holds that holds up to some exponent."""
        low, high = 0.0, 1.0
        for _ in range(STEPS):
            grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            # Entropy follows from two sums: ln(sum n^a) - a * sum(n^a ln n) / sum n^a.
            sums = [F.struct(F.sum(F.pow(n, F.lit(a))).alias("s"), F.sum(F.pow(n, F.lit(a)) * F.ln(n)).alias("t")) for a in grid]
            row = sources.filter(n > 0).agg(F.max(n).alias("most"), F.min(n).alias("least"), F.array(*sums).alias("sums")).select(
                F.array(*[true_at_first(F.lit(a), F.col("sums")[i], F.col("most") / F.col("least")) for i, a in enumerate(grid)]).alias("holds")
            ).first()
            if not row["holds"][0]:
                return low
            k = max(i for i, x in enumerate(row["holds"]) if x)
            if k == SECTIONS:
                return high
            low, high = grid[k], grid[k + 1]
        return high

    if sources.filter(n > 0).isEmpty():
        return 1.0
    least = last(lambda a, sums, spread: F.pow(spread, 1 - a) > max_repeats)
    if target_entropy is None:
        return least
    return max(least, last(lambda a, sums, spread: (F.ln(sums["s"]) - a * sums["t"] / sums["s"]) / F.ln(F.lit(2.0)) >= target_entropy))


def mix(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """``docs`` repeated so that their sources reach the target weights, with a column ``pass``.

    Every document is in pass 0. Tokens are words between white space and one more for each
    document, so null and empty texts count too. A null source is a source of its own. Documents
    with the same id and text are taken together, as often as they come. ``pass`` replaces a
    column of that name.
    """
    rest = [c for c in docs.columns if c != "pass"]
    # Joins and groups go by the source as text, with a mark that no null becomes.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    place = F.xxhash64("doc_id", "text")
    block = F.xxhash64(F.pmod(place, F.lit(BLOCKS)), F.lit("order"))
    tokens = F.size(F.split(F.coalesce(F.col("text"), F.lit("")), r"\s+")).cast("long") + 1
    sized = docs.select(source.alias("_s"), block.alias("_block"), place.alias("_place"), tokens.alias("tokens"))
    blocks = cut_lineage(sized.groupBy("_s", "_block").agg(F.sum("tokens").alias("tokens")))
    sources = cut_lineage(blocks.groupBy("_s").agg(F.sum("tokens").alias("tokens")))
    exponent = source_exponent(sources, max_repeats, target_entropy)

    # A weight of n^a means n^(a-1) passes; the largest source has the fewest, which become one.
    passes = F.pow(F.max("tokens").over(Window.partitionBy()) / F.col("tokens"), F.lit(1.0 - exponent))
    plan = sources.select("_s", "tokens", passes.alias("passes")).select(
        "_s", F.floor("passes").cast("int").alias("_whole"), ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("budget")
    )
    # The block in which each source's last pass ends, and what is left of the budget there.
    before = F.sum("tokens").over(Window.partitionBy("_s").orderBy("_block")) - F.col("tokens")
    last = blocks.withColumn("before", before).join(plan, "_s").filter("before < budget and budget <= before + tokens")
    last = last.select("_s", "_block", (F.col("budget") - F.col("before")).alias("left"))
    # Inside it, the place of the last document taken.
    within = F.sum("tokens").over(Window.partitionBy("_s", "_block").orderBy("_place"))
    inside = sized.groupBy("_s", "_block", "_place").agg(F.sum("tokens").alias("tokens")).join(last, ["_s", "_block"])
    inside = inside.withColumn("within", within).filter(F.col("within") - F.col("tokens") < F.col("left"))
    ends = inside.groupBy("_s").agg(F.max("_block").alias("_end"), F.max("_place").alias("_stop"))
    plan = cut_lineage(plan.join(ends, "_s", "left").select("_s", "_whole", "_end", "_stop"))

    d = docs.select(*rest, source.alias("_s"), block.alias("_block"), place.alias("_place")).join(plan, "_s")
    more = (F.col("_block") < F.col("_end")) | ((F.col("_block") == F.col("_end")) & (F.col("_place") <= F.col("_stop")))
    n = F.col("_whole") + F.when(more, 1).otherwise(0)
    return d.select(*rest, F.explode(F.sequence(F.lit(0), n - 1)).alias("pass"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for, with its pass."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")).drop("text")
