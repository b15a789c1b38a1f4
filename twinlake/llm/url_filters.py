"""Judging pages by their address alone: host rules first, then the words in the address.

Names in addresses are written without blanks (``freebets``), so each run of letters is split into
its most likely words: a Viterbi search for the sequence of words with the highest product of
shares in the pages' own text. Naive Bayes then adds up, over all words of host and path, how much
more often they name unwanted sites than ordinary ones.

Every distinct run is split once, and only meets the words that occur in it: the table of words
grows with the pages and is joined, never held whole by one process.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Longest word that is looked for in a run of letters.
LONGEST = 20
# Share of the text that words of the labelled names have at least: pages seldom say them.
LEAST_SHARE = 1e-5
# Words seen so often more in each class than they are: one unseen word decides nothing.
SMOOTHING = 0.1
# How many sites are unwanted, before a look at their names.
UNWANTED_SHARE = 0.05

# Invented but typical site names, in words: gambling, adult content, pills, adverts and tracking, link farms, fraud.
UNWANTED = (
    "casino win", "online casino", "casino bonus", "live casino", "free bets", "best bets", "bets today", "sports betting", "betting odds",
    "betting tips", "betting blog", "poker jackpot", "slots jackpot", "free slots", "lucky slots", "win jackpot", "roulette win", "adult x", "adult videos",
    "adult dating", "xxx", "xxx videos", "porn tube", "free porn", "sex chat", "sex cams", "live sex",
    "cheap pills", "diet pills", "pills online", "cheap viagra", "viagra online", "viagra cialis", "cheap cialis", "ads track", "ads server",
    "pop ads", "click ads", "ads click", "ad tracker", "click tracker", "tracker pixel", "ad click", "ad server", "spam farm", "spam links", "link spam",
    "link farm", "cheap backlinks", "buy backlinks", "backlinks seo", "buy followers", "cheap followers", "fast cash loans", "payday loans",
    "payday cash", "crypto doubler", "cheap replica watches", "replica bags", "warez crack", "crack keygen", "free warez",
)
# Invented but typical names of ordinary sites.
ORDINARY = (
    "city library", "city news", "daily news", "local news", "news today", "farm shop", "farm market", "organic farm", "free software",
    "free books", "open data", "open source software", "race track", "track and field", "order track", "video player", "family videos",
    "cheap flights", "cheap hotels", "travel guide", "travel tips", "hotel online", "online shop", "online school", "primary school",
    "university press", "science journal", "health care", "public health", "garden tips", "home garden", "recipes", "easy recipes", "cooking blog",
    "music festival", "film review", "book review", "game review", "web server", "mail server", "chat room", "football club", "chess club",
    "weather today", "history museum", "art gallery", "photo gallery", "car repair", "bike shop", "watches and clocks", "home loans", "bank online",
    "legal advice", "job market", "job links", "useful links", "buy local", "best of the web", "fast food", "live music", "click and learn",
    "social security", "town council", "help center", "support forum", "win prizes for science", "dating in archaeology", "odds and ends",
)


class Rule(NamedTuple):
    """A verdict for all pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def word_odds(unwanted: Iterable[str] = UNWANTED, ordinary: Iterable[str] = ORDINARY) -> dict[str, float]:
    """Log odds of each word of the labelled names to stand in an unwanted one (multinomial, smoothed)."""
    bad, good = Counter(" ".join(unwanted).split()), Counter(" ".join(ordinary).split())
    words = bad.keys() | good.keys()
    share = lambda bag, w: (bag[w] + SMOOTHING) / (bag.total() + SMOOTHING * len(words))
    return {w: math.log(share(bad, w) / share(good, w)) for w in sorted(words)}


def likely_words(run: str, shares: dict[str, float]) -> list[str]:
    """The split of ``run`` with the highest product of word shares.

    Letters that belong to no known word stay together as one word, which is the less likely the
    longer it is. Of equally likely splits the one with the longer last word is taken.
    """
    best, start = [0.0], [0]
    unknown = [0.0]  # best split that ends in an unknown word
    for end in range(1, len(run) + 1):
        # An unknown word has a share of 1 to 100,000, divided by ten for every letter.
        opened, grown = best[end - 1] - math.log(1e6), unknown[end - 1] - math.log(10) if end > 1 else -math.inf
        unknown.append(max(opened, grown))
        top, at = unknown[end], None
        for begin in range(max(0, end - LONGEST), end):
            share = shares.get(run[begin:end])
            if share and best[begin] + math.log(share) > top:
                top, at = best[begin] + math.log(share), begin
        if at is None:
            at = end - 1
            while at and unknown[at] - math.log(10) >= best[at] - math.log(1e6):
                at -= 1
        best.append(top)
        start.append(at)
    words, end = [], len(run)
    while end:
        words.append(run[start[end] : end])
        end = start[end]
    return words[::-1]


def text_words(html: Column) -> Column:
    """Words of a page, in small letters, without its markup."""
    text = F.regexp_replace(html, r"<[^>]*>|&#?\w+;", " ")
    return F.regexp_extract_all(F.lower(text), F.lit(rf"(?<!\p{{L}})\p{{L}}{{2,{LONGEST}}}(?!\p{{L}})"), F.lit(0))


def split_runs(runs: DataFrame, texts: DataFrame, known: Sequence[str]) -> DataFrame:
    """Columns run and words: every distinct ``run`` in its likely words.

    Word shares come from column ``words`` of ``texts``; those in ``known`` have ``LEAST_SHARE`` at
    least. Runs without a known word inside are left out.
    """
    spark = runs.sparkSession
    named = spark.createDataFrame([(w,) for w in known], "word string").withColumn("named", F.lit(True))
    counted = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n").alias("total"))
    shares = counted.join(named, "word", "full").crossJoin(F.broadcast(total)).select(
        "word", F.greatest(F.col("n") / F.col("total"), F.when(F.col("named"), F.lit(LEAST_SHARE))).alias("share")
    )
    ends = F.sequence(F.lit(1), F.length("run"))
    piece = F.substring("run", F.col("begin"), F.col("size"))
    pieces = runs.select("run").distinct().select("run", F.explode(ends).alias("begin"))
    room = F.least(F.lit(LONGEST), F.length("run") - F.col("begin") + 1)
    pieces = pieces.select("run", "begin", F.explode(F.sequence(F.least(F.lit(2), room), room)).alias("size"))
    # A letter is a word only where it stands alone.
    pieces = pieces.filter((F.col("size") > 1) | (F.length("run") == 1)).select("run", piece.alias("word")).distinct()
    inside = pieces.join(shares, "word").groupBy("run").agg(F.collect_list("word").alias("inside"), F.collect_list("share").alias("shares"))

    @F.pandas_udf("array<string>")
    def split(run: pd.Series, inside: pd.Series, shares: pd.Series) -> pd.Series:
        return pd.Series([likely_words(r, dict(zip(w, s))) for r, w, s in zip(run, inside, shares)])

    return inside.select("run", split("run", "inside", "shares").alias("words"))


def address(url: Column) -> tuple[Column, Column]:
    """Host, in small ASCII letters, and path of an address; both empty if it is null or has no ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text (host and path) and verdict of the longest rule that fits; of equally long ones the first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, unwanted: Sequence[str] = UNWANTED, ordinary: Sequence[str] = ORDINARY) -> DataFrame:
    """Columns page_id, host, path, rule, verdict (allow or block) and odds for every page.

    ``odds`` is the log odds that the address names an unwanted site. Where no rule fits, pages
    with odds above 0 are blocked. ``pages`` has the columns page_id, url and html, the last for
    word shares. An address that is null, or has no word of the labelled names, is judged by the share of
    unwanted sites alone, and allowed. Repeated rows are judged alike.
    """
    host, path = address(F.col("url"))
    urls = pages.select("url").filter("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    # The last part of a host name is a registry's, not the site's.
    text = F.concat(F.regexp_replace("host", r"(^|\.)[^.]*$", ""), F.lit("/"), F.lower("path"))
    runs = urls.select("url", F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("run"))
    odds = word_odds(unwanted, ordinary)
    table = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])
    said = F.aggregate("words", F.lit(0.0), lambda total, w: total + F.coalesce(F.try_element_at(table, w), F.lit(0.0)))
    words = split_runs(runs, pages.select(text_words(F.col("html")).alias("words")), list(odds))
    telling = words.select("run", said.alias("said")).filter("said != 0")
    by_url = runs.join(telling, "run").groupBy("url").agg(F.sum("said").alias("said"))
    prior = math.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE))
    judged = pages.select("page_id", "url").join(by_url, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), (F.coalesce("said", F.lit(0.0)) + prior).alias("odds")
    )
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_words = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return judged.withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_words).alias("verdict"), "odds"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow each page, by its address."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"))
