"""Address filters on made-up addresses, and word splits against trying every split."""

import itertools
import math
import random

from twinlake.llm import url_filters as U

PAGES = "page_id long, url string, html string, rule string, host int, words string"


def verdicts(spark, urls, html="<p>the city library has free books on the farm and the weather</p>", **options):
    table = spark.createDataFrame([(i, u, html, "", 0, "") for i, u in enumerate(urls)], PAGES)
    return {r.page_id: r for r in U.judge(table, **options).collect()}


def test_rules(spark):
    cases = [
        ("https://EXAMPLE.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
        ("http://m.example.org/en/17?x#y", "m.example.org", "/en/17", "example.org/en/1", "block"),
        ("http://m.example.org/en/27", "m.example.org", "/en/27", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino-win.com/fr/Ü", "casino-win.com", "/fr/Ü", "com/fr/", "allow"),
        ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        ("http://a.com?/de/", "a.com", "", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("x://a.net#b://c.org/", "a.net", "", None, "allow"),
        ("a.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    got = verdicts(spark, [c[0] for c in cases])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [c[1:] for c in cases]


def test_words_of_names_decide(spark):
    # Names that aren't among the labelled ones, with and without blanks between words.
    bad = ["pokerbonus.net", "www.sexcams.net", "blog.betting-site.net", "a.net/en/cheapviagra.html", "adult-x.example.net", "spamfarm.net", "x.xxxtube.net"]
    good = ["cityfarm.net", "free-library.net", "www.therther.example.net", "blog.thtion.net", "scunthorpe.net", "essexcouncil.net", "a.net/en/weather", "x.net", "1.2.3.4"]
    got = verdicts(spark, [f"http://{u}" for u in bad + good], "<p>" + "the council of essex and scunthorpe " * 50 + "</p>")
    assert [got[i].verdict for i in range(len(bad + good))] == ["block"] * len(bad) + ["allow"] * len(good)


def test_no_pages_and_no_text(spark):
    assert verdicts(spark, []) == {}
    assert verdicts(spark, ["http://free-bets.net/"], None)[0].verdict == "block"


def test_split_is_the_likeliest():
    def score(words, shares):
        return sum(math.log(shares[w]) if w in shares else -math.log(1e6) - (len(w) - 1) * math.log(10) for w in words)

    rng = random.Random(3)
    for _ in range(300):
        shares = {"".join(rng.choices("abc", k=rng.randint(2, 4))): rng.random() / 100 for _ in range(6)}
        run = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        splits = [
            [run[a:b] for a, b in itertools.pairwise([0, *cuts, len(run)])]
            for k in range(len(run)) for cuts in itertools.combinations(range(1, len(run)), k)
        ]
        got = U.likely_words(run, shares)
        assert "".join(got) == run
        assert math.isclose(score(got, shares), max(score(s, shares) for s in splits))
