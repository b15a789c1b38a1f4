"""Document operators against plain Python versions, on small made-up texts."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from twinlake.llm import language, licenses, near_duplicates, packing, personal_data, quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RUNNING = "the cat and the dog went to the house of a friend, and it was late in the day when they came to it again. "
# Odd rows: null, empty, blank, without letters, one very long text, repeated rows.
ODD = [None, "", " \n\t ", "%%% ### 123", RUNNING * 400, "wört " * 60, "same text here", "same text here"]


@pytest.fixture
def odd(spark):
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", None) for i, t in enumerate(ODD)]
    rows.append(rows[-1])
    # Columns that operators also use for their own results.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", score string, n_words int").repartition(2)


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdict(spark, odd):
    got = quality.judge(odd, "doc_id").collect()
    assert len(got) == len(ODD) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_counts(ODD[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judge(odd.limit(0), "doc_id").count() == 0


def test_quality_keeps_clean_prose(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = {r.doc_id: bool(r.quality) for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    got = [r for r in quality.judge(docs, "doc_id").collect() if r.doc_id in labels and not r.base_failed]
    assert all(r.kept for r in got if labels[r.doc_id])


def test_quality_rejects_texts_without_common_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    # Made-up word lists: letters as in prose, but no word that a language uses often.
    rng = np.random.default_rng(3)
    lists = [(-1 - i, lang, " ".join("".join(rng.choice([*"etaoinshrdlu"], rng.integers(6, 10))) for _ in range(300)) + ".") for i, lang in enumerate(["en", "fr", "de", "es"])]
    got = quality.judge(docs.unionByName(spark.createDataFrame(lists, docs.schema)), "doc_id").filter("doc_id < 0").collect()
    assert len(got) == 4 and not any(r.kept or r.base_failed or r.char_distance > quality.MAX_CHAR_DISTANCE for r in got)


def test_divergence_of_equal_and_disjoint_use(spark):
    a, b = "aa bb cc dd " * 30, "EE FF GG HH " * 30
    docs = spark.createDataFrame([(1, a, "x"), (2, b, "x"), (3, a, "y")], "doc_id long, text string, lang string").repartition(2)
    refs = quality.language_references(docs.filter("lang = 'y'"))
    got = {r.doc_id: r for r in quality.divergence(docs, refs, "doc_id").collect()}
    assert got[1].word_distance == pytest.approx(0, abs=1e-6) and got[1].char_distance == pytest.approx(0, abs=1e-6)
    assert got[2].word_distance == pytest.approx(1) and got[2].char_distance == pytest.approx(((2 / 3 - 1 / 3 + np.log2(1.5)) / 2) ** 0.5)  # a third of both are blanks


def test_languages(spark, odd, data_root):
    got = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    rows = [r for r in got.join(docs, "doc_id").collect() if r.held_out and len(r.text or "") > 100]
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    found = language.identify(odd, language.profiles(odd)).collect()
    assert len(found) == len(ODD) + 1
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}
    assert language.profiles(odd.limit(0)) == {}


def test_ngrams():
    grams, counts = language.ngrams("ab ab")
    # a b a b, ab b_ ab b_, ab_ b_a ab_
    assert sum(counts) == 4 + 4 + 3 and len(grams) == 2 + 2 + 2
    assert list(language.letters("A-- b!")) == [0, ord("a"), 0, ord("b"), 0]


def test_languages_of_one_script(spark):
    # Made-up sentences of everyday words in languages that share their letters.
    texts = {
        "ru": "это был хороший день и мы пошли в город чтобы купить хлеб и молоко",
        "bg": "това беше хубав ден и ние отидохме в града за да купим хляб и мляко",
        "ar": "كان هذا يوما جميلا وذهبنا إلى المدينة لشراء الخبز والحليب",
        "fa": "این روز خوبی بود و ما به شهر رفتیم تا نان و شیر بخریم",
    }
    new = {"ru": "мы купить хотим хороший хлеб", "bg": "ние да купим искаме хубав хляб", "ar": "ذهبنا لشراء الحليب إلى المدينة", "fa": "ما نان خوبی بخریم و به شهر رفتیم"}
    learned = language.profiles(spark.createDataFrame([(t, k) for k, t in texts.items()], "text string, lang string"))
    found = language.identify(spark.createDataFrame([(t, k) for k, t in new.items()], "text string, lang string"), learned).collect()
    assert {r.lang: r.lang_pred for r in found} == {k: k for k in new}
    assert len(language.ngrams("день")[0]) == 4 + 4 + 3  # each letter, pair and triple is its own


def test_small_languages_are_learned(spark):
    # Made-up corpus: one text in 3000 is Dutch.
    dutch = "het was een mooie dag en wij gingen naar de stad om brood en melk te kopen"
    docs = spark.createDataFrame([(RUNNING, "en")] * 2999 + [(dutch, "nl")], "text string, lang string")
    learned = language.profiles(docs)
    assert set(learned) == {"en", "nl"}
    assert language.identify(spark.createDataFrame([("wij kopen melk en brood",)], "text string"), learned).first().lang_pred == "nl"
    assert {r.lang for r in quality.language_references(docs).collect()} == {"en", "nl"}


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    n = lambda m: sum(c.isdigit() for c in m[0])
    yield from ((m.start(), m.end(), "email") for m in EMAIL.finditer(text))
    yield from ((m.start(), m.end(), "ip") for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255)
    yield from ((m.start(), m.end(), "card") for m in CARD.finditer(text) if 14 <= n(m) <= 19 and personal_data.luhn(re.sub("[^0-9]", "", m[0])))
    yield from ((m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= n(m) <= 15)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a_@.-+ 0125()é"), max_size=40) | st.text(st.sampled_from("4.1 -+"), max_size=60))
def test_spans_equal_plain_patterns(text):
    got = [(s, e, k) for s, e, k, _ in personal_data.find(text) if k in personal_data.KINDS[:4]]
    assert sorted(got) == sorted(plain_spans(text))


def test_personal_data_by_checksum_and_context():
    # Public sample numbers, not those of a person.
    kinds = lambda t: [k for _, _, k, _ in personal_data.find(t)]
    assert kinds("Visa 4111 1111 1111 1111.") == ["card"] and kinds("Visa 4111 1111 1111 1112.") == []
    assert kinds("pay to GB82 WEST 1234 5698 7654 32") == ["iban"] and kinds("pay to GB83 WEST 1234 5698 7654 32") == []
    assert kinds("SSN 078-05-1120") == ["national_id"] and kinds("part 078-05-1120") == []
    assert kinds("call 202-555-0143") == ["local_phone"] and kinds("order 202-555-0143") == []
    text = "mail éx@example.org or +1 (202) 555-0143"
    assert personal_data.redacted(text, personal_data.find(text)) == "mail é<EMAIL> or <PHONE>"
    assert personal_data.find("1" * 200_000 + "@" * 50_000 + "+1" + " " * 100_000) == []


def test_redact_keeps_rows_and_columns(spark, odd):
    got = personal_data.redact(odd)
    assert got.columns == odd.columns and got.count() == odd.count()
    assert all((r.n_chars is None) == (r.text is None) for r in got.collect())


def test_token_counts_by_brute_force():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -4.0, "bab": -4.4, "ba": -6.0}

    def best(word):
        cuts = []
        for n in range(len(word)):
            for at in itertools.combinations(range(1, len(word)), n):
                parts = [word[i:j] for i, j in zip((0, *at), (*at, len(word)))]
                if all(p in scores for p in parts):
                    cuts.append((sum(scores[p] for p in parts), len(parts)))
        return max(cuts)[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]
    counter = token_counts.PrefixCounter(scores)
    assert counter.count(words) == [best("▁" + w) for w in words]
    assert counter.count([None, "", "  ", "é", " ".join(words)]) == [0, 0, 0, 3, sum(counter.count(words))]


def test_token_count_rows(spark, odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    got = token_counts.with_token_counts(odd, model, "n_words").collect()
    assert len(got) == len(ODD) + 1 and all((r.n_words > 0) == bool((r.text or "").strip()) for r in got)


def test_dart_minhash_estimates_weighted_similarity():
    rng = np.random.default_rng(5)
    same = []
    for n in range(60):
        items = rng.integers(0, 2**63, 400).astype(np.uint64)
        a, b = rng.uniform(0.1, 3, 400), rng.uniform(0.1, 3, 400)
        want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        x, y = near_duplicates.dart_minhash(items, a), near_duplicates.dart_minhash(items, b)
        same.append((x == y).mean() - want)
    assert abs(np.mean(same)) < 0.02
    few = near_duplicates.dart_minhash(items[:2])
    assert len(few) == near_duplicates.BANDS * near_duplicates.ROWS and (few != 0).all()


def plain_classes(docs):
    """The class of every document, from a comparison of all pairs that share a shingle."""
    sets = {r.doc_id: set(near_duplicates.shingles(r.text).tolist()) for r in docs.collect()}
    holders, shared, parent = collections.defaultdict(list), collections.Counter(), {i: i for i in sets}
    for i, s in sorted(sets.items()):
        for h in s:
            shared.update((j, i) for j in holders[h])
            holders[h].append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), n in shared.items():
        if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def test_duplicate_classes_by_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == plain_classes(docs)


def made_up_words(rng, n):
    return [f"w{x}" for x in rng.integers(0, 10**9, n)]


def edited_copies(rng):
    """Made-up copies of one text, each with one to three words changed in its own way."""
    source = made_up_words(rng, 150)
    for _ in range(200):
        words = list(source)
        for at in rng.integers(5, 145, rng.integers(1, 4)):
            words[at] = made_up_words(rng, 1)[0]
        yield words


def pairs_around_a_passage(rng):
    """Made-up pairs of texts 0.82 alike; all the texts share a passage of five sixths."""
    passage = made_up_words(rng, 170)
    for _ in range(100):
        words = passage + made_up_words(rng, 34)
        yield words
        # Four changed words, far apart, change 20 of 200 shingles.
        yield [f"x{w}" if at in (20, 60, 100, 190) else w for at, w in enumerate(words)]


@pytest.mark.parametrize("family", [edited_copies, pairs_around_a_passage])
def test_crowded_families_by_brute_force(spark, family):
    rng = np.random.default_rng(7)
    texts = [" ".join(words) for _ in range(3) for words in family(rng)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    want = plain_classes(docs)
    assert len(set(want.values())) < len(texts)
    assert got == want


def test_copies_that_match_only_their_source_form_one_class(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(3):
        source = [f"w{n}" for n in rng.integers(0, 10**9, 120)]
        for copy in range(50):
            words = list(source)
            if copy:
                # Made-up edits: two words, which leaves a copy 0.84 like its source and mostly 0.71 like the others.
                words[rng.integers(5, 50)], words[rng.integers(60, 110)] = f"a{copy}", f"b{copy}"
            rows.append((50 * group + copy, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i // 50 * 50 for i, _ in rows}


def test_no_link_across_classes_is_lost(spark):
    # Sets around a few common cores, some larger by a fifth, so that pairs lie on both sides of the limit.
    rng = np.random.default_rng(3)
    cores = [rng.choice(1 << 62, 40, replace=False) for _ in range(4)]
    sets = []
    for i in range(240):
        kept = rng.permutation(cores[i % 4])[: 40 - rng.integers(0, 6)]
        sets.append(np.unique(np.concatenate([kept, rng.choice(1 << 62, rng.integers(0, 9))]).astype(np.uint64)))
    table = spark.createDataFrame([(i, s.tobytes(), i // 3) for i, s in enumerate(sets)], "id long, set binary, label long").repartition(4)
    want = {(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets) if j > i and i // 3 != j // 3 and near_duplicates.similarity(a, b) >= 0.8}
    got = [tuple(r) for r in near_duplicates.links_across(table).collect()]
    assert len(want) > 500 and set(got) == want and len(got) == len(want)


def test_duplicates_of_odd_rows(spark, odd):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(odd).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = near_duplicates.drop_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == list(range(7))
    assert near_duplicates.duplicate_classes(odd.limit(0)).count() == 0


def test_best_fit_decreasing_by_brute_force():
    rng = np.random.default_rng(1)
    for size in (1, 7, 16, 100):
        lengths = np.sort(rng.integers(1, size + 1, 300))[::-1]
        sequence, offset = packing.best_fit(lengths, size)
        rooms = []
        for length, s, o in zip(lengths, sequence, offset):
            fit = [r for r in rooms if r >= length]
            if fit:
                assert size - o == min(fit) and rooms[s] == min(fit)
            else:
                assert s == len(rooms) and o == 0
                rooms.append(size)
            rooms[s] -= length


def test_packing_is_an_exact_round_trip(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    more = spark.createDataFrame([(99, "it's <|endoftext|>\n\n  naïve 日本 12ab", None, None, None, "x", 1)], odd.schema)
    got = packing.pack(odd.unionByName(more), os.path.join(folder, packing.VOCABULARY), 512).collect()
    texts = {**dict(enumerate(ODD)), 99: more.first().text}
    ids = {i: np.array([*reference.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    assert all(r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in got)
    assert sum(r.length for r in got) == sum(map(len, ids.values())) + len(ids[7])
    ends = collections.defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512


def test_packing_is_the_same_in_any_session(spark, monkeypatch):
    # Texts of all lengths, a third of them with a copy, and one with forty more.
    rng = random.Random(2)
    rows = [(i, "a b " * rng.randint(0, 400)) for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:130] + rows[:1] * 40, "doc_id long, text string").repartition(5)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    results = []
    for partitions in ("3", "150"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, packing.pack(docs, vocabulary).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] and len({(r[5], r[6]) for r in results[0]}) == len(results[0])
    held = collections.Counter((r[5], r[0], r[1]) for r in results[0])
    assert max(held.values()) == 1
    assert sum(r[2] for r in results[0]) > 0.95 * 2048 * len({r[5] for r in results[0]})
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    small = packing.pack(docs, vocabulary).collect()
    assert collections.Counter(r[:5] for r in small) == collections.Counter(r[:5] for r in results[0])
    assert max(collections.Counter((r.sequence_id, r.doc_id, r.start) for r in small).values()) == 1
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files. {} THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
CONDITION = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."


def test_license_rules(spark, odd):
    texts = {
        "mit": [MIT.format(CONDITION), "prose.\nReleased under the MIT License."],
        "apache-2.0": ["Licensed under the Apache License, Version 2.0."],
        "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3."],
        "cc-by-nc-4.0": ["x Licensed under CC BY-NC 4.0. y"],
        None: [MIT.format(""), CONDITION, "a driving license", None, ""],
    }
    rows = [(t, k) for k, ts in texts.items() for t in ts]
    got = licenses.scan(spark.createDataFrame(rows, "text string, want string")).collect()
    assert [r.licenses for r in got] == [[k] if k else [] for _, k in rows]
    assert licenses.scan(odd).count() == odd.count()


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice. Redistributions in
binary form must reproduce the above copyright notice. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
NAMES = "Neither the name of the owner may be used to endorse or promote products derived from this software."


GNU = """This {0} is free software: you can redistribute it and/or modify
# it under the terms of the GNU {1} Public License as published by
# the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""


def test_gnu_headers_titles_and_tags(spark):
    agpl, lgpl = GNU.format("program", "Affero General", 3), GNU.format("library", "Lesser General", "2.1")
    gpl = GNU.format("program", "General", 2)
    want = {
        agpl: ["agpl-3.0"], lgpl: ["lgpl-2.1"], gpl: ["gpl-2.0"], f"{gpl}\n{agpl}": ["agpl-3.0", "gpl-2.0"],
        GNU.format("library", "Lesser General", 3): ["lgpl-3.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble": ["gpl-3.0"],
        "// SPDX-License-Identifier: MIT\nint x;": ["mit"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["bsd-3"],
        "This text is not licensed under the MIT License.": [],
        "It is no longer available under the MIT License but released under the ISC License.": ["isc"],
    }
    got = licenses.scan(spark.createDataFrame([(t, t) for t in want], "text string, key string")).collect()
    assert {r.key: r.licenses for r in got} == want
    assert licenses.scan(spark.createDataFrame([], "text string, key string")).count() == 0


def test_both_bsd_licenses_in_one_text(spark):
    two, three = BSD.format(""), BSD.format(NAMES)
    notices = "a is released under the BSD 2-Clause License. b is released under the BSD 3-Clause License."
    both = ["bsd-2", "bsd-3"]
    want = {two: ["bsd-2"], three: ["bsd-3"], notices: both, f"{two}\n{three}": both, f"{three}\n{two}": both,
            f"{three}\nc is released under the BSD 2-Clause License.": both}
    got = licenses.scan(spark.createDataFrame([(t, t) for t in want], "text string, key string")).collect()
    assert {r.key: r.licenses for r in got} == want
