"""License scans: known license sentences, in the order in which a license states them.

A text is reduced to its words in small letters, so line breaks and punctuation don't matter.
Known sentences are found in it and become identifiers; rules then match the sequence of
identifiers. A full license text needs all its sentences in order, a notice needs just one.
Everything is Spark SQL: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How notices begin; the license's name follows. "Not licensed under ..." states none.
_UNDER = r"(?<!\bnot |\bnever |\bno longer )(?:(?:is |are )?(?:licensed|released|distributed|published|available|provided|made available) under|subject to) (?:the )?(?:terms of )?(?:the )?"

# Identifiers in "SPDX-License-Identifier:" tags, by license.
TAGS = {
    "mit": "MIT",
    "isc": "ISC",
    "apache-2.0": "Apache-2.0",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "mpl-2.0": "MPL-2.0",
    "gpl-2.0": "GPL-2.0",
    "gpl-3.0": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3.0": "LGPL-3.0",
    "agpl-3.0": "AGPL-3.0",
    "cc-by-4.0": "CC-BY-4.0",
    "cc-by-sa-4.0": "CC-BY-SA-4.0",
    "cc0-1.0": "CC0-1.0",
    "unlicense": "Unlicense",
}

# How the headers of the GNU licenses begin; the license's name follows.
_FREE = r"is free software you can redistribute it and or modify it under the terms of the gnu "

_TAG = "spdx license identifier "

# Known sentences as patterns over small-letter words, by identifier.
SENTENCES = {
    # notices that name a license
    "notice-apache-2.0": _UNDER + r"apache (?:software )?license (?:version )?2(?: 0)?",
    "notice-mit": _UNDER + r"mit license",
    "notice-bsd-2": _UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd) license",
    "notice-bsd-3": _UNDER + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) license",
    "notice-isc": _UNDER + r"isc license",
    "notice-mpl-2.0": _UNDER + r"mozilla public license (?:version |v )?2(?: 0)?",
    "notice-agpl-3.0": _UNDER + r"gnu affero general public license (?:version |v )?3(?: 0)?",
    "notice-lgpl-2.1": _UNDER + r"gnu lesser general public license (?:version |v )?2 1",
    "notice-lgpl-3.0": _UNDER + r"gnu lesser general public license (?:version |v )?3(?: 0)?",
    "notice-gpl-2.0": _UNDER + r"gnu general public license (?:version |v )?2(?: 0)?",
    "notice-gpl-3.0": _UNDER + r"gnu general public license (?:version |v )?3(?: 0)?",
    "notice-cc-by-nc-nd-4.0": _UNDER + r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0",
    "notice-cc-by-nc-sa-4.0": _UNDER + r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0",
    "notice-cc-by-nc-4.0": _UNDER + r"(?:cc by nc|creative commons attribution non ?commercial) 4 0",
    "notice-cc-by-sa-4.0": _UNDER + r"(?:cc by sa|creative commons attribution share ?alike) 4 0",
    "notice-cc-by-nd-4.0": _UNDER + r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0",
    "notice-cc-by-4.0": _UNDER + r"(?:cc by|creative commons attribution) 4 0",
    "notice-cc0-1.0": r"(?:cc0 1 0 universal|creative commons zero v?1 0)",
    # sentences of full license texts
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": r"the software is provided as is without warranty of any kind express or implied",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "isc-as-is": r"the software is provided as is and the author disclaims all warranties with regard to this software",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the name of .{1,120}? may be used to endorse or promote products derived from this software",
    "bsd-as-is": r"this software is provided by the copyright holders? and contributors as is",
    "apache-title": r"apache license version 2 0 january 2004",
    "apache-terms": r"terms and conditions for use reproduction and distribution",
    "gpl-free": _FREE + r"general public license",
    "lgpl-free": _FREE + r"lesser general public license",
    "agpl-free": _FREE + r"affero general public license",
    "gpl-version-2": r"(?:either )?version 2 of the license",
    "gpl-version-2.1": r"(?:either )?version 2 1 of the license",
    "gpl-version-3": r"(?:either )?version 3 of the license",
    "gpl-2.0-title": r"gnu general public license version 2 june 1991",
    "gpl-3.0-title": r"gnu general public license version 3 29 june 2007",
    "lgpl-2.1-title": r"gnu lesser general public license version 2 1 february 1999",
    "lgpl-3.0-title": r"gnu lesser general public license version 3 29 june 2007",
    "agpl-3.0-title": r"gnu affero general public license version 3 19 november 2007",
    "mpl-2.0-title": r"mozilla public license version 2 0 1 definitions",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    # tags of source files
    **{f"tag-{name}": _TAG + tag.lower().replace("-", " ").replace(".", " ") for name, tag in TAGS.items()},
}

# A license and the sentences that state it, in this order; others may lie between them.
RULES = [
    *[(name.removeprefix("notice-"), (name,)) for name in SENTENCES if name.startswith("notice-")],
    *[(name, (f"tag-{name}",)) for name in TAGS],
    ("mit", ("mit-grant", "mit-condition", "mit-as-is")),
    ("isc", ("isc-grant", "isc-as-is")),
    ("bsd-3", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is")),
    ("bsd-2", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("apache-2.0", ("apache-title", "apache-terms")),
    ("gpl-2.0", ("gpl-free", "gpl-version-2")),
    ("gpl-3.0", ("gpl-free", "gpl-version-3")),
    ("lgpl-2.1", ("lgpl-free", "gpl-version-2.1")),
    ("lgpl-3.0", ("lgpl-free", "gpl-version-3")),
    ("agpl-3.0", ("agpl-free", "gpl-version-3")),
    *[(name, (f"{name}-title",)) for name in ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "mpl-2.0")],
    ("unlicense", ("unlicense",)),
]
# Sentences that may not lie between those of a rule: with them, the text states another license.
WITHOUT = {
    "bsd-2": "bsd-names",
    **dict.fromkeys(("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0"), r"(?:\S+-free|gpl-version-\S+)"),
}

# Every sentence holds one of these, so other texts needn't be reduced to words.
HINT = r"(?i)licen[sc]e|subject\s+to|permission|redistribution|software|version|terms\s+and|under|cc0|zero"


def _any_sentence() -> str:
    """One pattern for all sentences, in which those that begin alike share their beginning."""
    patterns = list(SENTENCES.values())
    groups = []
    for start in (_UNDER, _TAG, _FREE, ""):
        alike = [p for p in patterns if p.startswith(start)]
        patterns = [p for p in patterns if p not in alike]
        groups.append(start + "(?:" + "|".join(p.removeprefix(start) for p in alike) + ")")
    return "|".join(groups)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licenses`` in place of ``text``.

    Both are arrays, empty for a text that states no license and for a null text. Sentence ids
    come in text order, licenses in alphabetical order and once each. Every row stays.
    """
    rest = [c for c in docs.columns if c not in ("text", "sentence_ids", "licenses")]
    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    known = rf"\b({_any_sentence()})\b"
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all(words, F.lit(known), F.lit(1)))
    d = docs.select(*rest, F.coalesce(found, F.array().cast("array<string>")).alias("_found"))

    def identifier(sentence):
        which = F.when(F.lit(False), F.lit(""))
        for name, pattern in SENTENCES.items():
            which = which.when(sentence.rlike(rf"^(?:{pattern})$"), F.lit(name))
        return which

    d = d.select(*rest, F.transform("_found", identifier).alias("sentence_ids"))
    told = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    holds = {}
    for name, sentences in RULES:
        between = rf"(?:(?!{WITHOUT[name]} )\S+ )*" if name in WITHOUT else "(?:.* )?"
        order = f" {between}".join(s.replace(".", r"\.") for s in sentences)
        holds.setdefault(name, []).append(told.rlike(f" {order} "))
    any_of = lambda tests: tests[0] if len(tests) == 1 else tests[0] | any_of(tests[1:])
    holds = {name: any_of(tests) for name, tests in holds.items()}
    stated = [F.when(test, F.lit(name)) for name, test in sorted(holds.items())]
    licenses = F.when(F.size("sentence_ids") > 0, F.array_compact(F.array(*stated))).otherwise(F.array().cast("array<string>"))
    return d.select(*rest, "sentence_ids", licenses.alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states, with the sentences that state them."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
