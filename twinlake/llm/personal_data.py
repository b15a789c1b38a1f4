"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern that proposes spans and a test that confirms them: Luhn for payment
cards, mod 97 for bank accounts, ranges and digit counts for addresses and phone numbers. Kinds
without a checksum of their own (national ids, local phone numbers) also need a word nearby
that says what the number is. Each span carries a score from 0 to 1.

Patterns start only where a run of their characters starts and never step back inside it, so a
text of any length is read in time proportional to its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# In the order in which spans that start together are listed; the first four are found by form
# and check alone, whatever stands around them.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Words that say what a number beside them is, in the languages the pipeline reads.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
}
CONTEXT_CHARS = 40
# Score by form and checksum alone, then what a context word adds; spans under 0.5 are dropped.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

_CONTEXT = {k: re.compile(r"\b(?:%s)\b" % "|".join(map(re.escape, v)), re.I) for k, v in CONTEXT.items()}
_DIGIT = re.compile(r"[0-9]")
_IBAN_VALUE = {c: str(int(c, 36)) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def luhn(digits: str) -> bool:
    """Whether a string of digits ends in its Luhn check digit."""
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(_IBAN_VALUE[c] for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        # The local part reaches back over its characters to the last match or "@".
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
        free = m.end() if m else at + 1
        at = text.find("@", free)


def _digits(s: str) -> str:
    return "".join(c for c in s if c in "0123456789")


def _proposed(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans that pass their own check, of all kinds."""
    yield from ((s, e, "email") for s, e in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in IP.finditer(text):
        # Parts of more than three significant digits are over 255 without being parsed.
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield m.start(), m.end(), "card"
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            yield m.start(), m.end(), "phone"
    for m in IBAN.finditer(text):
        if 15 <= len(a := m[0].replace(" ", "")) <= 34 and mod97(a):
            yield m.start(), m.end(), "iban"
    for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
        yield from ((m.start(), m.end(), kind) for m in pattern.finditer(text))


def find(text: str | None) -> list[tuple[int, int, str, float]]:
    """Spans (start, end, kind, score) of personal data, in order; positions in code points.

    The spans of one kind never overlap; those of two kinds can. Spans of the first four kinds
    always stay. Others are dropped if their score stays low or they overlap one of those.
    """
    base, more = [], []
    for start, end, kind in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near)))
        (base if kind in KINDS[:4] else more).append((start, end, kind, score))
    more = [x for x in more if x[3] >= MIN_SCORE and not any(x[0] < y[1] and y[0] < x[1] for y in base)]
    return sorted(base + more, key=lambda x: (x[0], KINDS.index(x[2])))


def redacted(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """``text`` with every span replaced by its kind in capitals; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; null texts stay null.

    ``n_chars``, if there is such a column, is counted anew. All rows and columns stay.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else redacted(t, find(t)) for t in texts], dtype=object)

    out = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find(t)
            kinds = [k for _, _, k, _ in spans]
            told = [f"{k}:{s}:{e}" for s, e, k, _ in spans]
            base = ",".join(x for x, k in zip(told, kinds) if k in KINDS[:4])
            rows.append((*(kinds.count(k) for k in KINDS[:4]), hashlib.sha256(base.encode()).hexdigest(), ",".join(told)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    columns = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", F.pandas_udf(digest, columns)("text").alias("d")).select("doc_id", "d.*")
