"""Personal data in texts, found with column expressions only.

Patterns propose spans and checksums or value rules confirm them. E-mail and IP
addresses, card and international phone numbers count by themselves. Account
numbers, national phone numbers and identity numbers look like many harmless
numbers, so nearby words raise or lower their score, and a threshold decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.spans import apart_from, find_spans, let, listed, masked, of_kind, run_of

BASE_KINDS = ("email", "ip", "card", "phone")

#: Characters in an account number of each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
_ACCOUNT = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())

_EMAIL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": rf"{run_of(_EMAIL)}[{_EMAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"{run_of('0-9')}[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"\b(?:{_ACCOUNT})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: For each kind that context decides: its score alone, and words nearby that speak for and against it.
CONTEXT_RULES = {
    "iban": (0.7, r"(?i)iban|account|bank|konto|compte|cuenta", r"(?i)serial|order no|part no"),
    "local_phone": (0.4, r"(?i)phone|\btel|\bcall|mobile|\bfax|telefon|téléphone|teléfono", r"(?i)order|invoice|serial|isbn|version"),
    "identity": (0.4, r"(?i)ssn|social security|identity|\bid\b|passport", r"(?i)order|invoice|serial|part no|version"),
}
THRESHOLD = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number by 97, after moving its first four characters to the end; 1 if it is valid."""
    compact = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.left(compact, F.lit(4)))
    number = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + number(c)) % 97)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _score(kind: str, span: Column) -> Column:
    alone, supporting, opposing = CONTEXT_RULES[kind]
    near = F.concat_ws(" ", span["before"], span["after"])
    return F.lit(alone) + F.when(near.rlike(supporting), 0.3).otherwise(0.0) - F.when(near.rlike(opposing), 0.3).otherwise(0.0)


def personal_data(text: Column) -> Column:
    """All personal data in a text, as a sorted array of spans; none in an empty or NULL text."""
    text = F.coalesce(text, F.lit(""))

    def confirmed(kind: str) -> Column:
        found = find_spans(text, kind, list(PATTERNS).index(kind), PATTERNS[kind])
        return F.filter(found, lambda s: _valid(kind, s["value"]))

    def likely(kind: str) -> Column:
        return F.filter(confirmed(kind), lambda s: _score(kind, s) >= THRESHOLD)

    def with_others(base: Column) -> Column:
        return F.array_sort(F.concat(base, apart_from(F.concat(*map(likely, CONTEXT_RULES)), base)))

    return let(F.concat(*map(confirmed, BASE_KINDS)), with_others)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data of every row; other columns are ignored."""
    return docs.select("doc_id", personal_data(docs["text"]).alias("spans"))


def count_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind and a digest of the spans of every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (SHA-256 of those four kinds' listed spans) and ``spans``
    (all spans, listed as kind:start:end). Every row gets a row, whatever its text.
    """
    found = find_personal_data(docs)
    counts = [F.size(of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.sha2(listed(of_kind(F.col("spans"), *BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, listed(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``<email>``.

    A column ``n_chars``, if there is one, is brought up to date. NULL texts stay NULL.
    """
    text = let(personal_data(docs["text"]), lambda spans: masked(docs["text"], spans))
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
