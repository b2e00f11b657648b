"""Credentials in texts, found with column expressions only.

Assignments to names such as ``password``, access keys and long hexadecimal
strings are found by their form. Other candidates are long strings that mix
letters and digits: the Shannon entropy of a window that slides over the string
tells random keys from names and codes, with a threshold for each character
class. An allow-list suppresses well-known harmless strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.spans import apart_from, find_spans, let, listed, masked, of_kind, run_of

BASE_KINDS = ("assign", "access", "hex")
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
    "random": rf"{run_of('A-Za-z0-9+/_=-')}[A-Za-z0-9+/_=-]{{20,}}+",
}
WINDOW = 20
#: Bits per character that some window must reach, by character class; a window of 20 reaches 4.32 at most.
HEX_BITS, MIXED_BITS = 3.2, 3.8
#: Characters of candidates.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Harmless: placeholders, alphabets and UUIDs.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|your[_-]",
    r"(?i)abcdefgh|01234567",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)
#: Paths and dashed names made of plain words have none of these: a digit in front, or letters and digits side by side.
MIXED = "^[0-9]|[A-Za-z][0-9]|[0-9][A-Za-z]"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The counts n of the window's characters and the sum of n log2 n are kept
    while the window slides: each step changes two counts and adds and
    subtracts their terms only. A shorter value is one window. Characters
    outside :data:`CHARACTERS` count as one.
    """
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    number = lambda c: F.instr(F.lit(CHARACTERS), c)
    none = F.lit([0] * (len(CHARACTERS) + 1))

    def slide(chars: Column) -> Column:
        width = F.least(F.size(chars), F.lit(window))
        fill = lambda counts, c: F.transform(counts, lambda n, at: n + (at == c).cast("int"))
        total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda s, n: s + term(n))

        def step(state: Column, i: Column) -> Column:
            leaves, enters = F.element_at(chars, i), F.element_at(chars, i + window)
            old, new = F.get(state["counts"], leaves), F.get(state["counts"], enters)
            change = term(old - 1) - term(old) + term(new + 1) - term(new)
            counts = F.transform(state["counts"], lambda n, at: n + (at == enters).cast("int") - (at == leaves).cast("int"))
            moved = lambda s: F.struct(s.alias("sum"), F.least(state["low"], s).alias("low"), counts.alias("counts"))
            return F.when(leaves == enters, state).otherwise(let(state["sum"] + change, moved))

        steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(F.array().cast("array<int>"))
        first = F.aggregate(F.slice(chars, 1, window), none, fill)
        start = let(first, lambda counts: F.struct(total(counts).alias("sum"), total(counts).alias("low"), counts.alias("counts")))
        return F.aggregate(steps, start, step, lambda s: F.log2(width.cast("double")) - s["low"] / width)

    return F.when(F.length(value) > 0, let(F.transform(F.split(value, ""), number), slide)).otherwise(0.0)


def _random(value: Column) -> Column:
    """Whether a candidate looks like a random key: both letters and digits, not allowed, high entropy."""
    allowed = ~value.rlike(MIXED)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.when(value.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
    return F.when(~value.rlike("[0-9]") | ~value.rlike("[A-Za-z]") | allowed, False).otherwise(window_entropy(value) >= least)


def secrets(text: Column) -> Column:
    """All credentials in a text, as a sorted array of spans; none in an empty or NULL text."""
    text = F.coalesce(text, F.lit(""))
    spans = lambda kind, group=0: find_spans(text, kind, list(PATTERNS).index(kind), PATTERNS[kind], group)
    base = F.concat(
        F.filter(spans("assign", 1), lambda s: F.length(s["value"]) >= 8),
        F.filter(spans("access"), lambda s: F.length(s["value"]) >= 16),
        spans("hex"),
    )
    return let(base, lambda b: F.array_sort(F.concat(b, F.filter(apart_from(spans("random"), b), lambda s: _random(s["value"])))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of credentials of every row; other columns are ignored."""
    return docs.select("doc_id", secrets(docs["text"]).alias("spans"))


def count_secrets(docs: DataFrame) -> DataFrame:
    """Counts per kind and a digest of the spans of every document.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (SHA-256 of those three kinds' listed spans) and ``spans`` (all spans,
    listed as kind:start:end). Every row gets a row, whatever its text.
    """
    found = find_secrets(docs)
    counts = [F.size(of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.sha2(listed(of_kind(F.col("spans"), *BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by its kind; NULL texts stay NULL."""
    return docs.withColumn("text", let(secrets(docs["text"]), lambda s: masked(docs["text"], s)))
