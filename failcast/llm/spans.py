"""Pattern matches with their positions, as column expressions.

A span is a struct: ``start``, ``rank`` (the kind's place in the list of kinds),
``end``, ``kind``, ``value``, ``before`` and ``after`` (some of the text around
it). Positions count code points from 0, ends are exclusive. Arrays of spans
sort by start, then kind.

The patterns run on Java's engine. Repetitions are possessive where giving back
characters can't help, and matches begin at the start of a run of their characters
(or where the last match ended), so long texts take linear time and little stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
_BLOCK = 512
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string,after:string>>"


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def run_of(characters: str) -> str:
    """Pattern for the start of a run of such characters, or the place where the last match ended."""
    return rf"(?:\G|(?<![{characters}]))"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap.

    ``value`` is the given group of the match. The text between the matches
    gives their positions. Positions are added up in blocks, so that a text
    with very many matches doesn't copy one growing array for each of them.
    """
    regex = F.lit(pattern)

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(CONTEXT)).alias("before"), F.left(part["next"], F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def positions(parts: Column) -> Column:
        def block(state: Column, i: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            done = F.aggregate(F.slice(parts, i * _BLOCK + 1, _BLOCK), begin, place)
            return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["blocks"], F.array(d["spans"])).alias("blocks")))

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int"))
        return F.aggregate(blocks, empty, block, lambda s: F.flatten(s["blocks"]))

    def with_gaps(found: Column) -> Column:
        values = found if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))

        def parts(gaps: Column) -> Column:
            return F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value"), F.slice(gaps, 2, F.size(found)).alias("next"))

        return let(F.slice(let(F.split(text, regex, -1), parts), 1, F.size(found)), positions)

    return let(F.regexp_extract_all(text, regex, F.lit(0)), lambda m: F.when(F.size(m) > 0, with_gaps(m)).otherwise(F.array().cast(SPANS)))


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.concat(state["text"], gap, F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], new).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, cut, rest)).otherwise(text)
