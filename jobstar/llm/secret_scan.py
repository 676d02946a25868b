"""Secret scans: patterns of credentials, and random-looking strings by sliding-window entropy.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Besides, long runs of key characters are candidates. Paths
and assignments join keys to words, so words, identifiers and what a pattern
finds are cut out of a run first. A window slides over each part that is left,
and its Shannon entropy follows from the counts of the character that enters and
the one that leaves. Where it reaches what random characters of the part's
class would show, a span is added, unless the span itself holds a placeholder.

Everything is an expression on one row: no shuffle, no Python in tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Pattern, group that must be long enough, and its least length, by kind in the order of reports.
PATTERNS = {"assign": (ASSIGN, 2, 6), "access": (ACCESS, 0, 20), "hex": (HEX, 0, 24)}

WINDOW = 20
PIECE = 1000  # characters scanned at once
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
CAMEL = r"[A-Z]?[a-z]+(?:[A-Z][a-z]+)*+"
# Words of up to 19 letters between other characters; longer ones are judged by their entropy.
WORD = rf"(?<![A-Za-z0-9])(?=[A-Za-z]{{4,19}}(?![A-Za-z0-9]))(?:{CAMEL}|[A-Z]+)(?![A-Za-z0-9])[/_=-]*+"
UUID = r"(?<![A-Za-z0-9])(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![A-Za-z0-9])"
CUT = rf"{UUID}|{ACCESS}|{HEX}|{WORD}|=(?=[^=])"
# Either something to cut out, or a part up to the next cut as group 1.
PART = rf"{CUT}|((?:(?!{CUT})[A-Za-z0-9+/_=-])++)"
# Character classes with the entropy, in bits, that 20 random characters of the class rarely fall short of.
# Letters of one case, or in the form of joined words, must show more than words do.
CLASSES = {rf"^(?:[a-z+/_=-]+|[A-Z+/_=-]+|{CAMEL})$": 4.05, r"^[0-9a-fA-F]+$": 2.9, r"^[0-9a-z_-]+$": 3.5, r"^[0-9A-Z_-]+$": 3.5, r"": 3.7}
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|0123456789|abcdefghij"

SPAN = "array<struct<start:int,place:int,kind:string,end:int,value:string>>"


def spans(text: Column, pattern: str, group: int, least: int, kind: str, place: int) -> Column:
    """Leftmost non-overlapping matches with their code-point positions; those with a shorter ``group`` are dropped.

    The pieces between the matches give the positions. Texts without a match
    are not taken apart.
    """
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(pieces.alias("piece"), found.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["piece"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    listed = F.aggregate(parts, start, step, lambda s: s["out"])
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(SPAN))


def _share(n: Column) -> Column:
    """What the n-th copy of a character in a window adds to the sum of count x log2(count)."""
    total = [0.0, 0.0, *(i * math.log2(i) for i in range(2, WINDOW + 1))]
    return F.get(F.array(*[F.lit(b - a) for a, b in zip([0.0, *total], total)]), n)


def random_part(value: Column) -> Column:
    """First and last window (by its end, from 1) of a string whose entropy reaches its class's bound; 0, 0 if none.

    Finding a character takes time in proportion to its place, so a long string
    is scanned in pieces, which overlap by all but one character of a window.
    """
    bound = F.coalesce(*[F.when(value.rlike(c), F.lit(b)) for c, b in CLASSES.items()])
    starts = F.sequence(F.lit(0), F.greatest(F.length(value) - WINDOW, F.lit(0)), F.lit(PIECE - WINDOW + 1))
    # Held in a struct, a piece and its bound are worked out once and not again for every window.
    pieces = F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(value, at + 1, F.lit(PIECE)).alias("piece"), bound.alias("bound")))
    hits = F.transform(pieces, lambda x: F.struct(x["at"].alias("at"), random_windows(x["piece"], x["bound"]).alias("r")))
    none = F.struct(F.lit(0).alias("first"), F.lit(0).alias("last"))

    def join(state: Column, x: Column) -> Column:
        first, last = (F.when(x["r"]["last"] > 0, x["at"] + x["r"][which]).otherwise(0) for which in ("first", "last"))
        return F.struct(F.when(state["first"] == 0, first).otherwise(state["first"]).alias("first"), F.greatest(state["last"], last).alias("last"))

    return F.aggregate(hits, none, join)


def random_windows(value: Column, bound: Column) -> Column:
    """``first`` and ``last`` window of one piece whose entropy reaches ``bound``; 0, 0 if none."""

    def copies(of: Column, first: Column, length: Column) -> Column:
        """How often a character occurs in a part of the string."""
        part = F.substring(value, first, length)
        return length - F.length(F.replace(part, of, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        full = i > WINDOW
        leaving, entering = F.substring(value, i - WINDOW, F.lit(1)), F.substring(value, i, F.lit(1))
        less = F.when(full, _share(copies(leaving, i - WINDOW, F.lit(WINDOW)))).otherwise(0.0)
        inner = F.least(i - 1, F.lit(WINDOW - 1))
        total = state["sum"] - less + _share(copies(entering, i - inner, inner) + 1)
        hit = (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= bound)
        return F.struct(
            total.alias("sum"),
            F.when(hit & (state["first"] == 0), i).otherwise(state["first"]).alias("first"),
            F.when(hit, i).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step)


def entropy_spans(text: Column, base: Column) -> Column:
    """Spans of kind ``entropy`` that do not overlap those of ``base``."""
    place = len(PATTERNS)

    def moved(s: Column, value: Column, first: Column, end: Column) -> Column:
        return F.struct(
            (s["start"] + first).alias("start"), F.lit(place).alias("place"), F.lit("entropy").alias("kind"), (s["start"] + end).alias("end"), value.alias("value")
        )

    runs = spans(text, CANDIDATE, 0, WINDOW, "entropy", place)
    parts = F.flatten(
        F.transform(runs, lambda r: F.transform(spans(r["value"], PART, 1, WINDOW, "entropy", place), lambda p: moved(r, p["value"], p["start"], p["end"])))
    )
    scored = F.transform(F.filter(parts, lambda s: s["value"].rlike("[A-Za-z]")), lambda s: F.struct(s.alias("s"), random_part(s["value"]).alias("r")))

    def span(x: Column) -> Column:
        first, last = x["r"]["first"] - WINDOW, x["r"]["last"]
        return moved(x["s"], F.substring(x["s"]["value"], first + 1, last - first), first, last)

    found = F.transform(F.filter(scored, lambda x: x["r"]["last"] > 0), span)
    return F.filter(found, lambda s: ~s["value"].rlike(PLACEHOLDER) & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns, with ``base`` (spans of the patterns) and ``found`` (those and the entropy spans), by start.

    A span has ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``value``. A NULL or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [spans(whole, *pattern, kind, i) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    based = docs.withColumn("base", F.array_sort(F.concat(*kinds)))
    return based.withColumn("found", F.array_sort(F.concat("base", entropy_spans(whole, F.col("base")))))


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the number of spans per pattern, and the spans as text.

    ``spans`` joins ``kind:start:end`` by commas; ``base_sha256`` is the digest
    of the same for the patterns' spans alone.
    """
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_secrets(docs.select(*keep, "text"))
    return found.select(*keep, *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
