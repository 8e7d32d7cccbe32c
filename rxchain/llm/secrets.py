"""Secrets in text: three known forms, and strings too random to be words.

Candidate strings are scored by the Shannon entropy of a window that slides over
them. One character enters and one leaves per step, so the sum behind the entropy
changes by those two counts only. Everything is a Spark SQL expression on the
text column; no rows move between tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes of candidates, tried in this order, and the window entropy in bits from which one is reported.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Z0-9]+$", 3.4), (r"^[A-Za-z0-9+/_=-]+$", 3.7))
# Strings that look random or are long, but are no secrets.
ALLOWED = (
    r"^[A-Za-z_/=+-]+$",  # words, paths and rules without a digit
    r"^[0-9_/=+-]+$",  # numbers, dates and phone numbers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|placeholder|changeme|redacted|xxxxxx",
)
_FIRST_CODE, _LAST_CODE = ord("+"), ord("z")


def _spans(text: Column, pattern: str, group: int) -> Column:
    """Every match as (start, end, value), in code points; end is exclusive.

    The pieces between matches and the matches themselves, laid end to end, give
    the positions that regular expression functions do not return.
    """
    span = "array<struct<start:bigint,end:bigint,value:string>>"
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["out"])
                        .otherwise(F.array_append(state["out"], found)).alias("out"))

    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(span).alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(parts, empty, step, lambda s: s["out"])).otherwise(
        F.array().cast(span))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    ``value`` must consist of ASCII characters from + to z. Shorter strings give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST_CODE)
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    steps = F.arrays_zip(codes.alias("into"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("out"))

    def step(state: Column, move: Column) -> Column:
        counts, into, out = state["counts"], move["into"], move["out"]
        has_in, has_out = F.get(counts, into), F.coalesce(F.get(counts, out), F.lit(0))
        change = (F.get(weight, has_in + 1) - F.get(weight, has_in)
                  + F.when(out >= 0, F.get(weight, has_out - 1) - F.get(weight, has_out)).otherwise(0.0))
        total = state["total"] + F.when(into == out, 0.0).otherwise(change)
        moved = F.transform(counts, lambda n, k: n + (k == into).cast("int") - (k == out).cast("int"))
        full = state["seen"] + 1 >= window
        entropy = F.when(full, F.lit(math.log2(window)) - total / F.lit(float(window))).otherwise(0.0)
        return F.struct(moved.alias("counts"), total.alias("total"), (state["seen"] + 1).alias("seen"),
                        F.greatest(state["best"], entropy).alias("best"))

    empty = F.struct(F.array_repeat(F.lit(0), _LAST_CODE - _FIRST_CODE + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"))
    return F.aggregate(F.filter(steps, lambda s: s["into"].isNotNull()), empty, step, lambda s: s["best"])


def _random(value: Column, allowed: tuple[str, ...]) -> Column:
    """True where the string reaches the entropy of its character class and no allow-list pattern fits."""
    bar = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES):
        bar = F.when(value.rlike(pattern), F.lit(least)).otherwise(bar)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    return F.when(harmless, False).otherwise(window_entropy(value) >= bar)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``secrets``: array of (start, order, end, kind), sorted.

    Kinds are ``assign`` (a name such as password or token given a value of 12 or
    more characters), ``access`` (AKIA keys of 18 or more), ``hex`` (16 or more
    lower-case digits) and ``entropy`` (other strings whose sliding-window entropy
    is high, unless they lie inside a span of the first three or match
    ``allowed``). Positions count code points, with an exclusive end; ``order`` is
    the place of the kind in that list. A null or empty text has no secrets. A
    column of the input that is called ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def kind(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                     s["end"].alias("end"), F.lit(KINDS[order]).alias("kind")))

    base = F.concat(kind(F.filter(_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= MIN_ASSIGNED), 0),
                    kind(_spans(text, ACCESS, 0), 1), kind(_spans(text, HEX, 0), 2))
    out = docs.withColumn("secrets", base)
    known = F.col("secrets")
    added = F.filter(_spans(text, CANDIDATE, 0), lambda c: ~F.exists(
        known, lambda k: (k["start"] <= c["start"]) & (k["end"] >= c["end"])) & _random(c["value"], allowed))
    return out.withColumn("secrets", F.array_sort(F.concat(known, kind(added, 3))))
