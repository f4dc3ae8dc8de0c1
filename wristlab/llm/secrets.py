"""Secrets in texts: credential patterns, and stretches of high entropy in long unbroken strings."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = rf"""(?i:({"|".join(NAMES)}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"  # 20 characters or more
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

STRING = "[A-Za-z0-9+/_=-]"
CANDIDATE = f"(?<!{STRING}){STRING}{{20,}}+"
#: Character classes in order of trial: their characters and the bits a character from which a window of them is a secret.
#: Letters alone need more than mixed characters, as long names in programs come close to random ones.
CLASSES = (("[0-9]", 2.8), ("[0-9A-Fa-f]", 3.0), ("[A-Za-z/_=-]", 3.8), (".", 3.7))
#: Whole strings known to be harmless: placeholders made of nothing but such words, alphabets, and published checksums.
ALLOWED = (
    r"(?i)^(?:(?:access|api|auth|client|here|id|insert|key|my|password|private|public|replace|secret|string|test|the|this|token|"
    r"user|value|with|your|example|sample|placeholder|dummy|changeme)[/_=-]*+){1,40}[0-9]{0,4}$",
    r"^(?:abcdefghijklmnopqrstuvwxyz|ABCDEFGHIJKLMNOPQRSTUVWXYZ|0123456789|1234567890|[+/_=-]){1,40}$",
    r"^(?:sha256-[A-Za-z0-9+/]{43}=|sha384-[A-Za-z0-9+/]{64}|sha512-[A-Za-z0-9+/]{86}==)$")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _found(text: Column, pattern: str, matches: str) -> Column:
    """All leftmost matches as (start, end, match), in code points with the end exclusive; null if there are none.

    `matches` names the column that holds them: steps below use it many times, and would each search the text again.
    """
    matches, gaps = F.col(matches), F.split(text, pattern, -1)
    lengths = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.char_length(m) + F.char_length(g))
    # Running sums by doubling: after the step of 2^k, every place holds the sum of the last 2^(k+1) lengths.
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(matches))
    ends = F.aggregate(steps, lengths, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))
    return F.when(F.size(matches) > 0, F.zip_with(ends, matches, lambda end, m: F.struct(
        (end - F.char_length(m)).alias("start"), end.alias("end"), m.alias("match"))))


def _weight(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def _dense_stretch(string: Column, window: int) -> Column:
    """(first, last) positions of the windows as dense as their character class asks, nulls if there are none.

    The window moves one character at a time.  Its character counts and the
    sum of count * log2(count) change only for the character that leaves and
    the one that enters.  A window is of the first class that had no other
    character since the window's begin.
    """
    none = F.lit(None).cast("int")
    start = F.struct(F.transform(F.sequence(F.lit(0), F.lit(127)), lambda _: F.lit(0)).alias("counts"),
                     F.lit(0.0).alias("sum"), F.array(*[F.lit(-1) for _ in CLASSES]).alias("others"),
                     none.alias("first"), none.alias("last"))

    def step(state: Column, x: Column) -> Column:
        counts, gone, come, char = state["counts"], x["gone"], x["come"], F.char(x["come"])
        held = F.coalesce(F.get(counts, gone), F.lit(0))
        after = F.get(counts, come) - (gone == come).cast("int")
        total = state["sum"] - _weight(held) + _weight(F.greatest(held - 1, F.lit(0))) - _weight(after) + _weight(after + 1)
        begin = x["at"] - (window - 1)
        others = [F.when(char.rlike(c), state["others"][i]).otherwise(x["at"]) for i, (c, _) in enumerate(CLASSES)]
        least = F.coalesce(*[F.when(o < begin, F.lit(bits)) for o, (_, bits) in zip(others, CLASSES)])
        dense = (begin >= 0) & (F.lit(math.log2(window)) - total / window >= least)
        return F.struct(
            F.transform(counts, lambda c, i: c + (i == come).cast("int") - (i == gone).cast("int")).alias("counts"),
            total.alias("sum"), F.array(*others).alias("others"),
            F.when(dense, F.coalesce(state["first"], begin)).otherwise(state["first"]).alias("first"),
            F.when(dense, begin).otherwise(state["last"]).alias("last"))

    codes = F.transform(F.split(string, ""), F.ascii)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), 1, F.char_length(string))
    moves = F.transform(F.arrays_zip(codes.alias("come"), leaving.alias("gone")), lambda m, i: F.struct(
        m["come"].alias("come"), m["gone"].alias("gone"), i.alias("at")))
    return F.aggregate(moves, start, step, lambda s: F.struct(
        s["first"].alias("first"), s["last"].alias("last")))


def _entropy_spans(found: Column, window: int) -> Column:
    allowed = lambda s: F.lit(False) if not ALLOWED else F.greatest(*[s.rlike(a) for a in ALLOWED], F.lit(False))

    def span(x: Column) -> Column:
        def whole(d: Column) -> Column:
            """The dense stretch with the rest of its key: back to the last equals sign, on to the next or over those at the end."""
            before = F.substring_index(F.substring(x["match"], F.lit(1), d["first"]), "=", -1)
            after = F.substring(x["match"], d["last"] + window + 1, F.char_length(x["match"]))
            rest = F.regexp_extract(after, "^[^=]*+(?:=++$)?", 0)
            return F.struct((x["start"] + d["first"] - F.char_length(before)).alias("start"),
                            (x["start"] + d["last"] + window + F.char_length(rest)).alias("end"))

        return F.transform(F.array(_dense_stretch(x["match"], window)), whole)[0]

    return F.filter(F.transform(F.filter(found, lambda x: ~allowed(x["match"])), span), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, text_column: str = "text", window: int = 20) -> DataFrame:
    """Add column secret_spans: an array of (start, kind, end) in code points, the end exclusive.

    Kinds are numbered as in KINDS.  The first three are matches of fixed
    patterns.  The fourth covers the keys that hold a window of `window`
    characters whose Shannon entropy reaches the bound of its character class,
    unless the string is on the allow-list or a pattern has found the key
    already.  Spans are ordered by start, then kind.  Null and empty texts
    have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Most texts hold neither a name nor a long string, and without a long string there is no access key or hex key.
    lower = F.lower(text)
    named = reduce(or_, [lower.contains(name) for name in NAMES])
    rows = docs.withColumns({"__assign": F.when(named, _matches(text, ASSIGN)), "__entropy": _matches(text, CANDIDATE)})
    long = F.size("__entropy") > 0
    rows = rows.withColumns({"__access": F.when(long, _matches(text, ACCESS)), "__hex": F.when(long, _matches(text, HEX))})
    rows = rows.withColumns({f"__{kind}": _found(text, pattern, f"__{kind}") for kind, pattern in
                             zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE))})
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    kept = {"assign": F.filter("__assign", lambda x: F.char_length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 6),
            "access": F.col("__access"), "hex": F.col("__hex")}

    def numbered(spans: Column, kind: str) -> Column:
        return F.coalesce(F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"))), none)

    rows = rows.withColumn("__base", F.concat(*[numbered(spans, kind) for kind, spans in kept.items()]))
    new = F.filter(numbered(_entropy_spans(F.col("__entropy"), window), "entropy"), lambda e: ~F.exists(
        "__base", lambda b: (b["start"] <= e["start"]) & (e["end"] <= b["end"])))
    return rows.select(*docs.columns, F.array_sort(F.concat("__base", new)).alias("secret_spans"))


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact_secrets(docs: DataFrame, text_column: str = "text", marker: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by `marker`; overlapping spans give one marker.  Columns stay as they are."""
    text, spans = F.col(text_column), F.col("secret_spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["out"], gap, F.lit(marker)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

    clean = F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    found = find_secrets(docs, text_column)
    return found.withColumn(text_column, F.when(F.size(spans) > 0, clean).otherwise(text)).select(docs.columns)
