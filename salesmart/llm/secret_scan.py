r"""Secrets in texts: known patterns, and strings that pass for random keys.

Everything is written in DataFrame functions.  Three patterns give the base
spans.  Beyond them, long runs of letters and digits are tested for randomness
in the alphabet of their inferred encoding: a chi-squared test of uniform
characters, a runs test over the two halves of the alphabet, and a test of
serial correlation.  Together they give the probability that a random key looks
as uneven as the string does.

Strings are then discarded as ordinary at a controlled false-discovery rate
(Benjamini-Hochberg), separately for each range of lengths, because short
strings give the tests less to work on.  What remains is reported as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize
from salesmart.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Order of the kinds where spans start together.
KINDS = ["assign", "access", "hex", "random"]
_KEY = r"[A-Za-z0-9+/_-]{20,}"
_ALPHABETS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Share of true keys among the strings that are discarded as ordinary, at most.
FALSE_DISCOVERY = 0.05
_SPAN = "struct<start: int, kind: int, end: int, found: string>"
_STEPS = 4  # probabilities are compared in steps of a quarter of a natural logarithm


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches, in characters: what lies between them gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    number = F.lit(KINDS.index(kind))

    def add(done: Column, at: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(F.get(gaps, at))
        match = F.get(found, at)
        return F.concat(done, F.array(F.struct(
            start.alias("start"), number.alias("kind"), (start + F.length(match)).alias("end"), match.alias("found")
        ).cast(_SPAN)))

    none = F.array().cast(f"array<{_SPAN}>")
    places = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1))
    return F.when(text.rlike(pattern), F.aggregate(places, none, add)).otherwise(none)


def _tail(deviation: Column) -> Column:
    """Minus the logarithm of the chance that a normal value deviates so far (a close approximation)."""
    away = F.abs(deviation)
    return 0.717 * away + 0.416 * away * away


def unevenness(key: Column) -> Column:
    """Minus the logarithm of the chance that a random string of this encoding looks so uneven."""
    alphabet = F.coalesce(*(F.when(key.rlike(p), F.lit(a)) for p, a in _ALPHABETS))
    size, plain = F.length(alphabet).cast("double"), F.translate(key, "-_", "+/")
    letters, count = F.split(plain, ""), F.length(key).cast("double")

    def battery(place: Column) -> Column:
        """``place``: each character's position in the alphabet, from 0 to 1."""
        after = F.slice(place, F.lit(2), F.size(place))
        squares = F.aggregate(
            F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(F.length(plain) - F.length(F.replace(plain, c, F.lit(""))), F.lit(2))
        )
        mean, spread = count + count * (count - 1) / size, F.sqrt(2 * count * (count - 1) / size * (1 - 1 / size))
        pairs = F.arrays_zip(place.alias("a"), after.alias("b"))
        total = lambda value: F.aggregate(F.slice(pairs, F.lit(1), F.size(after)), F.lit(0.0), lambda s, p: s + value(p["a"], p["b"]))
        changes = total(lambda a, b: ((a >= 0.5) != (b >= 0.5)).cast("double"))
        correlation = total(lambda a, b: 12 * (a - 0.5) * (b - 0.5))
        steps = count - 1
        return (
            _tail(F.greatest((squares - mean) / spread, F.lit(0.0)))
            + _tail((changes - steps / 2) / F.sqrt(steps / 4))
            + _tail(correlation / F.sqrt(steps))
        )

    places = F.transform(letters, lambda c: (F.instr(alphabet, c) - 0.5) / size)
    total = F.element_at(F.transform(F.array(places), battery), 1)
    # Fisher's combination of three tests: chi-squared with six degrees of freedom
    return total - F.log(1 + total + total * total / 2)


def _ordinary_above(keys: DataFrame, rate: float) -> dict[int, int]:
    """Per range of lengths, the step of unevenness from which strings are discarded as ordinary."""
    counted = keys.groupBy("range", F.least(F.floor(F.col("uneven") * _STEPS), F.lit(4000)).alias("step")).agg(F.count("*").alias("n"))
    # one row per range and step from here on, whatever the number of strings
    ranked = counted.selectExpr(
        "range", "step",
        "sum(n) OVER (PARTITION BY range ORDER BY step DESC) AS rank",
        "sum(n) OVER (PARTITION BY range) AS all_keys",
    )
    passed = ranked.where(F.exp(-F.col("step") / _STEPS) <= rate * F.col("rank") / F.col("all_keys"))
    return {r["range"]: r["step"] for r in passed.groupBy("range").agg(F.min("step").alias("step")).collect()}


def _written(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame, rate: float = FALSE_DISCOVERY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The spans of secrets in every text.

    Returns the id, ``base`` (the patterns' spans) and ``spans`` (these and the
    random strings outside them), both ordered arrays of (start, kind, end,
    found), in characters with the end exclusive; ``kind`` counts through
    ``KINDS``.  A null text counts as empty.  Repeated rows each get a row;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    long_enough = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6
    read = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id",
        F.array_sort(F.concat(
            F.filter(spans(F.col("text"), ASSIGN, "assign"), long_enough),
            spans(F.col("text"), ACCESS, "access"),
            spans(F.col("text"), HEX, "hex"),
        )).alias("base"),
        F.filter(
            spans(F.col("text"), _KEY, "random"), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
        ).alias("keys"),
    )
    outside = F.filter("keys", lambda k: ~F.exists("base", lambda b: (b["start"] < k["end"]) & (k["start"] < b["end"])))
    scored = F.transform(outside, lambda k: F.struct(
        k.alias("span"), unevenness(k["found"]).alias("uneven"), F.floor(F.log2(F.length(k["found"]))).cast("int").alias("range")
    ))
    found = materialize(read.select("id", "base", scored.alias("keys")))
    limits = _ordinary_above(found.select(F.explode("keys").alias("key")).select("key.*"), rate)
    cut = lambda k: F.coalesce(*(F.when(k["range"] == r, F.lit(s)) for r, s in limits.items()), F.lit(1 << 40))
    random = F.filter("keys", lambda k: F.floor(k["uneven"] * _STEPS) < cut(k))
    return found.select(
        F.col("id").alias(id_column), "base",
        F.array_sort(F.concat("base", F.transform(random, lambda k: k["span"]))).alias("spans"),
    )


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
    )
