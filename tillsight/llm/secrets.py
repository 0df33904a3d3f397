"""Finding secrets in text: known shapes, and tokens that look random.

Everything is a DataFrame expression over the text of one row. Positions come from
cutting the text at the matches: the lengths of the pieces and of the matches
between them add up to where each match begins.

Tokens of no known shape go through a battery of randomness tests in the encoding
that their characters suggest: chi-squared for the use of the alphabet, the number
of runs of capitals, small letters, digits and signs, and the correlation of neighbours. Text,
names and paths fail at least one, but some ordinary tokens pass by chance, the more so the
shorter they are. So a first pass over the table sets, for each class of lengths, the level that a
token must exceed to be reported, such that few of those reported are ordinary. How many of them
are is estimated from the p-values: those of random tokens are spread in a known way, and hardly
any ordinary token comes near the top, so what exceeds this spread further down is ordinary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Name, pattern, group whose length counts, and that length; in the order that breaks ties.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Encodings from the narrowest to the widest; a token belongs to the first that has all its characters.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("BASE36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
SHORTEST = 20
TOKEN = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}"
RANDOM = "random"
FALSE_DISCOVERY = 0.05
LENGTH_CLASSES = (SHORTEST, 24, 32, 40, 48, 64, 96, 128)  # least length of each class
TOP = 0.5  # p-values above it are taken for those of random tokens
#: Share of random tokens whose p-value exceeds the one given, as measured; length and encoding hardly matter.
SPREAD = ((0.0, 1.0), (0.01, 0.98), (0.02, 0.97), (0.05, 0.95), (0.1, 0.92), (0.2, 0.865), (0.3, 0.805), (0.4, 0.755), (0.5, 0.71))
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
_CLASSES = "A" * 26 + "a" * 26 + "0" * 10 + "+" * 4
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of the non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.array_append(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    zero = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, zero, step, lambda acc: acc["spans"])).otherwise(none)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def two_sided(z: Column) -> Column:
    """Probability that a standard normal value lies farther from 0 than ``z`` (error below 2e-7)."""
    def tail(x: Column) -> Column:
        series = lambda t: t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return _let(1 / (1 + 0.3275911 * x), series) * F.exp(-x * x)
    return _let(F.abs(z) / 2**0.5, tail)


def randomness(token: Column) -> Column:
    """p-value that ``token`` is random in its encoding: three tests, corrected for their number.

    0 if no encoding has all its characters, or if it lacks digits or letters.
    """
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + of(v))

    def battery(x: Column) -> Column:
        n, size, pairs = x["n"], x["size"], x["pairs"]
        chi = size * total(x["counts"], lambda c: c * c) / n - n
        use = F.greatest((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n), F.lit(0.0))
        runs = F.length(F.regexp_replace(F.translate(token, _CHARACTERS, _CLASSES), r"(.)\1+", "$1"))
        same, thrice = x["same"], x["thrice"]  # chance that two neighbours, and three, are of one class
        spread = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same)
        run = F.least((runs - 1 - (n - 1) * (1 - same)) / F.sqrt(spread), F.lit(0.0))  # many short runs are no sign of words
        middle = (size - 1) / 2
        serial = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.array_min(F.transform(F.array(use, run, serial), two_sided)))

    def measured(x: Column) -> Column:
        n, size = F.length(token), F.length(x["alphabet"])
        pairs = F.arrays_zip(F.slice(x["codes"], F.lit(1), n - 1).alias("a"), F.slice(x["codes"], F.lit(2), n - 1).alias("b"))
        counts = F.transform(F.split(x["alphabet"], ""), lambda c: (n - F.length(F.replace(token, c, F.lit("")))).cast("double"))
        return _let(F.struct(n.cast("double").alias("n"), size.cast("double").alias("size"), x["same"].alias("same"), x["thrice"].alias("thrice"),
                             pairs.alias("pairs"), counts.alias("counts")), battery)

    def coded(e: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.instr(e["alphabet"], c).cast("double") - 1)
        return _let(F.struct(e["alphabet"].alias("alphabet"), codes.alias("codes"), e["same"].alias("same"), e["thrice"].alias("thrice")), measured)

    def described(alphabet: str) -> Column:
        shares = [n / len(alphabet) for n in Counter(_CLASSES[_CHARACTERS.index(c)] for c in alphabet).values()]
        return F.struct(F.lit(alphabet).alias("alphabet"), F.lit(sum(q**2 for q in shares)).alias("same"), F.lit(sum(q**3 for q in shares)).alias("thrice"))

    fits = lambda alphabet: F.length(F.translate(token, alphabet, "")) == 0
    none = F.lit(None).cast("struct<alphabet:string,same:double,thrice:double>")
    alphabet = reduce(lambda rest, e: F.when(fits(e[1]), described(e[1])).otherwise(rest), reversed(ENCODINGS), none)
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return F.coalesce(F.when(mixed, _let(alphabet, lambda a: F.when(a.isNotNull(), coded(a)))), F.lit(0.0))


def _length_class(n: Column) -> Column:
    return reduce(lambda a, b: a + b, (F.when(n >= least, 1).otherwise(0) for least in LENGTH_CLASSES))


def report_levels(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY) -> list[float]:
    """For each class of lengths, the p-value that a token of ``docs`` must exceed, so that at most ``rate`` of those that do are ordinary.

    Counts p-values by hundredths, so what is gathered is one row per hundredth and class at any
    size of the table.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), F.lit(0))).alias("token"))
    bins = tokens.groupBy(_length_class(F.length("token")).alias("length"), F.floor(100 * randomness(F.col("token"))).alias("bin")).agg(F.count("*").alias("n"))
    counts = [[0] * 101 for _ in LENGTH_CLASSES]
    for r in bins.collect():
        counts[r["length"] - 1][r["bin"]] += r["n"]

    def level(n: list[int]) -> float:
        steps = range(1, round(100 * TOP) + 1)
        top, share = sum(n[steps[-1]:]), SPREAD[-1][1]
        random = (top - (top * (1 - share)) ** 0.5) / share  # less its standard error, to stay on the safe side with few tokens
        expected = random * np.interp([i / 100 for i in steps], *zip(*SPREAD))
        return min((i / 100 for i, e in zip(steps, expected) if sum(n[i:]) - e <= rate * sum(n[i:])), default=TOP)
    return [level(n) for n in counts]


def secret_spans(text: Column, levels: list[float]) -> Column:
    """Spans (start, kind, end) of all secrets in ``text``, in code points, by start and then kind.

    ``kind`` counts through ``KINDS``; after them comes a token that looks random and
    overlaps none of the others. Null counts as empty and has none.
    """
    t = F.coalesce(text, F.lit(""))
    known = reduce(F.concat, (_matches(t, pattern, i, group, least) for i, (_, pattern, group, least) in enumerate(KINDS)))

    def random(x: Column) -> Column:
        def looks_random(s: Column) -> Column:
            token = F.substring(t, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
            level = F.element_at(F.array(*map(F.lit, levels)), _length_class(s["end"] - s["start"]))
            apart = ~F.exists(x["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
            return apart & (randomness(token) > level)
        return F.array_sort(F.concat(x["known"], F.filter(x["tokens"], looks_random)))

    both = F.struct(known.alias("known"), _matches(t, TOKEN, len(KINDS), 0, SHORTEST).alias("tokens"))
    return _let(both, random)


def _names(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS), F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = FALSE_DISCOVERY) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``n_random``,
    ``base_sha256`` (hash of the spans of known shapes, as in ``spans``) and ``spans``
    (``kind:start:end``, comma-joined). Texts that are null, empty or clean have counts of
    0 and no spans; repeated rows and null ids are scanned like others.
    """
    levels = report_levels(docs, text_col, rate)
    found = docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col), levels).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long")
    base = _names(F.filter("s", lambda s: s["kind"] < len(KINDS)))
    return found.select("doc_id", *(count(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)),
                        count(len(KINDS)).alias("n_random"), F.sha2(base, 256).alias("base_sha256"), _names(F.col("s")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; other texts and columns stay as they are."""
    t, levels = F.col(text_col), report_levels(docs, text_col, rate)

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(t, (acc["at"] + 1).cast("int"), F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int"))
        new = F.when(s["start"] >= acc["at"], F.array_append(acc["parts"], F.concat(gap, F.lit(mask)))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), new.alias("parts"))

    def close(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(t, (acc["at"] + 1).cast("int"), F.length(t)))

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = lambda spans: F.when(F.size(spans) > 0, F.aggregate(spans, zero, step, close)).otherwise(t)
    return docs.withColumn(text_col, _let(secret_spans(t, levels), masked))
