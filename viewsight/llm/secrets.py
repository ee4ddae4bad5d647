"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are found by patterns. Beside them, every long string that mixes letters and
digits is a candidate. A window slides along it, and the Shannon entropy of its characters
follows from running counts, with a threshold for each character class. Hex digits may have
either case. Paths and names made of words can be as rich in characters, but change seldom between
letters, digits and cases, so a window also needs a number of such changes. Strings of an
allow-list and those that overlap a known shape are passed over.

Spans count code points, ends exclusive. All steps are built-in functions on one row each.

Defined results: NULL and empty texts have no spans; repeated rows are each scanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Shape:
    """A kind of secret: ``size`` is the least length of the pattern's group ``group``."""

    kind: str
    pattern: str
    group: int
    size: int


SHAPES = (
    Shape("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", r"[0-9a-f]{24,}", 0, 24),
)


@dataclass(frozen=True)
class RandomClass:
    """Windows of ``window`` characters of an alphabet, random from ``bits`` bits a character.

    Runs of digits, of capitals and of small letters with their capital are pieces; at least
    ``pieces`` of them begin in a random window.
    """

    alphabet: str
    window: int
    bits: float
    pieces: int = 0


HEX = RandomClass("0123456789abcdef", 20, 2.9)
BASE64 = RandomClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 20, 3.7, 6)
#: Capitals and digits without separators are hardly ever words.
BASE32 = RandomClass("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20, 3.7)
PIECE_START = r"(?<![A-Za-z])[a-z]|(?<![A-Z])[A-Z]|[A-Z](?=[a-z])|(?<![0-9])[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Random-looking strings that are no secrets: content hashes in links, UUIDs, sequences, samples.
ALLOWED = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|xxxx|0123456789|abcdefgh",
    r"^[A-Za-z]+([-_/][A-Za-z]+)*[-_/]?[0-9]{1,4}$",
)


#: Matches that are placed together; longer lists are copied too often.
PLACED = 256


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str) -> Column:
    """Every match of a pattern, left to right: (start, match)."""
    none = F.array().cast("array<struct<start:int,match:string>>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    # What follows the last match is a gap without a match.
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    width = lambda m: m["gap"] + F.coalesce(F.length(m["match"]), F.lit(0))

    def in_parts(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / PLACED).cast("int"))
        return F.transform(numbers, lambda i: F.slice(steps, i * PLACED + 1, F.lit(PLACED)))

    def begins(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda at, m: at + width(m)))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda found, size: F.array_append(found, F.element_at(found, -1) + size))

    def walk(part: Column, begin: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(begin.alias("at"), none.alias("found")),
            lambda s, m: F.struct(
                (s["at"] + width(m)).alias("at"),
                F.when(m["match"].isNull(), s["found"]).otherwise(F.array_append(s["found"], F.struct((s["at"] + m["gap"]).alias("start"), m["match"].alias("match")))).alias("found"),
            ),
            lambda s: s["found"],
        )

    placed = named(named(steps, in_parts), lambda parts: F.flatten(F.zip_with(parts, F.slice(begins(parts), F.lit(1), F.size(parts)), walk)))
    return F.when(F.size(matches) > 0, placed).otherwise(none)


def shape_spans(text: Column, shape: Shape, rank: int) -> Column:
    found = F.filter(located(text, shape.pattern), lambda m: F.length(F.regexp_extract(m["match"], shape.pattern, shape.group)) >= shape.size)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(shape.kind).alias("kind"), (m["start"] + F.length(m["match"])).alias("end")))


def highest_entropy(string: Column, kind: RandomClass) -> Column:
    """Bits a character of the most random window that holds only the alphabet and enough
    pieces; 0 if none.

    The entropy of a window is log2(w) - sum(c * log2(c)) / w over the counts c. A step
    changes two counts, so the sum changes by two terms.
    """
    size = len(kind.alphabet)
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)

    def of_marked(marked: Column) -> Column:
        """``marked`` is the string with "!" where pieces begin."""
        code = lambda at: F.instr(F.lit(kind.alphabet), F.substring(string, at, F.lit(1)))
        begins = lambda at: (F.substring(marked, at, F.lit(1)) == "!").cast("int")

        def changed(state: Column, at: Column, by: int) -> Column:
            """Counts and sum after a character joins or leaves; others are counted apart."""
            c = code(at)
            old = F.coalesce(F.get(state["counts"], c - 1), F.lit(0))
            counts = F.transform(state["counts"], lambda n, i: F.when(i == c - 1, n + by).otherwise(n))
            return F.struct(
                F.when(c > 0, counts).otherwise(state["counts"]).alias("counts"),
                F.when(c > 0, state["sum"] + term(old + by) - term(old)).otherwise(state["sum"]).alias("sum"),
                F.when(c > 0, state["others"]).otherwise(state["others"] + by).alias("others"),
                (state["pieces"] + by * begins(at)).alias("pieces"),
                state["best"].alias("best"),
            )

        def judged(s: Column, at: Column) -> Column:
            counts = (at >= kind.window) & (s["others"] == 0) & (s["pieces"] >= kind.pieces)
            bits = F.lit(math.log2(kind.window)) - s["sum"] / kind.window
            return F.struct(*[s[c].alias(c) for c in ("counts", "sum", "others", "pieces")], F.when(counts, F.greatest(s["best"], bits)).otherwise(s["best"]).alias("best"))

        def step(state: Column, at: Column) -> Column:
            moved = named(changed(state, at, 1), lambda s: F.when(at > kind.window, changed(s, at - kind.window, -1)).otherwise(s))
            return named(moved, lambda s: judged(s, at))

        zero = F.lit(0)
        start = F.struct(F.array_repeat(zero, size).alias("counts"), F.lit(0.0).alias("sum"), zero.alias("others"), zero.alias("pieces"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda s: s["best"])

    return named(F.regexp_replace(string, PIECE_START, "!"), of_marked)


def random_spans(text: Column, known: Column, allowed: Sequence[str], rank: int) -> Column:
    def suspicious(m: Column) -> Column:
        end = m["start"] + F.length(m["match"])
        fine = F.exists(known, lambda k: (k["start"] < end) & (k["end"] > m["start"]))
        for pattern in allowed:
            fine |= m["match"].rlike(pattern)
        random = highest_entropy(F.lower(m["match"]), HEX) >= HEX.bits
        for kind in (BASE32, BASE64):
            random |= highest_entropy(m["match"], kind) >= kind.bits
        return ~fine & random

    found = F.filter(located(text, CANDIDATE), suspicious)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit("random").alias("kind"), (m["start"] + F.length(m["match"])).alias("end")))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """(doc_id, known, random): spans of known shapes and of random strings, by start."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    shapes = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), *[shape_spans(text, s, i).cast(SPAN).alias(f"shape{i}") for i, s in enumerate(SHAPES)])
    known = shapes.select("doc_id", "text", F.array_sort(F.concat(*[f"shape{i}" for i in range(len(SHAPES))])).alias("known"))
    return known.select("doc_id", "known", random_spans(F.col("text"), F.col("known"), allowed, len(SHAPES)).cast(SPAN).alias("random"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(s.kind) for s in SHAPES],
        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
