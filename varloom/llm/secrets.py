"""Secret scanning with built-in expressions only: key patterns plus sliding-window entropy, and redaction.

Three patterns find assignments, access keys and hexadecimal keys. Any other
long run of key characters is a candidate whose entropy decides: a window moves
over it one character at a time, and the sum behind the entropy changes only by
the counts of the character that enters and the one that leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, least length of that group. Order of kinds at the same start.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
#: Runs of key characters that hold a digit; plain words never get this far.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
#: Character class of a whole candidate and the bits that its best window needs; None: never a secret.
ENTROPY_BITS = ((r"^[0-9_=+/-]+$", None), (r"^([0-9a-f]+|[0-9A-F]+)$", 3.0), (r"", 3.7))
#: Strings of these forms are ordinary text: dates, numbered names, repeated fillers, placeholders.
#: Repeated groups are possessive here and below: Java matches others by recursion, which long strings exhaust.
ALLOWED = r"(?i)example|placeholder|changeme|xxxx|0123456789|abcdefgh|(.)\1{5}|^[a-z]+(?:[_-](?:[a-z]+|[0-9]+))++$"
#: Candidates of this form may be paths or the ends of URLs; their long segments are judged one by one.
PATH = r"^[A-Za-z0-9_-]*(?:/[A-Za-z0-9_-]*+){3,}+$"
#: Changes between small letters, capitals and digits that names seldom have; random keys have them at two of five characters.
CHANGE = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"
CHANGE_SHARE = 0.2

_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once; inside a lambda it would be computed at every step."""
    return F.get(F.transform(F.array(value), body), 0)


def _located(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column], group: int = 0) -> Column:
    """Matches of ``pattern`` with their places, where ``keep`` holds for the match's ``group``.

    The text between matches and the matches themselves add up to the places.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(keep(match["part"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def places(matches: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        rows = F.arrays_zip(gaps.alias("gap"), matches.alias("whole"), parts.alias("part"))
        rows = rows.cast("array<struct<gap:string,whole:string,part:string>>")
        zero = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
        return F.when(F.size(matches) > 0, F.aggregate(rows, zero, step, lambda s: s["found"])).otherwise(none)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` consecutive characters of an ASCII string."""

    def gain(count: Column) -> Column:
        """By how much one more of a character raises the sum of count * log2(count)."""
        return (count + 1) * F.log2(count + 1) - F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def best(chars: Column) -> Column:
        def change(start: Column, length: Column, char: Column) -> Column:
            others = F.slice(chars, start, length)
            return _let(char, lambda c: _let(F.size(others) - F.size(F.array_remove(others, c)), gain))

        def step(state: Column, i: Column) -> Column:
            enters = change(F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)), F.get(chars, i - 1))
            leaves = F.when(i > window, change(i - window + 1, F.lit(window - 1), F.get(chars, i - window - 1))).otherwise(0.0)
            total = state["total"] + enters - leaves
            return F.struct(total.alias("total"), F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        zero = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), zero, step, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return _let(F.split(value, ""), best)


def _random(value: Column) -> Column:
    needed = F.lit(None).cast("double")
    for shape, bits in reversed(ENTROPY_BITS):
        needed = F.when(value.rlike(shape), F.lit(bits).cast("double")).otherwise(needed)
    return F.when(needed.isNull() | value.rlike(ALLOWED), False).otherwise(window_entropy(value) >= needed)


def _suspicious(value: Column) -> Column:
    """Whether a candidate is random, or, for a path, one of its long segments is.

    A key in base 64 can have the form of a path, with short segments only. It
    is judged whole, as its letters and digits are mixed more than those of names.
    """

    def mixed(part: Column) -> Column:
        return F.regexp_count(part, F.lit(CHANGE)) >= F.length(part) * CHANGE_SHARE

    none, path = F.array().cast("array<string>"), value.rlike(PATH)
    segments = F.filter(F.split(value, "/"), lambda s: (F.length(s) >= WINDOW) & (s.rlike("[0-9]") | mixed(s)))
    whole = ~path | (value.rlike("[a-z]") & value.rlike("[A-Z]") & mixed(value))
    return F.exists(F.concat(F.when(path, segments).otherwise(none), F.when(whole, F.array(value)).otherwise(none)), _random)


def _long_enough(least: int, part: Column) -> Column:
    return F.length(part) >= least


def _without_overlaps(spans: Column, start: Callable[[Column], Column], end: Callable[[Column], Column]) -> Column:
    """Drop high-entropy spans that start before an earlier match of a pattern ends, in one pass over sorted spans."""

    def step(state: Column, span: Column) -> Column:
        pattern = span["rank"] < len(PATTERNS)
        kept = F.when(pattern | (start(span) >= state["reach"]), F.concat(state["kept"], F.array(span))).otherwise(state["kept"])
        return F.struct(F.when(pattern, F.greatest(state["reach"], end(span))).otherwise(state["reach"]).alias("reach"), kept.alias("kept"))

    zero = F.struct(F.lit(-(2**62)).alias("reach"), F.array().cast(f"array<{_SPAN}>").alias("kept"))
    return F.aggregate(spans, zero, step, lambda s: s["kept"])


def find_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``base_secrets`` and ``secrets``: arrays of (start, rank, end, kind), by start and then kind.

    Places count code points from 0, end exclusive. ``base_secrets`` holds the
    matches of :data:`PATTERNS`; ``secrets`` also holds high-entropy runs that
    touch none of them. Null and empty texts have none. Whole texts are read,
    row by row without a shuffle. Columns of the two names are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found.append(_located(text, pattern, kind, rank, partial(_long_enough, least), group))
    base = documents.withColumn("base_secrets", F.array_sort(F.concat(*found)))
    others = _located(text, CANDIDATE, "entropy", len(PATTERNS), _suspicious)
    # Read forwards, a span is dropped that starts before an earlier match ends; read backwards, one that ends after a later match starts.
    forwards = _without_overlaps(F.array_sort(F.concat("base_secrets", others)), lambda span: span["start"], lambda span: span["end"])
    backwards = _without_overlaps(F.reverse(forwards), lambda span: -span["end"], lambda span: -span["start"])
    return base.withColumn("secrets", F.reverse(backwards))


def redact(documents: DataFrame, text_column: str = "text", marker: str = "[SECRET]") -> DataFrame:
    """Replace every secret of the texts by ``marker``; texts without one, null texts included, stay as they are.

    All other columns are returned unchanged, whatever their names.
    """
    names = documents.columns
    found = find_secrets(documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"), F.col(text_column).alias("text")))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        inside = span["start"] < state["at"]
        out = F.when(inside, state["out"]).otherwise(F.concat(state["out"], gap, F.lit(marker)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", zero, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    redacted = F.when(F.size("secrets") > 0, clean).otherwise(text)
    return found.select(*[(redacted if c == text_column else F.col(f"document.`{c}`")).alias(c) for c in names])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base_secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_secrets"), 256).alias("base_sha256"), _listed("secrets").alias("spans"))
