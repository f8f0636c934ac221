"""Secret scans: credentials in texts, found by pattern and by the entropy of sliding windows.

Everything is DataFrame expressions.  Three patterns give the base findings.  On
top of these, long unbroken strings with digits are candidates: a window slides
over each, its character counts are kept up to date one character at a time, and
the windows whose Shannon entropy reaches the threshold of the string's character
class mark a span, unless an allow-list pattern matches the span or the whole string.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import unused_name

#: Finding kinds with their patterns, in the order in which equal starts are listed, and the least length of a match.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
ASSIGN_LEAST, ACCESS_LEAST, HEX_LEAST = 6, 20, 24

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Cuts texts at matches.  Where a text has it itself, its neighbour stands in, which no pattern matches either.
_MARK, _STAND_IN = "\u0001", "\u0002"
_SPAN = "struct<start:int,kind_no:int,stop:int,kind:string>"


@dataclass(frozen=True)
class EntropyRule:
    """Entropy scan of candidate strings.

    ``classes`` are tried in order: the first whose pattern matches the whole
    candidate gives the least entropy, in bits a character, of a window.
    Spans in which a pattern of ``allow`` is found are no secrets, nor are strings
    that a pattern of ``allow_whole`` matches from end to end.
    """

    window: int = 20
    classes: tuple[tuple[str, float], ...] = (("[0-9+/_=-]+", math.inf), ("[0-9a-fA-F]+", 3.0), ("[0-9a-z_=-]+|[0-9A-Z_=-]+", 3.5), (".*", 3.7))
    allow: tuple[str, ...] = (r"(?i)example|sample|dummy|placeholder|changeme|redacted", r"(.)\1{7}")
    allow_whole: tuple[str, ...] = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z]+([-_/][A-Za-z]+)*[-_/=]?[0-9]{1,4}")


def _running(lengths: Column) -> Column:
    """Sums of all elements before each one, in time that grows in proportion: slices of 256 are summed one by one."""

    def sums(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)), lambda acc: F.slice(acc, 1, F.size(acc) - 1))

    zero = F.lit(0)
    slices = F.transform(F.sequence(zero, F.floor((F.size(lengths) - 1) / 256).cast("int")), lambda k: F.slice(lengths, k * 256 + 1, 256))
    totals = F.transform(slices, lambda part: F.aggregate(part, zero, lambda acc, x: acc + x))
    return F.flatten(F.zip_with(slices, sums(totals, zero), sums))


def _found(pieces: Column, keep) -> Column:
    """Kept matches with their starts, of a text cut at both ends of each match: matches stand at odd places."""
    starts = _running(F.transform(pieces, F.char_length))
    placed = F.zip_with(pieces, starts, lambda piece, start: F.struct(piece.alias("piece"), start.alias("start")))
    return F.filter(placed, lambda x, i: (i % 2 == 1) & keep(x["piece"]))


def _spans(pieces: Column, kind_no: int, kind: str, keep) -> Column:
    return F.transform(
        _found(pieces, keep),
        lambda x: F.struct(x["start"].alias("start"), F.lit(kind_no).alias("kind_no"), (x["start"] + F.char_length(x["piece"])).alias("stop"), F.lit(kind).alias("kind")).cast(_SPAN),
    )


def _window_span(codes: Column, least: Column, window: int) -> Column:
    """First character and end of the windows with at least ``least`` bits a character; null if there are none.

    ``bits`` is the sum of c * log2(c) over the window's character counts c, so the
    entropy is log2(window) - bits / window.  At each step one character enters and
    one leaves, and only their two counts change.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(state: Column, entering: Column, leaving: Column, stop: Column) -> Column:
        more, less = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        change = term(more + 1) - term(more) + F.when(leaving >= 0, term(less - 1) - term(less)).otherwise(0.0)
        bits = state["bits"] + F.when(entering == leaving, 0.0).otherwise(change)
        counts = F.transform(state["counts"], lambda c, k: c + (k == entering).cast("int") - (k == leaving).cast("int"))
        high = (stop >= window) & (math.log2(window) - bits / window >= least)
        first, last = F.when(high, F.coalesce(state["first"], stop - window)).otherwise(state["first"]), F.when(high, stop).otherwise(state["last"])
        return F.struct(counts.alias("counts"), bits.alias("bits"), first.alias("first"), last.alias("last"))

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(_SYMBOLS)).alias("counts"), F.lit(0.0).alias("bits"), nothing.alias("first"), nothing.alias("last"))
    steps = F.transform(codes, lambda code, i: F.struct(code.alias("entering"), F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("leaving"), (i + 1).alias("stop")))
    return F.aggregate(steps, start, lambda state, x: slide(state, x["entering"], x["leaving"], x["stop"]), lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _candidate_spans(pieces: Column, rule: EntropyRule) -> Column:
    def least(candidate: Column) -> Column:
        chosen = F.lit(math.inf)
        for pattern, bits in reversed(rule.classes):
            chosen = F.when(candidate.rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(chosen)
        return chosen

    def suspect(string: Column, allow: Iterable[str]) -> Column:
        return ~reduce(Column.__or__, (string.rlike(pattern) for pattern in allow), F.lit(False))

    coded = F.transform(
        _found(pieces, lambda candidate: suspect(candidate, (f"^(?:{pattern})$" for pattern in rule.allow_whole))),
        lambda x: F.struct(
            x["start"].alias("start"),
            x["piece"].alias("piece"),
            least(x["piece"]).alias("least"),
            F.transform(F.filter(F.split(x["piece"], ""), lambda c: c != ""), lambda c: F.instr(F.lit(_SYMBOLS), c) - 1).alias("codes"),
        ),
    )
    windows = F.transform(coded, lambda x: F.struct(x["start"].alias("start"), x["piece"].alias("piece"), _window_span(x["codes"], x["least"], rule.window).alias("at")))

    def marked(x: Column) -> Column:
        span = F.substring(x["piece"], x["at"]["first"] + 1, x["at"]["last"] - x["at"]["first"])
        return x["at"]["first"].isNotNull() & suspect(span, rule.allow)

    high = F.filter(windows, marked)
    return F.transform(high, lambda x: F.struct((x["start"] + x["at"]["first"]).alias("start"), F.lit(3).alias("kind_no"), (x["start"] + x["at"]["last"]).alias("stop"), F.lit("entropy").alias("kind")).cast(_SPAN))


def _with_spans(docs: DataFrame, text: str, rule: EntropyRule) -> DataFrame:
    """The documents with a column ``_scan``: base and all spans (start, kind_no, stop, kind), in order of start and kind."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), _MARK, _STAND_IN)
    docs = docs.withColumn("_scan", F.struct(plain.alias("text")))

    def cut(pattern: str) -> Column:
        return F.split(F.regexp_replace(F.col("_scan.text"), pattern, f"{_MARK}$0{_MARK}"), _MARK)

    letters = "[A-Za-z0-9+/_=-]"
    candidate = f"(?<!{letters})(?=[A-Za-z+/_=-]*+[0-9]){letters}{{{rule.window},}}"
    docs = docs.withColumn("_scan", F.struct(cut(ASSIGN).alias("assign"), cut(ACCESS).alias("access"), cut(f"(?<![0-9a-f])[0-9a-f]{{{HEX_LEAST},}}").alias("hex"), cut(candidate).alias("long")))
    spans = [
        _spans(F.col("_scan.assign"), 0, "assign", lambda piece: F.char_length(F.regexp_extract(piece, ASSIGN, 2)) >= ASSIGN_LEAST),
        _spans(F.col("_scan.access"), 1, "access", lambda piece: F.char_length(piece) >= ACCESS_LEAST),
        _spans(F.col("_scan.hex"), 2, "hex", lambda piece: F.char_length(piece) >= HEX_LEAST),
    ]
    docs = docs.withColumn("_scan", F.struct(F.array_sort(F.concat(*spans)).alias("base"), _candidate_spans(F.col("_scan.long"), rule).alias("more")))
    base = F.col("_scan.base")
    new = F.filter(F.col("_scan.more"), lambda x: ~F.exists(base, lambda b: (b["start"] <= x["start"]) & (x["stop"] <= b["stop"])))
    return docs.withColumn("_scan", F.struct(base.alias("base"), F.array_sort(F.concat(base, new)).alias("spans")))


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))))


def find_secrets(docs: DataFrame, rule: EntropyRule | None = None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings of every document row: doc_id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start and
    kind; ``base_sha256`` is the hex digest of the same list without the spans that
    entropy adds.  A null text has no findings.  Candidates inside a base finding
    add nothing.
    """
    scanned = _with_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", rule or EntropyRule())

    def count(kind: str) -> Column:
        return F.size(F.filter("_scan.spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, ("assign", "access", "hex", "entropy")), F.sha2(_written(F.col("_scan.base")), 256).alias("base_sha256"), _written(F.col("_scan.spans")).alias("spans"))


def redact_secrets(docs: DataFrame, rule: EntropyRule | None = None, *, text: str = "text", marker: str = "[REDACTED]") -> DataFrame:
    """The documents, with their own columns, with ``marker`` in place of every finding; overlapping findings become one."""
    taken = [c for c in docs.columns if c.lower() == "_scan"]
    if taken:
        free = unused_name(docs, "_scan")
        hidden = redact_secrets(docs.withColumnRenamed(taken[0], free), rule, text=free if text == taken[0] else text, marker=marker)
        return hidden.withColumnRenamed(free, taken[0])
    scanned = _with_spans(docs, text, rule or EntropyRule())
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def put(state: Column, x: Column) -> Column:
        apart = (x["start"] >= state["at"]) & ((x["start"] > state["at"]) | (state["at"] == 0))
        between = F.substring(F.col(text), state["at"] + 1, x["start"] - state["at"])
        return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), F.when(apart, F.concat(state["parts"], F.array(between, F.lit(marker)))).otherwise(state["parts"]).alias("parts"))

    rest = F.aggregate("_scan.spans", start, put, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(F.col(text), state["at"] + 1, F.char_length(text))))
    return scanned.withColumn(text, F.when(F.size("_scan.spans") > 0, rest).otherwise(F.col(text))).drop("_scan")
