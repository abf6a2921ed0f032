"""Secrets in texts: known shapes, and random-looking strings by their entropy.

All of it is built-in column expressions in one pass without a shuffle.  A
span is (kind, start, end): code points from 0, end exclusive.

Known shapes are assignments to a name like ``password``, cloud access keys and
long lower-case hexadecimal strings.  The entropy search then looks at the
long strings that mix letters and digits within a word and aren't wholly covered by those.  A window slides over each;
when a character enters or leaves, its count changes by one and the sum of
count * log2(count) by the difference of two terms, so a step costs the same
however wide the window is.  A string is a secret if some window reaches the
bound of the string's character class and no pattern of the allow-list matches
in that window.  A pattern that matches a string as a whole allows all of it.

Null texts count as empty and have no spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")

#: Long strings of letters and digits, at least one of each; ``(?<!...)`` keeps to whole strings.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
#: Strings without any of this are words and numbers with signs between them, as in paths and names.
MIXED = "[0-9][A-Za-z]|[a-z][A-Z]"
HEX_ALPHABET = "0123456789abcdef"
TEXT_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
ALLOWED = (
    r"(?i)example|sample|placeholder|lorem",
    # With these three runs, every window of a written-out alphabet has one.
    r"(?i)abcdefghij|klmnopqrst|qrstuvwxyz|0123456789|1234567890|(.)\1{5}",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)


@dataclass(frozen=True)
class EntropyBounds:
    """Bits a character that a window must reach, by character class."""

    window: int = 20
    hex: float = 2.9
    text: float = 3.7


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for the non-overlapping matches, leftmost first.

    The strings between matches come from splitting at the same pattern; their
    lengths and those of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"), found.alias("found")
    )
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.coalesce(F.length(item["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), item["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"]
    )
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(empty)


def _term(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(string: Column, alphabet: str, window: int, allowed: Sequence[str] = ()) -> Column:
    """The highest Shannon entropy of ``window`` successive characters, in bits.

    Strings shorter than the window count as one window.  Characters outside
    ``alphabet`` count as one further character, and capitals as small letters if
    it has none.  Windows in which a pattern of ``allowed`` matches don't count.
    """
    size = F.length(string)
    wide = F.least(size, F.lit(window))
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("best"),
    )

    def over(characters: Column) -> Column:
        codes = characters["codes"]

        def is_allowed(last: Column) -> Column:
            places = F.sequence(last - wide + 1, last)
            shown = F.array_join(F.transform(places, lambda k: F.get(characters["shown"], k)), "")
            return reduce(or_, (shown.rlike(pattern) for pattern in allowed), F.lit(False))

        def step(state: Column, i: Column) -> Column:
            enters = F.get(codes, i)
            leaves = F.when(i >= wide, F.get(codes, i - wide)).otherwise(F.lit(-1))
            added = F.get(state["counts"], enters)
            removed = F.get(state["counts"], leaves)
            change = (
                F.when(enters == leaves, F.lit(0.0))
                .when(leaves < 0, _term(added + 1) - _term(added))
                .otherwise(_term(added + 1) - _term(added) + _term(removed - 1) - _term(removed))
            )
            total = state["total"] + change
            counts = F.transform(
                state["counts"],
                lambda n, k: n + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0),
            )
            entropy = F.log2(wide.cast("double")) - total / wide
            better = (i >= wide - 1) & (entropy > state["best"])
            # Patterns are tried on windows that would be the best so far, and on no others.
            best = F.when(better & ~is_allowed(i) if allowed else better, entropy).otherwise(state["best"])
            return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

        return F.aggregate(F.sequence(F.lit(0), size - 1), start, step, lambda state: state["best"])

    counted = F.lower(string) if alphabet == alphabet.lower() else string
    codes = F.transform(F.split(counted, ""), lambda c: F.instr(F.lit(alphabet), c))
    characters = F.struct(codes.alias("codes"), F.split(string, "").alias("shown"))
    # A one-element array names the characters, so that they are computed once a string.
    return F.when(size > 0, F.get(F.transform(F.array(characters), over), F.lit(0))).otherwise(F.lit(0.0))


def _random_looking(string: Column, bounds: EntropyBounds, allowed: Sequence[str]) -> Column:
    is_hex = string.rlike("^[0-9a-fA-F]+$")
    return (
        F.when(is_hex, window_entropy(string, HEX_ALPHABET, bounds.window, allowed) >= bounds.hex)
        .otherwise(window_entropy(string, TEXT_ALPHABET, bounds.window, allowed) >= bounds.text)
    )


def _span(kind: str, order: int):
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")
    )


def secret_spans(
    text: Column, bounds: EntropyBounds = EntropyBounds(), allowed: Sequence[str] = ALLOWED
) -> Column:
    """Array of (start, order, kind, end), by start and then kind.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``, with orders 0 to
    3.  Spans may overlap, but those of the first three kinds never cover all of an
    ``entropy`` span.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNMENT),
        lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= 12,
    )
    known = F.concat(
        F.transform(assigned, _span("assign", 0)),
        F.transform(_matches(text, ACCESS_KEY), _span("access", 1)),
        F.transform(_matches(text, HEX_STRING), _span("hex", 2)),
    )

    def with_random(known: Column) -> Column:
        def is_secret(s: Column) -> Column:
            # Spans come by their start, so one pass finds whether they cover the string.
            covered = F.aggregate(
                known,
                s["start"],
                lambda at, k: F.when(k["start"] <= at, F.greatest(at, k["end"])).otherwise(at),
            )
            free = covered < s["end"]
            suppressed = F.lit(False)
            for pattern in allowed:
                suppressed = suppressed | (F.regexp_extract(s["found"], pattern, 0) == s["found"])
            # A string of small hexadecimal digits is one of the known spans as a whole.
            open_to_doubt = s["found"].rlike(MIXED) & ~s["found"].rlike(f"^{HEX_STRING}$")
            return F.when(open_to_doubt & free & ~suppressed, _random_looking(s["found"], bounds, allowed)).otherwise(False)

        random = F.filter(_matches(text, CANDIDATE), is_secret)
        return F.array_sort(F.concat(known, F.transform(random, _span("entropy", 3))))

    return F.get(F.transform(F.array(F.array_sort(known)), with_random), F.lit(0))


def scan_secrets(docs: DataFrame, bounds: EntropyBounds = EntropyBounds(), allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with the array column ``secret_spans`` of their ``text``."""
    return docs.withColumn("secret_spans", secret_spans(F.col("text"), bounds, allowed))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced; overlapping spans become one mask.

    Texts without secrets, null ones included, stay as they are.  A column
    ``n_chars`` follows the new length.
    """
    spans = F.col("__secret_spans")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return (
            F.when(
                s["start"] >= state["at"],
                F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(gap)).alias("out")),
            ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def rest(state: Column) -> Column:
        tail = F.substring(F.col("text"), state["at"] + 1, F.length("text"))
        return F.array_join(F.concat(state["out"], F.array(tail)), mask)

    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(F.col("text"))
    out = docs.withColumn("__secret_spans", secret_spans(F.col("text"))).withColumn("text", masked)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return out.drop("__secret_spans")
