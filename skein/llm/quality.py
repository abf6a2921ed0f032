"""Document quality rules, run as a short-circuit cascade.

Every rule rejects a text by one of its statistics.  Rules differ in cost by a
factor of a hundred (counting symbols against finding repeated word triples)
and in how much they reject, so their order decides what a pass over the corpus
costs.  ``order_rules`` measures both on a sample and sorts by rejections per
second; ``Text`` computes a statistic when a rule first asks for it, so a text
that an early rule rejects never pays for the later ones.  The order changes
the cost alone: a text is kept if no rule rejects it.

Null texts count as empty.  An empty text has no words and is rejected by the
rule on length.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"


class Text:
    """The statistics of one text; words are runs without ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.encode().split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        total = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                total += start + 3 - max(start, end)
                end = start + 3
        return total

    @cached_property
    def upper_share(self) -> float:
        letters = sum(map(str.isalpha, self.text))
        return sum(map(str.isupper, self.text)) / letters if letters else 0.0


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a module-level function, so that tasks can import it."""

    name: str
    rejects: Callable[[Text], bool]


def too_short(text: Text) -> bool:
    return text.n_words < 50


def repetitive(text: Text) -> bool:
    return 100 * text.n_repeat_words > 50 * text.n_words


def symbol_heavy(text: Text) -> bool:
    return 10 * text.n_symbols > 4 * text.n_words


def shouting(text: Text) -> bool:
    return text.upper_share > 0.5


def odd_word_length(text: Text) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


def repeated_lines(text: Text) -> bool:
    return text.n_dup_lines > 4 and 2 * text.n_dup_lines > text.text.count("\n") + 1


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("shouting", shouting),
    Rule("odd_word_length", odd_word_length),
    Rule("repeated_lines", repeated_lines),
)


def _measure(rules: Sequence[Rule]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seconds, rejected = [0.0] * len(rules), [0] * len(rules)
            for value in batch["text"]:
                for i, rule in enumerate(rules):
                    text = Text(value)
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(text)
                    seconds[i] += time.perf_counter() - began
            yield pd.DataFrame({"rule": [r.name for r in rules], "seconds": seconds, "rejected": rejected})

    return run


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1000, fraction: float = 0.02
) -> list[Rule]:
    """``rules`` by rejections per second, measured on at most ``sample_rows`` texts.

    An empty sample leaves the order as it is.
    """
    sample = docs.select("text").sample(fraction, seed=7).limit(sample_rows)
    measured = (
        sample.mapInPandas(_measure(rules), "rule STRING, seconds DOUBLE, rejected LONG")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in measured}
    return sorted(rules, key=lambda rule: -gain.get(rule.name, 0.0))


def passes(text: Text, ordered: Sequence[Rule]) -> bool:
    """Whether no rule rejects the text; stops at the first that does."""
    return not any(rule.rejects(text) for rule in ordered)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes all rules, with all their columns."""
    ordered = order_rules(docs, rules)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([passes(Text(value), ordered) for value in texts], dtype=bool)

    return docs.where(good(F.col("text")))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """(doc_id, the statistics, base_failed, kept) for each row of ``docs``.

    ``base_failed`` tells whether a rule of ``BASE_RULES`` rejects the text and
    ``kept`` whether it passes those and ``rules``.
    """
    ordered = order_rules(docs, rules)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = Text(value)
                kept = passes(text, ordered)
                failed = not passes(text, BASE_RULES)
                rows.append((*(getattr(text, name) for name in STATISTICS), failed, kept and not failed))
            out = pd.DataFrame(rows, columns=[*STATISTICS, "base_failed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    fields = ", ".join(f"{name} LONG" for name in STATISTICS)
    return docs.select("doc_id", "text").mapInPandas(
        report, f"doc_id {kind}, {fields}, base_failed BOOLEAN, kept BOOLEAN"
    )
