"""Quality filters with adaptive thresholds per language and source.

German has longer words than English and a programming forum has more symbols than a newspaper,
so no fixed threshold suits them all. A quantile sketch is built for each signal per language and
source, and a document is rejected if it is an interquartile range (IQR) outlier within its group.
Everything runs inside the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.llm import quantile_sketch
from trailshelf.llm.expressions import let
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


class Signal(NamedTuple):
    """A text quality metric and the directions in which its outliers are rejected.

    ``min_spread`` is a lower bound on the IQR. Without it, a group in which most documents have
    the same value, as duplicates do, would reject even the slightest deviation.
    """

    name: str
    formula: str
    min_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


SIGNALS = (
    Signal("log_words", "ln(n_words)", 1.0, rejects_low=True, rejects_high=False),
    Signal("word_length", "try_divide(word_chars, n_words)", 0.8, rejects_low=True),
    Signal("symbol_share", "try_divide(n_symbols, word_chars)", 0.015),
    Signal(
        "letter_share",
        "try_divide(n_letters, word_chars)",
        0.12,
        rejects_low=True,
        rejects_high=False,
    ),
    Signal("capital_share", "try_divide(n_capitals, word_chars)", 0.1),
    Signal("dup_line_share", "try_divide(n_dup_lines, n_lines)", 0.12),
)


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams, which are found by sorting."""
    ngram_sql = f"concat_ws(' ', {', '.join(f'{words}[start + {offset}]' for offset in range(REPEAT_WINDOW))})"
    is_duplicate = "entry.passage = get(ordered, place - 1).passage OR entry.passage = get(ordered, place + 1).passage"
    covered_count_sql = let(
        "size(array_distinct(flatten(spans)))",
        ordered="sort_array(transform(windows, (passage, start) -> named_struct('passage', passage, 'start', start)))",
        spans=f"transform(filter(ordered, (entry, place) -> {is_duplicate}), "
        f"entry -> sequence(entry.start, entry.start + {REPEAT_WINDOW - 1}))",
    )
    count_sql = let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered_count_sql})",
        windows=f"transform(sequence(0, size({words}) - {REPEAT_WINDOW}), start -> {ngram_sql})",
    )
    return f"if(size({words}) <= {REPEAT_WINDOW}, 0, {count_sql})"


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source``, the counts used to compute the signals, and ``base_failed``.

    Regardless of its group, a text fails the base rules if it has fewer than ``MIN_WORDS`` words
    or more than ``MAX_REPEATED_PERCENT`` percent of its words are in repeated n-grams.
    """

    def char_count_sql(char_class: str) -> str:
        return f"length(regexp_replace(text, r'[^{char_class}]+', ''))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": char_count_sql(_SYMBOLS),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
        "n_lines": "size(lines)",
        "n_letters": r"length(regexp_replace(array_join(words, ''), r'\P{L}+', ''))",
        "n_capitals": char_count_sql(r"\p{Lu}"),
    }
    metrics_sql = let(
        f"struct({', '.join(f'bigint({formula}) AS {name}' for name, formula in count_exprs.items())})",
        words=f"regexp_extract_all(text, r'[^{_WHITESPACE_CHARS}]+', 0)",
        lines=rf"filter(split(text, r'\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
    )
    metadata_cols = ("doc_id", "string(lang) AS lang", "string(source) AS source")
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        docs.selectExpr(*metadata_cols, "coalesce(string(text), '') AS text")
        .selectExpr(*metadata_cols, f"inline(array({metrics_sql}))")
        .withColumn("base_failed", F.expr(base_failed))
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang, source, signal`` from the texts that pass the base rules.

    Sketches from separate batches can be stored, and their union passed to ``adaptive_limits``.
    """
    stack_args = ", ".join(f"'{signal.name}', {signal.formula}" for signal in SIGNALS)
    signal_values = metrics.filter("NOT base_failed").selectExpr(
        "lang", "source", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketches(
        signal_values, ["lang", "source", "signal"], "value"
    )


def adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return ``lang, source, signal, low, high``, with limits ``iqr_multiplier`` IQRs beyond the quartiles.

    Quartiles are unreliable for a source with fewer than ``min_documents`` texts in a language, so
    such a source falls back to the quartiles of the language's merged sketch.
    """

    def estimate_quartiles(*group_cols: str) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, group_cols),
            group_cols,
            {"first": 0.25, "third": 0.75},
        )
        return quartiles.withColumn("pool", F.expr("to_json(array(lang, signal))"))

    lang_quartiles = estimate_quartiles("lang", "signal").selectExpr(
        "pool", "first AS pooled_first", "third AS pooled_third"
    )
    quartile_cols = {
        name: F.expr(f"if(weight >= {min_documents}, {name}, pooled_{name})")
        for name in ("first", "third")
    }
    min_spreads = ", ".join(
        f"'{signal.name}', {signal.min_spread}d" for signal in SIGNALS
    )
    margin = f"{iqr_multiplier}d * greatest(third - first, map({min_spreads})[signal])"
    return (
        join_lookup(
            estimate_quartiles("lang", "source", "signal"), lang_quartiles, ["pool"]
        )
        .withColumns(quartile_cols)
        .selectExpr(
            "lang",
            "source",
            "signal",
            f"first - {margin} AS low",
            f"third + {margin} AS high",
        )
    )


def apply_limits(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` and ``outliers``, which lists the out-of-bounds signals of texts that pass the base rules."""
    # Encode the join key as JSON so that groups with a null language or source still match.
    group_key = F.expr("to_json(array(lang, source)) AS peer_group")
    bound_exprs, outlier_exprs = [], []
    for signal in SIGNALS:
        checks = [("low", "<")] * signal.rejects_low + [
            ("high", ">")
        ] * signal.rejects_high
        bound_exprs += [
            f"max(if(signal = '{signal.name}', {side}, NULL)) AS {signal.name}_{side}"
            for side, _ in checks
        ]
        is_outlier = " OR ".join(
            f"{signal.formula} {op} {signal.name}_{side}" for side, op in checks
        )
        outlier_exprs.append(
            f"if(NOT base_failed AND ({is_outlier}), '{signal.name}', NULL)"
        )
    group_limits = limits.groupBy(group_key).agg(*map(F.expr, bound_exprs))
    return (
        join_lookup(
            metrics.select("*", group_key), group_limits, ["peer_group"], "left"
        )
        .withColumn("outliers", F.expr(f"concat_ws(',', {', '.join(outlier_exprs)})"))
        .selectExpr(
            *metrics.columns, "NOT base_failed AND outliers = '' AS kept", "outliers"
        )
    )


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute quality metrics for each ``doc_id, text, lang, source`` row and apply its group's limits.

    Texts are read once and never shuffled; a text of any length costs about one sort of its words.
    A null text is treated as empty and fails the base rules. A null language or source forms its
    own group, and null ids pass through. Duplicate rows are each counted and each get a result.
    Limits are inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure_texts(docs), "text-measures")
    sketches = materialize(sketch_signals(metrics), "signal-sketches")
    return apply_limits(
        metrics, adaptive_limits(sketches, iqr_multiplier, min_documents)
    )
