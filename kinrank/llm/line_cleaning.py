"""Line-level quality filters, applied before document-level filtering.

Punctuation, navigation and boilerplate rules remove non-prose lines. They reject a document only if they remove too
much of it, so an article is retained when just its menu or footer is stripped. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.statistics import text_statistics
from kinrank.llm.text import (
    WORD_PATTERN,
    limit_arrow_batch_size,
    flatten_row_struct,
    text_or_empty,
)

LineRule = Callable[[Column], Column]

# Base checks: the minimum word count of a document, and the maximum percentage of its words in repeated sequences.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Sentence-ending punctuation in Latin, Cyrillic and Greek scripts, then in East Asian, Arabic and Indic scripts.
SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?:\s|$)|[。！？؟۔।]"""

# Separators between menu or breadcrumb entries, and the labels of common UI controls.
MENU_SEPARATOR = r"\s[|»›>•·/]\s"
CONTROL_LABELS = (
    "home|menu|search|next|previous|next page|previous page|back to top|skip to content|read more|"
    "log in|login|log out|sign in|sign up|register|share|print|contact us"
)

# Phrases typical of legal notices, consent banners and calls to action.
NOTICE_PHRASES = (
    "©|all rights reserved|licensed under|privacy policy|terms of use|terms of service|cookie policy|uses? cookies|"
    "enable javascript|subscribe to our|follow us on|click here|lorem ipsum"
)

# Length limits for menu entries and notices. A longer line is treated as prose even if it contains a notice phrase.
MAX_MENU_ENTRY_CHARS = 30
MAX_NOTICE_CHARS = 200


def _lacks_sentences(line: Column) -> Column:
    return ~line.rlike(SENTENCE_END)


def _has_excess_punctuation(line: Column) -> Column:
    return _exceeds_density(line, r"\p{Punct}", allowance=6, per_char=0.15)


def _is_all_caps(line: Column) -> Column:
    return ~line.rlike(r"\p{Ll}") & _exceeds_density(
        line, r"\p{Lu}", allowance=8, per_char=0.4
    )


def _is_menu(line: Column) -> Column:
    n_entries = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
    return n_entries >= F.greatest(F.length(line) / MAX_MENU_ENTRY_CHARS, F.lit(3))


def _is_ui_control(line: Column) -> Column:
    return (F.length(line) <= MAX_MENU_ENTRY_CHARS) & line.rlike(
        rf"(?i)^\P{{L}}*({CONTROL_LABELS})\P{{L}}*$"
    )


def _is_notice(line: Column) -> Column:
    return (F.length(line) <= MAX_NOTICE_CHARS) & line.rlike(f"(?i){NOTICE_PHRASES}")


def _has_repeated_words(line: Column) -> Column:
    """Check whether runs of five identical words occur too often to be accidental."""
    return _exceeds_density(
        line, r" (\S++)(?: \1(?!\S)){4}", allowance=1, per_char=0.005
    )


def _exceeds_density(
    line: Column, pattern: str, allowance: int, per_char: float
) -> Column:
    """Check whether matches per character exceed ``per_char``, after an ``allowance`` that avoids flagging short lines."""
    return F.regexp_count(line, F.lit(pattern)) > allowance + per_char * F.length(line)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": lambda line: _is_menu(line) | _is_ui_control(line),
    "boilerplate": lambda line: _is_notice(line) | _has_repeated_words(line),
    "punctuation": lambda line: _lacks_sentences(line)
    | _has_excess_punctuation(line)
    | _is_all_caps(line),
}


def evaluate_documents(
    docs: DataFrame, max_loss: float = 0.5, rules: Mapping[str, LineRule] = LINE_RULES
) -> DataFrame:
    """Return every document with its text statistics, cleaned text and filter result. The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the original text;
    - ``base_failed``: whether the document is too short or too repetitive, regardless of the line rules;
    - ``clean_text``: the text without lines that match a rule. Lines with no words are always retained;
    - ``removed_lines``, counted by the first matching rule, and ``lost_share``, the fraction of characters removed;
    - ``kept``: whether the document passes the base checks and ``lost_share`` is at most ``max_loss``.

    A null or empty text has no words, has nothing removed and fails the base checks. Long texts are not truncated.
    Each row is evaluated on its text alone, so duplicate rows and null ids need no special handling. Added columns
    overwrite existing columns of the same name, and empty input produces empty output.
    """
    evaluated = _evaluate(docs, max_loss, rules)
    return flatten_row_struct(
        evaluated, {name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def clean_documents(
    docs: DataFrame, max_loss: float = 0.5, rules: Mapping[str, LineRule] = LINE_RULES
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, with ``text`` cleaned and all other columns unchanged."""
    return flatten_row_struct(
        _evaluate(docs, max_loss, rules).filter("kept"), {"text": F.col("clean_text")}
    )


def _evaluate(
    docs: DataFrame, max_loss: float, rules: Mapping[str, LineRule]
) -> DataFrame:
    def classify_line(line: Column) -> Column:
        violations = (F.when(rule(line), name) for name, rule in rules.items())
        first_violation = F.when(
            line.rlike(WORD_PATTERN),
            F.coalesce(*violations, F.lit(None).cast("string")),
        )
        return F.struct(line.alias("line"), first_violation.alias("fault"))

    def filter_lines(rule_name: str | None) -> Column:
        return F.filter("lines", lambda entry: entry["fault"].eqNullSafe(rule_name))[
            "line"
        ]

    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty()
    with_stats = docs.select(
        F.struct("*").alias("row"),
        F.length(text).alias("n_chars"),
        text_statistics(text).alias("counts"),
        F.transform(F.split(text, "\n"), classify_line).alias("lines"),
    )
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    cleaned = with_stats.select(
        "row",
        "n_chars",
        *(
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        (
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
        ).alias("base_failed"),
        F.array_join(filter_lines(None), "\n").alias("clean_text"),
        F.struct(*(F.size(filter_lines(name)).alias(name) for name in rules)).alias(
            "removed_lines"
        ),
    )
    lost_share = (F.col("n_chars") - F.length("clean_text")) / F.greatest(
        "n_chars", F.lit(1)
    )
    result_columns = {
        "lost_share": lost_share,
        "kept": ~F.col("base_failed") & (lost_share <= max_loss),
    }
    return cleaned.withColumns(result_columns).drop("n_chars")
