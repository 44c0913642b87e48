"""Rule-based quality filtering: remove lines that fail a rule, then reject documents that lose too many words.

Runs as a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.llm.columns import (
    count_matches,
    count_words,
    let,
    text_or_empty,
    total,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Site navigation labels, matched against the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "share this",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
)
# Phrases from legal and technical notices. Only short lines match, since longer paragraphs may legitimately use them.
NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "©",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
_MAX_NOTICE_WORDS = 40
_MAX_WORDS_PER_MENU_ITEM = 4
_MIN_WORDS_PER_SYMBOL_RUN = 4

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = "[!?#*$%&|<>]{2,}"
_MENU_SEPARATOR_PATTERN = r"\|| [>»›·•] "
_SENTENCE_END_PATTERN = r"""[.!?…:]["'”’»)\]]*+(?!\S)|[。！？؟।]"""


def apply_quality_rules(docs: DataFrame, max_lost_share: float = 0.5) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each document.

    A line is removed if it is navigation (a menu or common link text), boilerplate (a short notice) or fails the
    punctuation check (no sentence terminator, or too many symbol runs). ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed lines by the first rule they fail, and
    ``n_lost_words`` counts their words.

    These metrics are computed on the original text: ``n_words``; ``word_chars``, the total characters in those words;
    ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words
    covered by a repeated 8-gram; and ``base_failed``, set if there are under 20 words or over 30 percent are repeated.
    A document is kept unless ``base_failed`` is set or it loses more than ``max_lost_share`` of its words.

    Rows are processed independently, so duplicate rows are preserved and empty input gives empty output. Null text is
    treated as empty and rejected. Blank lines are preserved. A text of n words takes O(n log n) time.
    Existing columns with the same name as an output column are overwritten, and all others pass through.
    """
    text = text_or_empty()
    parsed_text = F.struct(
        split_words(text).alias("words"),
        F.transform(F.split(text, "\n"), lambda line: _classify_line(line)).alias(
            "lines"
        ),
    )
    metrics_df = with_struct_fields(
        docs,
        let(
            parsed_text,
            lambda parsed: _compute_quality_metrics(
                text, parsed["words"], parsed["lines"]
            ),
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (F.col("n_lost_words") <= max_lost_share * n_words)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _classify_line(line: Column) -> Column:
    """Return a struct of the line, its word count and the first rule it fails, if any."""

    def apply_rules(n_words: Column) -> Column:
        is_menu = let(
            count_matches(line, _MENU_SEPARATOR_PATTERN),
            lambda n_separators: (n_separators > 0)
            & (n_words - n_separators <= _MAX_WORDS_PER_MENU_ITEM * (n_separators + 1)),
        )
        is_link = line.rlike(
            rf"(?i)^[^\p{{L}}]*+({'|'.join(NAVIGATION_LINES)})[^\p{{L}}]*+$"
        )
        is_notice = (n_words <= _MAX_NOTICE_WORDS) & F.lower(line).rlike(
            "|".join(NOTICE_PHRASES)
        )
        is_noisy = (
            count_matches(line, _SYMBOL_RUN_PATTERN) * _MIN_WORDS_PER_SYMBOL_RUN
            > n_words
        )
        failed_rule = (
            F.when(n_words == 0, F.lit(None))
            .when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )
        return F.struct(
            line.alias("line"), n_words.alias("n_words"), failed_rule.alias("rule")
        )

    return let(count_words(line), apply_rules)


def _compute_quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    non_blank_lines = F.filter(lines, lambda line: line["n_words"] > 0)["line"]
    return F.struct(
        F.array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
        ).alias("clean_text"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
        let(non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
        *map(count_failed_lines, ("navigation", "boilerplate", "punctuation")),
        total(F.filter(lines, lambda line: line["rule"].isNotNull())["n_words"]).alias(
            "n_lost_words"
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The sort is skipped for texts with no repeats."""

    def count_covered(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(
                let(F.sort_array(indexed_ngrams), _find_repeat_starts),
                _count_covered_words,
            ),
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_covered)), F.lit(0)
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, index - 1)["window"], F.get(ordered, index + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    return total(
        F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )
