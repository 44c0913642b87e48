"""The URL filter: the longest fitting rule decides, and boosted trees judge the rest. Built-in functions only."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.llm.columns import count_matches, text_or_empty
from orgweave.llm.urls.boosting import BoostedTrees, fit_boosted_trees
from orgweave.runtime import checkpoint_as_table

# Words in the host names of gambling, adult and advertising sites.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "betting",
    "slots",
    "jackpot",
    "adult",
    "porn",
    "xxx",
    "escort",
    "ads",
    "adserver",
    "track",
    "tracker",
    "popup",
    "spam",
    "pills",
    "warez",
)

# A suffix seen only a few times is taken to be like the average, as if it had this many average URLs more.
SUFFIX_PRIOR_URLS = 20
# The suffix statistics are three numbers a row, and are broadcast only up to this count.
MAX_BROADCAST_SUFFIXES = 500_000


class UrlRule(NamedTuple):
    """``allow`` or ``block`` for a host and its subdomains, wherever the path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The trees, and the share of blocked URLs under each host suffix and overall."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Labels for a crawl that has none: each ``url`` is ``blocked`` if its host holds one of the words, whole."""
    host_words = F.split(extract_host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(words))).alias("blocked")
    )


def fit_url_model(labelled: DataFrame, max_examples: int = 200_000) -> UrlModel:
    """Learn from rows of ``url`` and boolean ``blocked``. Rows with a null are ignored, and repeated rows count once.

    The suffix statistics cover all rows. The trees are fitted on at most ``max_examples``, chosen by hash.
    """
    labelled = checkpoint_as_table(
        labelled.select("url", "blocked").dropna().distinct()
    )
    suffixes = checkpoint_as_table(
        labelled.groupBy(_hash_host_suffix(F.col("url")).alias("suffix")).agg(
            F.count("*").alias("suffix_urls"),
            F.count_if("blocked").alias("suffix_blocked"),
        )
    )
    [(count, urls, blocked)] = suffixes.agg(
        F.count("*"), F.sum("suffix_urls"), F.sum("suffix_blocked")
    ).collect()
    suffixes = suffixes.hint(
        "broadcast" if count <= MAX_BROADCAST_SUFFIXES else "merge"
    )
    blocked_share = blocked / urls if count else 0.0
    sample = labelled.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    examples = checkpoint_as_table(
        _with_url_features(sample, suffixes, blocked_share).drop("url")
    )
    trees = fit_boosted_trees(examples, examples.drop("blocked").columns, "blocked")
    return UrlModel(trees, suffixes, blocked_share)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that fits, a ``block_score`` and the ``verdict``.

    The longest fitting rule gives the verdict, and of equally long ones the first. Where none fits, ``rule`` is
    null and a score above ``threshold`` blocks. A URL that is null or lacks ``://`` has an empty host and path and
    is scored like any other. A model fitted on no rows allows everything. Each row is judged alone and whole, so
    repeated rows stay repeated and an empty table stays empty.
    Input columns named like a result are replaced, and all others pass through.
    """
    host, path = F.col("host"), F.col("path")
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rule = F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    learned = F.when(F.col("block_score") > threshold, "block").otherwise("allow")

    boxed = pages.drop("host", "path", "block_score", "rule", "verdict").select(
        F.struct("*").alias("page"), "url"
    )
    scored = _with_url_features(boxed, model.suffixes, model.blocked_share).select(
        "page.*",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        model.trees.probability().alias("block_score"),
    )
    return scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], learned)}
    )


def _hash_host_suffix(url: Column) -> Column:
    return F.xxhash64(
        F.substring_index(F.substring_index(extract_host(url), ".", -1), ":", 1)
    )


def _with_url_features(
    rows: DataFrame, suffixes: DataFrame, blocked_share: float
) -> DataFrame:
    """``rows`` with the lexical features of their ``url`` as further columns."""
    url = text_or_empty("url")
    host, path, query = (
        extract_host(url),
        extract_path(url),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )
    seen = F.zeroifnull("suffix_urls")
    blocked = F.zeroifnull("suffix_blocked")
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&;]+"),
        "suffix_frequency": seen,
        "suffix_blocked_share": (blocked + SUFFIX_PRIOR_URLS * blocked_share)
        / (seen + SUFFIX_PRIOR_URLS),
    }
    joined = rows.withColumn("suffix", _hash_host_suffix(url)).join(
        suffixes, "suffix", "left"
    )
    return joined.select(
        *rows.columns,
        *[value.cast("double").alias(name) for name, value in features.items()],
    )


def _digit_ratio(text: Column) -> Column:
    return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    shares = F.transform(
        characters, lambda char: 1 - F.length(F.replace(text, char)) / F.length(text)
    )
    return F.aggregate(
        shares,
        F.lit(0.0),
        lambda bits, share: bits - F.zeroifnull(share * F.log2(share)),
    )
