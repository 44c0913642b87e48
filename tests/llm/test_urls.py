"""Tests for the URL filter. The URLs are synthetic."""

import random
from statistics import mean

from orgweave.llm.queries import URL_RULES, url_verdicts
from orgweave.llm.urls.boosting import fit_boosted_trees
from orgweave.llm.urls.filters import fit_url_model, classify_urls
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_sentence,
    with_colliding_columns,
)
from tests.support import as_tuples, assert_same_rows, sample_dir

LABELLED_URL_SCHEMA = "url string, blocked boolean"

# Each URL with its expected host, path, matching rule and verdict.
RULE_CASES = [
    (
        "https://WWW.Example.com/en/a?x=/fr/#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/http://a.com/", "net", "/fr/http://a.com/", "net/fr/", "block"),
    ("http://É.net:80/es/\n😀", "É.net:80", "/es/\n😀", None, "allow"),
    (
        "http://a.net/es/" + "x" * 200_000,
        "a.net",
        "/es/" + "x" * 200_000,
        "net/es/",
        "block",
    ),
    *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
]


def make_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Digit-heavy hosts, long query strings and the .zip TLD are labelled as blocked."""

    def make_example() -> tuple[str, bool]:
        name = random_sentence(rng, 1).lower().rstrip(".")
        kind = rng.randrange(8)
        tld = "zip" if kind == 1 else rng.choice(["org", "edu"])
        host = f"{name}{rng.randrange(10**6) if kind == 0 else ''}.{tld}"
        query = "&".join(
            f"p={name}"
            for _ in range(rng.randint(5, 9) if kind == 2 else rng.randint(0, 2))
        )
        return (
            f"https://{host}/{'a/' * rng.randrange(9)}{rng.randrange(999)}?{query}",
            kind < 3,
        )

    return [make_example() for _ in range(count)]


def test_rules_handle_edge_case_long_and_duplicate_rows(spark):
    urls_df = create_local_df(spark, [row[:1] for row in RULE_CASES], "url string")
    untrained_model = fit_url_model(
        create_local_df(spark, [(None, True), ("a", None)], LABELLED_URL_SCHEMA)
    )
    classified_df = classify_urls(
        with_colliding_columns(urls_df, "host", "verdict"), URL_RULES, untrained_model
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), RULE_CASES
    )
    assert_colliding_columns_preserved(classified_df)
    assert classify_urls(urls_df.limit(0), [], untrained_model).count() == 0


def test_classifies_unseen_urls_by_lexical_features(spark):
    rng = random.Random(1)
    model = fit_url_model(
        create_local_df(spark, make_labelled_urls(rng, 3_000), LABELLED_URL_SCHEMA),
        max_examples=1_500,
    )
    classified_df = classify_urls(
        create_local_df(spark, make_labelled_urls(rng, 500), LABELLED_URL_SCHEMA),
        [],
        model,
    )
    assert (
        mean(row.blocked == (row.verdict == "block") for row in classified_df.collect())
        >= 0.97
    )
    edge_case_df = classify_urls(
        create_local_df(spark, [row[:1] for row in RULE_CASES], "url string"), [], model
    )
    assert all(0 < row.block_score < 1 for row in edge_case_df.collect())


def test_boosted_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    grid_df = spark.range(400).selectExpr(
        "double(id % 4) AS x", "double(id DIV 4 % 4) AS y"
    )
    grid_df = grid_df.selectExpr("*", "x > 0 AND y > 1 OR x = 0 AND y = 0 AS label")
    model = fit_boosted_trees(grid_df, ["x", "y"], "label", max_trees=3)
    assert model == fit_boosted_trees(
        grid_df.repartition(7), ["x", "y"], "label", max_trees=3
    )
    assert all(
        (probability > 0.5) == label
        for probability, label in as_tuples(
            grid_df.select(model.probability(), "label")
        )
    )


def test_model_blocks_only_adult_hosts_in_sample(spark):
    unmatched_rows = (
        url_verdicts(spark, sample_dir("sf0.1")).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all(
        ("adult" in row.host) == (row.verdict == "block") for row in unmatched_rows
    )
