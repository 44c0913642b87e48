"""Model-based loads: merge high-confidence matches, insert new organisations, and queue the rest for review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.functions.text import after_first_word, first_word, trading_name
from orgweave.model import FIELDS, RECORD_COLUMNS
from orgweave.operators.cleaning import filter_non_null_records, is_complete
from orgweave.operators.columns import compute_once
from orgweave.operators.fuzzy_join import fuzzy_join
from orgweave.operators.pair_features import with_features
from orgweave.operators.skew import skew_safe_join, prefilter_by_keys
from orgweave.plans.learning.match_model import Matcher, load_or_train_matcher
from orgweave.plans.loading.incremental import commit_load, get_unprocessed_records
from orgweave.runtime import checkpoint_as_table, new_work_folder
from orgweave.sources.master_store import MasterStore
from orgweave.sources.tables import Tables

# Minimum match probabilities for a master row to be a candidate and to be merged automatically.
CANDIDATE_PROBABILITY = 0.5
AUTO_MERGE_PROBABILITY = 0.9

# Trading names below this score reach the matcher only if one is a prefix of the other or they have the same words.
MIN_NAME_SCORE = 60

# Sort-merge join hint: records and candidates are far larger in memory than on disk, so neither may be broadcast.
_MERGE_DECISION = "merge"


def score_candidates(
    records: DataFrame, master: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the fields of complete, cleaned ``records`` with each candidate's ``master_id`` and ``probability``.

    The matcher scores rows with similar names that share a site key: the same house number or street within the
    same zip or city. Exact matches get a probability of 1. Duplicates on either side are scored once.

    Pair counts grow faster than block sizes, so pairs are scored as they are generated and only likely ones are stored.
    """
    probes = _explode_by_site(
        records.select(*FIELDS).distinct().withColumn("id", F.lit(None).cast("bigint"))
    )
    filtered_master = prefilter_by_keys(
        master.withColumn("site", F.explode(_site_keys())), probes, ["site"]
    )
    # Unique rows keep their id; the ids of duplicate rows are looked up after scoring.
    targets = _explode_by_site(
        filtered_master.groupBy(*FIELDS).agg(
            F.expr("if(min(id) = max(id), min(id), NULL) AS id")
        )
    )

    incoming_fields, master_fields = (
        F.array(*[f"{field}_{side}" for field in FIELDS]) for side in (1, 2)
    )
    scored = matcher.score(with_features(_find_similar_name_pairs(probes, targets)))
    scored = compute_once(
        scored,
        {
            "probability": F.when(incoming_fields == master_fields, 1.0).otherwise(
                F.col("probability")
            )
        },
    )
    candidates = checkpoint_as_table(
        scored.filter(F.col("probability") >= CANDIDATE_PROBABILITY)
        .withColumn("copied", F.when(F.isnull("master_id"), master_fields))
        .selectExpr(
            *[f"{field}_1 AS {field}" for field in FIELDS],
            "master_id",
            "probability",
            "copied",
        )
    )
    unresolved = candidates.filter("master_id IS NULL").drop("master_id")
    id_lookup = master.select(
        F.array(*FIELDS).alias("copied"), F.col("id").alias("master_id")
    )
    resolved = unresolved.join(
        prefilter_by_keys(id_lookup, unresolved, ["copied"]).hint(_MERGE_DECISION),
        "copied",
    )
    return (
        candidates.filter("master_id IS NOT NULL").unionByName(resolved).drop("copied")
    )


def load_by_confidence(
    store: MasterStore, feed: DataFrame, rules: RuleSet, matcher: Matcher
) -> None:
    """Route the feed's unprocessed records by match probability and load them in one atomic step.

    A high-confidence match increments the occurrence count of its best candidate. Records without a candidate are
    deduplicated and inserted. The rest go to the ``review`` journal with their candidates, or to ``quarantine``
    if incomplete. The ``matches`` journal records every candidate and decision.
    """
    version = store.begin_step()
    unprocessed = get_unprocessed_records(store, feed, rules)
    if unprocessed.isEmpty():
        return

    scored = score_candidates(
        filter_non_null_records(unprocessed), store.read(), matcher
    )
    best_matches = scored.groupBy(*FIELDS).agg(
        F.expr("min_by(master_id, struct(-probability, master_id)) AS master_id"),
        F.expr("int(100 * max(probability)) AS score"),
        F.expr(
            f"if(max(probability) >= {AUTO_MERGE_PROBABILITY}, 'merge', 'review') AS decision"
        ),
    )
    decision = F.coalesce(
        "decision", F.when(is_complete(), "insert").otherwise("incomplete")
    )
    candidates = scored.join(
        best_matches.withColumnRenamed("master_id", "best_id").hint(_MERGE_DECISION),
        FIELDS,
    )
    routed = skew_safe_join(
        unprocessed, candidates.hint(_MERGE_DECISION), FIELDS, "left"
    )
    routed = checkpoint_as_table(routed.withColumn("decision", decision))
    store.matches.commit(filter_non_null_records(routed), version)
    store.review.commit(routed.filter("decision = 'review'"), version)
    commit_load(
        store, routed.filter("master_id <=> best_id"), ("merge",), "insert", version
    )


def _site_keys(suffix: str = "") -> Column:
    """Build a row's blocking keys: each combination of zip or city with house number or street."""
    address_parts = first_word(f"address{suffix}"), after_first_word(f"address{suffix}")
    keys = [
        F.concat(f"{area}{suffix}", F.lit("|"), part)
        for area in ("zipcode", "city")
        for part in address_parts
    ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _explode_by_site(records: DataFrame) -> DataFrame:
    """Return one row per record and site key, with the trading name as ``text``. Empty names are dropped."""
    named_records = compute_once(records, {"text": trading_name("entity")}).filter(
        "text != ''"
    )
    return checkpoint_as_table(named_records).withColumn(
        "site", F.explode(_site_keys())
    )


def _find_similar_name_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Fuzzy-join probes to targets on trading name, keeping each pair only for its first shared site key."""
    pairs = fuzzy_join(
        probes, targets, ["site"], MIN_NAME_SCORE, by_words=True, stored=True
    )
    field_exprs = [
        f"{side}.{field} AS {field}_{suffix}"
        for suffix, side in enumerate(("left", "right"), 1)
        for field in FIELDS
    ]
    first_shared_key = F.get(F.array_intersect(_site_keys("_1"), _site_keys("_2")), 0)
    return (
        pairs.selectExpr("site", *field_exprs, "right.id AS master_id")
        .filter(F.col("site") == first_shared_key)
        .drop("site")
    )


@job
def learned_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load incoming records into a stored copy of the master, routed by a matcher trained on labelled pairs."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    matcher = load_or_train_matcher(
        tables.master(), tables.read("pair_reviews"), store.folder
    )
    load_by_confidence(store, tables.feed(), tables.rules(), matcher)
    return store.matches.read()
