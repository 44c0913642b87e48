"""Reconcile a full source extract with the master using exact matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import FIELDS, RECORD_COLUMNS, SOURCE_COLUMN, SOURCES
from orgweave.operators.cleaning import (
    clean_and_trim,
    filter_non_null_records,
    null_field_names,
)
from orgweave.operators.columns import total
from orgweave.operators.routing import build_exact_match_upserts
from orgweave.operators.skew import skew_safe_join, prefilter_by_keys
from orgweave.runtime import checkpoint, checkpoint_as_table, new_work_folder
from orgweave.sources.master_store import MasterStore
from orgweave.sources.tables import RAW_COLUMNS, Tables

_NULL_COUNT = " + ".join(f"cast({field} IS NULL AS int)" for field in FIELDS)


def repair(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return the cleaned ``records`` with exactly one null field, imputing it where the master is unambiguous.

    ``donor_values`` counts the distinct values of ``null_column`` among master rows that match on the other
    three fields. ``status`` is ``repaired`` for one value, ``no_match`` for none and ``ambiguous`` for several.
    """
    incomplete = checkpoint(records.filter(f"{_NULL_COUNT} = 1")).withColumn(
        "rest", F.array(*FIELDS)
    )

    def build_donor_expr(field: str) -> str:
        return f"array({', '.join('NULL' if other == field else other for other in FIELDS)}), {field}"

    candidate_values = master.selectExpr(
        f"stack({len(FIELDS)}, {', '.join(map(build_donor_expr, FIELDS))}) AS (rest, value)"
    )
    donors = (
        prefilter_by_keys(candidate_values.filter("value != ''"), incomplete, ["rest"])
        .distinct()
        .groupBy("rest")
        .agg(F.count("*").alias("donor_values"), F.min("value").alias("value"))
    )
    status = "CASE WHEN donor_values = 1 THEN 'repaired' WHEN donor_values > 1 THEN 'ambiguous' ELSE 'no_match' END"
    return skew_safe_join(incomplete, donors, ["rest"], "left").select(
        *[
            F.expr(f"coalesce({field}, if(donor_values = 1, value, NULL)) AS {field}")
            for field in FIELDS
        ],
        SOURCE_COLUMN,
        F.get(null_field_names(), 0).alias("null_column"),
        F.zeroifnull("donor_values").alias("donor_values"),
        F.expr(status).alias("status"),
    )


def load_repairs(store: MasterStore, records: DataFrame, rules: RuleSet) -> None:
    """Upsert the raw ``records`` that `repair` can complete into the store in one atomic step.

    The ``repairs`` journal records each with its imputed field and master id; ``unrepaired`` records the other
    incomplete records with a reason. A batch whose incomplete records were already loaded is skipped.
    """
    version = store.begin_step()
    incomplete = checkpoint_as_table(
        clean_and_trim(records, rules).filter(f"{_NULL_COUNT} > 0")
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*RECORD_COLUMNS))).cast("decimal(38, 0)")
    fingerprint = "{}:{}".format(*incomplete.agg(F.count("*"), F.sum(row_hash)).first())
    if fingerprint in store.inputs("repairs"):
        return

    repair_results = checkpoint_as_table(repair(incomplete, store.read()))
    repaired = repair_results.filter("status = 'repaired'")
    upserts = checkpoint_as_table(
        build_exact_match_upserts(repaired, store, version - 1)
    )
    multi_null_records = incomplete.filter(f"{_NULL_COUNT} > 1").selectExpr(
        *RECORD_COLUMNS, "'several_nulls' AS reason"
    )
    store.unrepaired.commit(
        multi_null_records.union(
            repair_results.filter("status != 'repaired'").select(
                *RECORD_COLUMNS, "status"
            )
        ),
        version,
    )
    store.repairs.commit(
        repaired.join(
            upserts.selectExpr(*RECORD_COLUMNS, "id AS master_id"), RECORD_COLUMNS
        ),
        version,
    )
    store.note_input("repairs", fingerprint, version)
    store.rows.commit(upserts, version)


def trace_to_master(records: DataFrame, master: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each distinct raw row with its count (``copies``) and the ``master_id`` it matches after cleaning.

    Prefers a master row from the same source, then the lowest id.
    """
    raw_counts = records.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    cleaned = clean_and_trim(
        raw_counts.withColumns(
            {name: F.col(field) for name, field in zip(RAW_COLUMNS, FIELDS)}
        ),
        rules,
    )
    min_id_per_source = ", ".join(
        f"{source}, min(id) FILTER (WHERE {SOURCE_COLUMN} = {source})"
        for source in SOURCES
    )
    id_lookup = master.groupBy(*FIELDS).agg(
        F.expr(f"map({min_id_per_source}) AS own_ids"), F.min("id").alias("any_id")
    )
    return skew_safe_join(cleaned, id_lookup, FIELDS, "left").selectExpr(
        SOURCE_COLUMN,
        *RAW_COLUMNS,
        "copies",
        f"coalesce(own_ids[{SOURCE_COLUMN}], any_id) AS master_id",
    )


def compare_with_master(
    records: DataFrame, master: DataFrame, rules: RuleSet
) -> DataFrame:
    """Classify each complete record in the extract or the master as ``added``, ``missing`` or ``confirmed``.

    A single aggregation over the union avoids two aggregations and a full outer join.
    """
    combined = filter_non_null_records(
        clean_and_trim(records, rules).unionByName(master, allowMissingColumns=True)
    )
    status = "CASE WHEN master_id IS NULL THEN 'added' WHEN delivered_rows = 0 THEN 'missing' ELSE 'confirmed' END"
    return (
        combined.groupBy(*RECORD_COLUMNS)
        .agg(
            F.expr("count_if(id IS NULL) AS delivered_rows"),
            F.min("id").alias("master_id"),
            total("count_occurrences").alias("master_occurrences"),
        )
        .withColumn("status", F.expr(status))
    )


@job
def repair_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a record's single null field from master rows that match it exactly on the other three."""
    tables = Tables(spark, data_dir)
    return repair(clean_and_trim(tables.sources(), tables.rules()), tables.master())


@job
def load_repaired_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute single null fields from the master and load the repaired records into a stored copy of it."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    load_repairs(store, tables.sources(), tables.rules())
    return store.read()


@job
def source_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw source row to its master id, so that the source systems can adopt the master's keys."""
    tables = Tables(spark, data_dir)
    return trace_to_master(
        tables.sources(spread=False), tables.master(), tables.rules()
    )


@job
def master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a full extract against the master, reporting records as added, confirmed or missing from the sources."""
    tables = Tables(spark, data_dir)
    return compare_with_master(tables.sources(), tables.master(), tables.rules())
