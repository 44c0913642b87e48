"""A lossless build that resolves the sources directly into one record per organisation."""

from pyspark.sql import DataFrame, SparkSession

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import RECORD_COLUMNS
from orgweave.operators.cleaning import clean_and_trim
from orgweave.operators.record_classes import count_copies
from orgweave.plans.building.records import identify
from orgweave.plans.clustering.clusters import write_golden_records
from orgweave.runtime import new_work_folder
from orgweave.sources.files import write_table
from orgweave.sources.tables import Tables


def build_organisations(records: DataFrame, rules: RuleSet, folder: str) -> DataFrame:
    """Clean raw records, assign ids, cluster them and return the golden record of each cluster.

    Unlike the master build, this compares all names at a location, matches across sources and counts every
    complete row exactly once. The ``records``, ``members`` and ``golden`` tables are written to ``folder``.
    """
    records_with_ids = identify(count_copies(clean_and_trim(records, rules)))
    master = write_table(
        records_with_ids.selectExpr(
            "id", *RECORD_COLUMNS, "copies AS count_occurrences"
        ),
        f"{folder}/records",
    )
    return write_golden_records(master, folder)


@job
def resolve_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resolve both sources into one golden record per organisation, without dropping any complete row."""
    tables = Tables(spark, data_dir)
    return build_organisations(
        tables.sources(), tables.rules(), folder or new_work_folder(spark)
    )
