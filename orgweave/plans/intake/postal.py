"""City and zip code corrections validated against the postal directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.text import normalize_zipcode, plain_text
from orgweave.operators.columns import compute_once
from orgweave.sources.tables import Tables

MAX_TYPOS = 2


def suggest_postal_repairs(records: DataFrame, zip_directory: DataFrame) -> DataFrame:
    """Return each raw city and zip not found in the directory, with its ``row_count`` and first valid ``repair``.

    In priority order, the repairs are ``swapped`` fields; the ``leading_digits`` of a zip such as 777.0, which
    cleaning would turn into 07770; a ``city_typo``; or ``none``. ``city`` and ``zipcode`` come from the directory.
    """
    raw_counts = records.groupBy(
        F.col("city").alias("raw_city"), F.col("zipcode").alias("raw_zip")
    ).count()
    normalized = compute_once(
        raw_counts,
        {"plain_city": plain_text("raw_city"), "plain_zip": plain_text("raw_zip")},
    ).dropna()
    candidates = normalized.withColumn(
        "digits", F.regexp_substr("raw_zip", F.lit(r"\d+"))
    ).selectExpr(
        *raw_counts.columns,
        f"""stack(4,
            0, 'not_needed', plain_city, plain_zip, 0,
            1, 'swapped', plain_zip, plain_city, 0,
            2, 'leading_digits', plain_city, digits, 0,
            3, 'city_typo', plain_city, digits, {MAX_TYPOS}
        ) AS (preference, repair, read_city, read_zip, typos)""",
    )
    city_matches = "exists(array_append(other_cities, city), name -> levenshtein(name, read_city, typos) >= 0)"
    return (
        candidates.withColumn("zipcode", normalize_zipcode("read_zip"))
        .join(zip_directory, "zipcode", "left")
        .groupBy("raw_city", "raw_zip", F.col("count").alias("row_count"))
        .agg(
            F.expr(
                f"min(if({city_matches}, struct(preference, repair, city, zipcode), NULL)) AS best"
            )
        )
        .withColumn("repair", F.coalesce("best.repair", F.lit("none")))
        .filter("repair != 'not_needed'")
        .select(
            "raw_city", "raw_zip", "row_count", "repair", "best.city", "best.zipcode"
        )
    )


@job
def repair_postal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for city and zip values that were swapped, stored as a number or mistyped."""
    tables = Tables(spark, data_dir)
    return suggest_postal_repairs(tables.sources(spread=False), tables.zip_directory())
