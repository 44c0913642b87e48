"""Train a match model on manually labelled pairs and use it to cluster the master."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.text import first_word, trading_name, words
from orgweave.model import FIELDS
from orgweave.operators.cleaning import filter_non_null_records
from orgweave.operators.components import connected_components, map_to_components
from orgweave.operators.fuzzy_join import fuzzy_self_join
from orgweave.operators.pair_features import with_features
from orgweave.operators.record_links import deduplicate_records, with_node_id
from orgweave.operators.skew import skew_safe_join
from orgweave.operators.verdicts import labelled_pairs, with_both_rows
from orgweave.runtime import (
    checkpoint,
    checkpoint_as_table,
    checkpoint_and_count,
    repartition_evenly,
    new_work_folder,
)
from orgweave.sources.files import list_committed_folders
from orgweave.sources.tables import Tables

# One in this many labelled pairs is held out from training for model evaluation.
HOLDOUT_MODULUS = 5

# A single false positive merges two whole clusters, so the link threshold is above 0.5.
LINK_PROBABILITY = 0.6

_RANDOM_FOREST_PARAMS = {
    "numTrees": 24,
    "maxDepth": 6,
    "minInstancesPerNode": 3,
    "seed": 1,
}
_EXAMPLES_PER_TASK = 100_000
_SITE_KEYS = ["area", "house"]


@dataclass(frozen=True)
class Matcher:
    """A random forest over `with_features`, where each leaf predicts the match rate of its training examples.

    With no labelled examples, ``forest`` is None and every pair scores 0.5.
    """

    forest: RandomForestRegressionModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> "Matcher":
        """Train a matcher on rows with ``features`` and ``is_match``.

        Duplicate examples collapse into one weighted row. Partitioning and sort order depend only on row
        content and count, so training is deterministic regardless of input order or cluster configuration.
        """
        weighted = examples.groupBy(
            "features", F.col("is_match").cast("double").alias("label")
        ).count()
        weighted, row_count = checkpoint_and_count(weighted)
        if row_count == 0:
            return cls(None)
        partitioned = weighted.repartition(
            row_count // _EXAMPLES_PER_TASK + 1, "features"
        )
        training_data = checkpoint(
            partitioned.sortWithinPartitions("features", "label")
        )
        estimator = RandomForestRegressor(
            featuresCol="vector",
            weightCol="count",
            predictionCol="probability",
            **_RANDOM_FOREST_PARAMS,
        )
        return cls(
            estimator.fit(
                training_data.withColumn("vector", array_to_vector("features"))
            )
        )

    @classmethod
    def load(cls, path: str) -> "Matcher":
        """Load a matcher written by `save`."""
        return cls(RandomForestRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the forest, if there is one, overwriting any existing model at ``path``."""
        if self.forest is not None:
            self.forest.write().overwrite().save(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` that each pair is the same organisation, predicted from its ``features``."""
        if self.forest is None:
            return pairs.withColumn("probability", F.lit(0.5))
        return self.forest.transform(
            pairs.withColumn("vector", array_to_vector("features"))
        ).drop("vector")


def is_held_out() -> Column:
    """Return whether a pair is in the holdout set, i.e. its ids sum to a multiple of `HOLDOUT_MODULUS`."""
    return F.expr(
        f"(id_1 % {HOLDOUT_MODULUS} + id_2 % {HOLDOUT_MODULUS}) % {HOLDOUT_MODULUS} = 0"
    )


def featurize_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute ``features`` from both rows' fields and checkpoint them with the pair ids and ``extra_columns``."""
    return checkpoint(
        with_features(repartition_evenly(pairs)).select(
            "id_1", "id_2", *extra_columns, "features"
        )
    )


def load_or_train_matcher(
    master: DataFrame, reviews: DataFrame, folder: str
) -> Matcher:
    """Load the matcher saved under ``folder``, or train and save one if none exists."""
    path = f"{folder}/matcher"
    # The model's "data" folder is written last, so it marks a complete save.
    if list_committed_folders(master.sparkSession, path, "data"):
        return Matcher.load(path)
    matcher = Matcher.train(
        featurize_pairs(
            labelled_pairs(master, reviews.filter(~is_held_out())), "is_match"
        )
    )
    matcher.save(path)
    return matcher


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate id pairs for scoring, blocking on house number plus either zip or city.

    Within a block, each record is paired with its name's representative (the lowest id). Representatives are
    paired if their names are similar, and with the shortest name that starts with each of their words.
    """
    keyed_records = records.filter("entity IS NOT NULL").select(
        "id",
        "entity",
        first_word("address").alias("house"),
        F.explode(F.array("zipcode", "city")).alias("area"),
    )
    names = checkpoint(
        keyed_records.dropna()
        .groupBy(*_SITE_KEYS, "entity")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("records"),
            trading_name("entity").alias("text"),
        )
    )
    same_name_pairs = skew_safe_join(
        keyed_records, names.filter("records > 1"), [*_SITE_KEYS, "entity"]
    ).select("first_id", "id")

    representatives = names.filter("text != ''").selectExpr(
        *_SITE_KEYS, "first_id AS id", "text"
    )
    similar_name_pairs = fuzzy_self_join(representatives, _SITE_KEYS).select(
        "left.id", "right.id"
    )

    shortest_by_first_word = representatives.groupBy(
        *_SITE_KEYS, first_word("text").alias("word")
    ).agg(F.expr("min_by(id, struct(length(text), id)) AS leader_id"))
    tokens = representatives.select(
        *_SITE_KEYS, "id", F.explode(words("text")).alias("word")
    )
    shared_word_pairs = skew_safe_join(
        tokens, shortest_by_first_word, [*_SITE_KEYS, "word"]
    ).select("leader_id", "id")

    pairs = (
        same_name_pairs.union(similar_name_pairs)
        .union(shared_word_pairs)
        .toDF("one", "other")
        .filter("one != other")
    )
    return pairs.selectExpr(
        "least(one, other) AS id_1", "greatest(one, other) AS id_2"
    ).distinct()


def cluster_with_matcher(master: DataFrame, matcher: Matcher) -> DataFrame:
    """Assign each master row a ``cluster_id``: the lowest id connected to it by exact or predicted matches."""
    nodes = checkpoint(
        with_node_id(
            master.select("id", *FIELDS),
            deduplicate_records(filter_non_null_records(master)),
        )
    )
    records = nodes.filter("id = node")
    candidates = featurize_pairs(
        with_both_rows(checkpoint_as_table(generate_candidate_pairs(records)), records),
        "zipcode_1",
    )
    edges = matcher.score(candidates).filter(f"probability >= {LINK_PROBABILITY}")
    components = connected_components(edges, near=["zipcode_1"])
    return map_to_components(
        nodes.selectExpr("id", "node AS cluster_id"), "cluster_id", components
    )


@job
def learn_match_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a match model on manually labelled pairs, save it and score the holdout set."""
    tables = Tables(spark, data_dir)
    examples = featurize_pairs(
        labelled_pairs(tables.master(), tables.read("pair_reviews")), "is_match"
    )
    matcher = Matcher.train(examples.filter(~is_held_out()))
    matcher.save(f"{folder or new_work_folder(spark)}/matcher")
    return matcher.score(examples.filter(is_held_out())).drop("features")


@job
def learned_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the whole master with a matcher trained on labelled pairs instead of a fixed threshold.

    Reuses the matcher saved in ``folder`` by an earlier job, or trains one and saves it there.
    """
    tables = Tables(spark, data_dir)
    matcher = load_or_train_matcher(
        tables.master(), tables.read("pair_reviews"), folder or new_work_folder(spark)
    )
    return cluster_with_matcher(tables.master(), matcher)
