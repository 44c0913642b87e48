"""Mix sources to target weights when a document may belong to several sources.

Documents are aggregated by membership pattern, i.e. their combination of sources. A minimum-cost flow allocates the
patterns' words to the source quotas. The cost per word rises with each additional pass over a pattern, so no text is
repeated while a substitute is still unused. Each pattern's allocation is then sampled as full passes over its
documents, followed by a partial pass in seeded order.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.llm.columns import count_words, text_or_empty
from orgweave.llm.flow import FlowNetwork
from orgweave.llm.totals import with_prefix_sum
from orgweave.runtime import checkpoint_as_table, create_local_df

# The flow is solved on the driver and its result is broadcast, so inputs with more patterns are rejected.
MAX_PATTERNS = 200_000
# Number of times the cost per word increases during one pass over a pattern.
COST_STEPS_PER_PASS = 4
# Number of documents considered for filling the gap once the next document would exceed a quota.
GAP_CANDIDATES = 256

Source = str | None
SourceCombination = tuple[Source, ...]


@dataclass(frozen=True)
class MixResult:
    """Output of `mix_sources`. ``targets`` has one row per ``source``, with ``source_size`` and ``target`` in words.

    ``selection`` has one row per input row: ``doc_id``, ``size``, ``sources``, the source each of its ``copies`` is
    attributed to, and the number of words ``taken``. ``documents`` holds the input rows, once per selected copy.
    """

    targets: DataFrame
    selection: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    memberships: Column,
    weight_fn: Callable[[list[Source]], Iterable[float]],
    budget: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents, each at most ``max_passes`` times, totalling ``budget`` times the corpus word count.

    ``memberships`` is the array of a document's sources. ``weight_fn`` takes all sources, sorted by code point with
    null last, and returns their weights; `compute_capped_targets` converts these to word counts. Each pattern meets
    its allocation to within half a document. Sources that overlap too much to meet all targets get what is available.

    Null is a valid source, but a document with a null or empty array has no source and is never selected. Neither is
    a text that is null or has no words. Duplicate rows each count and are selected equally often. Empty input gives an
    empty mix. The result depends only on the rows and ``seed``, not on row order or partitioning.
    Texts are counted without truncation, and extra columns of any name pass through to ``documents``.
    """
    spark = docs.sparkSession
    sources = F.array_sort(
        F.array_distinct(F.coalesce(memberships.cast("array<string>"), F.array()))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text", F.to_json(sources))
    doc_sizes = checkpoint_as_table(
        docs.select(
            "doc_id",
            count_words(text_or_empty()).alias("size"),
            sources.alias("sources"),
            sample_key.alias("draw"),
        )
    )
    units = doc_sizes.groupBy(F.to_json("sources").alias("pattern"), "draw").agg(
        F.sum("size").alias("words")
    )
    stats = (
        doc_sizes.groupBy(F.to_json("sources"))
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(stats) > MAX_PATTERNS:
        raise ValueError(
            f"A mix takes at most {MAX_PATTERNS} different combinations of sources."
        )
    pattern_sizes = {tuple(json.loads(key)): words for key, words, _ in sorted(stats)}

    source_sizes = Counter()
    for pattern, words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, words))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    targets = compute_capped_targets(
        source_sizes,
        dict(zip(names, weight_fn(names))),
        budget * sum(pattern_sizes.values()),
        max_passes,
    )
    flows = allocate_words(
        pattern_sizes, {name: round(targets[name]) for name in names}, max_passes
    )

    allocations = [
        (
            key,
            words,
            math.isqrt(rows),
            *divmod(sum(flow.values()), words),
            list(flow),
            list(accumulate(flow.values())),
        )
        for (key, words, rows), flow in zip(sorted(stats), flows.values())
        if flow
    ]
    schema = "pattern string, pattern_words long, parts long, passes int, rest long, owners array<string>"
    sampled = checkpoint_as_table(
        _sample_documents(
            units, create_local_df(spark, allocations, f"{schema}, ends array<long>")
        )
    )
    copies = F.coalesce("copies", F.array())
    selection = doc_sizes.join(sampled, "draw", "left").select(
        "doc_id",
        "size",
        "sources",
        copies.alias("copies"),
        (F.size(copies) * F.col("size")).alias("taken"),
    )
    keyed_rows = docs.select(F.struct("*").alias("row"), sample_key.alias("draw"))
    documents = (
        keyed_rows.join(sampled, "draw")
        .select("row", F.explode("copies"))
        .select("row.*")
    )
    summary = [(name, source_sizes[name], float(targets[name])) for name in names]
    return MixResult(
        create_local_df(
            spark, summary, "source string, source_size long, target double"
        ),
        selection,
        documents,
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    word_budget: float,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Split ``word_budget`` by weight, capping sources at ``max_passes`` times their size and reallocating excess."""
    positive_weights = {
        name: Fraction(weight) for name, weight in weights.items() if weight > 0
    }
    words_left = Fraction(word_budget)
    weight_left = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            Fraction(max_passes * sizes[name]),
            words_left * positive_weights[name] / weight_left,
        )
        words_left -= targets[name]
        weight_left -= positive_weights[name]
    return targets


def allocate_words(
    pattern_sizes: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> dict[SourceCombination, dict[Source, int]]:
    """Allocate each pattern's words to its sources using a maximum flow with minimum repetition cost.

    Only arcs into patterns have a cost, so a path's cost is that of its first arc. Raising these capacities in
    steps, cheapest first, and saturating after each step is therefore the successive shortest path algorithm.
    """
    supply, sink = 0, 1
    nodes = {name: node for node, name in enumerate(quotas, 2)}
    network = FlowNetwork(2 + len(quotas) + len(pattern_sizes))
    for name, quota in quotas.items():
        network.connect(nodes[name], sink, quota)
    in_arcs, out_arcs = {}, {}
    for node, (pattern, words) in enumerate(pattern_sizes.items(), 2 + len(quotas)):
        in_arcs[pattern] = network.connect(supply, node, 0)
        out_arcs[pattern] = {
            name: network.connect(node, nodes[name], max_passes * words)
            for name in pattern
        }
    for step in range(1, max_passes * COST_STEPS_PER_PASS + 1):
        for pattern, words in pattern_sizes.items():
            network.widen(in_arcs[pattern], words * step // COST_STEPS_PER_PASS)
        network.saturate(supply, sink)
    return {
        pattern: {
            name: network.flow(arc) for name, arc in arcs.items() if network.flow(arc)
        }
        for pattern, arcs in out_arcs.items()
    }


def _sample_documents(units: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each selected sample key (``draw``) with the sources its ``copies`` are attributed to.

    A pattern's documents are ordered by sample key and given cumulative word offsets across passes. Its ``owners``
    get consecutive offset ranges, bounded by ``ends``, and a copy goes to the source whose range contains its midpoint.
    """
    allocations = F.broadcast(allocations)
    bucket = F.floor(F.col("draw") / 2.0**64 * F.col("parts"))
    eligible = units.filter("words > 0").join(
        allocations.select("pattern", "parts", "rest"), "pattern"
    )
    with_offsets = with_prefix_sum(eligible, "pattern", bucket, "draw", F.col("words"))
    with_offsets = checkpoint_as_table(
        with_offsets.withColumn("fits", F.expr("before + words <= rest"))
    )

    def assign_source(_: Column, pass_no: Column) -> Column:
        midpoint = (
            pass_no * F.col("pattern_words") + F.col("before") + F.col("words") / 2
        )
        source_idx = F.size(F.filter("ends", lambda end: end < midpoint))
        return F.col("owners")[F.least(source_idx, F.size("owners") - 1)]

    num_copies = F.col("passes") + (
        F.col("fits") | F.col("fills_gap").isNotNull()
    ).cast("int")
    return (
        with_offsets.join(_select_top_up_documents(with_offsets), "draw", "left")
        .join(allocations.drop("parts", "rest"), "pattern")
        .filter(num_copies > 0)
        .select(
            "draw",
            F.transform(F.array_repeat(F.lit(0), num_copies), assign_source).alias(
                "copies"
            ),
        )
    )


def _select_top_up_documents(with_offsets: DataFrame) -> DataFrame:
    """Greedily bring a partial pass closer to its quota with documents that fit, then at most one that overshoots."""

    def make_greedy_step(factor: int, slack: int) -> Callable[[Column, Column], Column]:
        def step(acc: Column, unit: Column) -> Column:
            should_add = (
                unit["words"] < factor * acc["gap"] + slack
            ) & ~F.array_contains(acc["draws"], unit["draw"])
            updated = make_state(
                acc["gap"] - unit["words"], F.array_append(acc["draws"], unit["draw"])
            )
            return F.when(should_add, updated).otherwise(acc)

        return step

    def make_state(gap: Column, sample_keys: Column) -> Column:
        return F.struct(gap.alias("gap"), sample_keys.alias("draws"))

    initial = make_state(F.col("gap"), F.array().cast("array<long>"))
    final_state = F.aggregate(
        "units",
        F.aggregate("units", initial, make_greedy_step(1, 1)),
        make_greedy_step(2, 0),
    )
    return (
        with_offsets.filter("NOT fits")
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("pattern").orderBy("draw"))
        )
        .filter(F.col("turn") <= GAP_CANDIDATES)
        .groupBy("pattern")
        .agg(
            F.expr("max(rest - before) AS gap"),
            F.expr("sort_array(collect_list(struct(draw, words))) AS units"),
        )
        .select(
            F.explode(final_state["draws"]).alias("draw"),
            F.lit(True).alias("fills_gap"),
        )
    )
