"""Canonicalize names and addresses in alternating passes, since each can reveal new variants of the other."""

from collections import defaultdict
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import first_word
from orgweave.model import MATCH_THRESHOLD
from orgweave.operators.skew import skew_safe_join, apply_to_small_groups
from orgweave.operators.tile_scans import fuller_forms, fullest_first
from orgweave.operators.tiles import scan_tiles, build_self_join_tiles
from orgweave.runtime import checkpoint, checkpoint_and_count

# A (zip code, city, house number) group with more rows than this is processed with joins instead of in memory.
MAX_TASK_ROWS = 1_000

_HOUSE_KEYS = ["zipcode", "city", "house"]
_PASSES = (("entity", "address"), ("address", "entity"))


def unify_names_and_addresses(rows: DataFrame) -> DataFrame:
    """Return the canonical ``entity`` and ``address`` for each ``id``, and whether either has ``changed``.

    Each name is first replaced with the longest similar name at its location. Each address is then
    replaced with the longest similar address that has the same name, house number, city and zip code.
    The passes repeat until convergence. Neither alters a house number, so each (zip code, city,
    house number) group is independent.
    """
    keyed = rows.select(
        "zipcode",
        "city",
        first_word("address").alias("house"),
        "id",
        "entity",
        "address",
    )
    schema = "id bigint, entity string, address string"
    changes, large_groups = apply_to_small_groups(
        keyed, _HOUSE_KEYS, MAX_TASK_ROWS, _unify_in_memory, schema, min_rows=2
    )
    if large_groups is not None:
        changes = changes.union(_unify_with_joins(large_groups).select(changes.columns))
    return rows.join(
        changes.toDF("id", "new_entity", "new_address"), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(new_entity, entity) AS entity",
        "coalesce(new_address, address) AS address",
        "new_entity IS NOT NULL AS changed",
    )


def _unify_in_memory(rows: list[tuple[int, str, str]]) -> list[tuple[int, str, str]]:
    """Canonicalize one house-number group in memory and return the changed rows."""
    ids, entities, addresses = map(list, zip(*rows))
    previous = None
    while previous != (entities, addresses):
        previous = entities, addresses
        entities = _canonicalize_per_block(entities, addresses)
        addresses = _canonicalize_per_block(addresses, entities)
    return [new for new, old in zip(zip(ids, entities, addresses), rows) if new != old]


def _canonicalize_per_block(texts: list[str], blocks: list[str]) -> list[str]:
    variants_by_block = defaultdict(set)
    for block, text in zip(blocks, texts):
        variants_by_block[block].add(text)
    replacements = {}
    for block, variants in variants_by_block.items():
        if len(variants) > 1:
            ordered = sorted(variants, key=fullest_first)
            for variant_idx, canonical_idx, _ in fuller_forms(
                ordered, len(ordered), MATCH_THRESHOLD
            ):
                replacements[block, ordered[variant_idx]] = ordered[canonical_idx]
    return [replacements.get((block, text), text) for block, text in zip(blocks, texts)]


def _unify_with_joins(rows: DataFrame) -> DataFrame:
    """Canonicalize large groups with joins and return the changed rows.

    A replacement always sorts earlier in `fullest_first` order, so a changed value never reverts to
    its original. A block is rescanned only if one of its rows has changed since its last pass.
    """
    rows = checkpoint(rows.withColumn("changed_at", F.lit(0)))
    for step in count(1):
        field, block_field = _PASSES[(step - 1) % len(_PASSES)]
        block_keys = [*_HOUSE_KEYS, block_field]
        changed_blocks = (
            rows.filter(f"changed_at >= {step - len(_PASSES)}")
            .select(block_keys)
            .distinct()
        )
        items = skew_safe_join(
            rows, changed_blocks, block_keys, "left_semi"
        ).selectExpr(*block_keys, f"-length({field}) AS shortness", f"{field} AS text")
        scan = partial(fuller_forms, min_score=MATCH_THRESHOLD)
        replacements = (
            scan_tiles(
                build_self_join_tiles(checkpoint(items.distinct()), block_keys), scan
            )
            .groupBy(*block_keys, F.col("left.text").alias(field))
            .agg(F.min("right")["text"].alias("fullest"))
        )
        updates = {
            field: F.coalesce("fullest", field),
            "changed_at": F.expr(f"nvl2(fullest, {step}, changed_at)"),
        }
        rows = (
            skew_safe_join(rows, replacements, [*block_keys, field], "left")
            .withColumns(updates)
            .drop("fullest")
        )
        rows, recent_changes = checkpoint_and_count(
            rows, f"changed_at > {step - len(_PASSES)}", step=step
        )
        if not recent_changes:
            return rows.filter("changed_at > 0")
