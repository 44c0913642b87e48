"""Line de-duplication by a log-template tree, after Drain (He et al., 2017), in built-in functions only.

Tokens that hold a digit are masked. A line then descends a tree of fixed depth: by its number of tokens, then
by its leading tokens, to a leaf. The rest of the line is cut into at most twelve fields, which in a short line
are its single tokens. Lines of a leaf that agree on enough fields share a template, and the fields on which
they differ become wildcards.

Drain compares a line with every template of its leaf, in order of arrival. Here the tree grows on below the leaf.
If a template may have k wildcards, the fields are dealt into k + 1 parts, with a branch for each value of each
part. One part is free of wildcards, so all lines of a template meet in some branch. A branch whose lines differ in
at most k fields is a template; in any other, a value that too few lines have can only be a wildcard. Lines with more
than k such fields leave. If the rest still differ too much, each tries the ways to fill up its rare fields to k
wildcards. That finds every template however crowded its leaf is, in three steps, and does not depend on order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.llm.columns import count_matches, count_words, let, split_words
from orgweave.runtime import checkpoint_as_table

WILDCARD = "<*>"
LEADING_TOKENS = 2
MAX_FIELDS = 12

# What is joined to all lines or texts grows with the corpus, so it is never broadcast. Its keys are unique
# and its rows narrow, so a hash join per partition is safe, and spares the large side a sort.
_JOIN_HINT = "shuffle_hash"
_NUMERIC_TOKEN_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_NUMBER_PATTERN = (
    r"(?<!\S)[-+−(\p{Sc}]*+[.,]?[0-9][0-9.,]*+(?:[eE][-+]?[0-9]++)?[^\s0-9]*+(?!\S)"
)
_WORD_TOKEN_PATTERN = r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
# A time of day, a date, or the seconds or milliseconds since 1970 at the start of a line.
_TIMESTAMP_PATTERN = r"\d:\d\d|\d([-/.])\d\d?\1\d|^\W*+1\d{9}(?:\d{3})?\b"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_similarity: float = 0.7,
    passage_tokens: int = 30,
) -> DataFrame:
    """Remove from each ``text`` the lines whose template occurs in at least ``min_documents`` different texts.

    A template has ``min_similarity`` of its tokens in constant fields, and a line counts for every template that
    it fits. A line of ``passage_tokens`` or more is content rather than boilerplate: it recurs as soon as two
    different texts share it, and the text with the lowest ``doc_id`` keeps it. ``dropped_templates`` lists the
    broadest template of each removed line, in order.

    Exact copies of a text, repeated rows included, count once and stay equal, so that document de-duplication still
    finds them. Every row is returned. Blank lines stay, a null text stays null, a text that loses every line becomes
    empty, and an empty table stays empty. A null ``doc_id`` ranks last, and texts with one id rank by their hash.
    Lines and texts of any length are compared whole, and only their hashes are shuffled until the final join.
    Input columns named like a result are replaced, and all others pass through.
    """
    is_passage = F.col("n_tokens") >= passage_tokens
    min_texts = F.when(is_passage, min(2, min_documents)).otherwise(min_documents)
    lines = checkpoint_as_table(_parse_lines(docs)).withColumns(
        {"max_wildcards": _max_wildcards(min_similarity), "min_texts": min_texts}
    )
    candidates = checkpoint_as_table(
        lines.join(_find_candidate_shapes(lines).hint(_JOIN_HINT), "shape")
    )
    recurring = checkpoint_as_table(_find_recurring_shapes(candidates, min_documents))
    is_original = is_passage & (F.col("text_hash") == F.col("first_text"))
    removals = checkpoint_as_table(
        candidates.join(recurring.hint(_JOIN_HINT), "shape")
        .filter(~is_original)
        .groupBy(F.xxhash64("doc_id", "text_hash").alias("row_key"))
        .agg(
            F.sort_array(F.collect_set(F.struct("line_no", "wildcards"))).alias(
                "removed"
            )
        )
    )
    return _remove_lines(docs, removals.hint(_JOIN_HINT))


def _tokenize_line(line: Column) -> Column:
    """The line's tokens with the numeric ones masked, unless it is a row of figures, whose numbers are its content.

    Such a row is mostly numeric, and either has no word or consists mostly of plain figures without a timestamp.
    """

    def mostly(pattern: str) -> Column:
        return 2 * count_matches(line, pattern) > count_words(line)

    is_figures = mostly(_NUMERIC_TOKEN_PATTERN) & (
        ~line.rlike(_WORD_TOKEN_PATTERN)
        | mostly(_NUMBER_PATTERN) & ~line.rlike(_TIMESTAMP_PATTERN)
    )
    is_masked = line.rlike("[0-9]") & ~is_figures
    return split_words(
        F.when(
            is_masked, F.regexp_replace(line, _NUMERIC_TOKEN_PATTERN, WILDCARD)
        ).otherwise(line)
    )


def _array_chunk(
    items: Column, number: Column, parts: Column | int, skipped: int = 0
) -> Column:
    """One of ``parts`` nearly equal parts of an array, numbered from 0, after ``skipped`` items."""
    start, end = (
        ((number + step).cast("long") * (F.size(items) - skipped) / parts).cast("int")
        for step in (0, 1)
    )
    return F.slice(items, skipped + start + 1, end - start)


def _field_count(tokens: Column) -> Column:
    return F.least(F.size(tokens) - LEADING_TOKENS, F.lit(MAX_FIELDS))


def _parse_lines(docs: DataFrame) -> DataFrame:
    """One row of hashes for each line with a token: its whole ``shape``, its ``leaf`` and its ``fields``."""

    def parsed(tokens: Column) -> Column:
        count = _field_count(tokens)
        fields = F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda field: F.hash(_array_chunk(tokens, field, count, LEADING_TOKENS)),
        )
        return F.struct(
            F.size(tokens).alias("n_tokens"),
            F.xxhash64(F.array_join(tokens, " ")).alias("shape"),
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS)).alias(
                "leaf"
            ),
            F.when(count > 0, fields).alias("fields"),
        )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    hashes = F.inline(F.transform(F.array(_tokenize_line(F.col("line"))), parsed))
    return lines.select("doc_id", "text_hash", "line_no", hashes).filter("n_tokens > 0")


def _max_wildcards(min_similarity: float) -> Column:
    """How many of a line's fields may vary within a template."""
    tokens_per_field = (F.col("n_tokens") - LEADING_TOKENS) / F.size("fields")
    # The margin keeps a similarity of exactly ``min_similarity`` from being lost to rounding.
    allowed = F.floor(
        (1 - min_similarity) * F.col("n_tokens") / tokens_per_field + 1e-9
    )
    return F.when(F.col("fields").isNotNull(), allowed).otherwise(0).cast("int")


def _leaf_branches() -> Column:
    """The branches that a line takes from its leaf. A line too short to have fields is a branch of its own."""
    keys = F.transform(
        F.sequence(F.lit(0), "max_wildcards"),
        lambda part: F.xxhash64(
            "leaf",
            part,
            _array_chunk(F.col("fields"), part, F.col("max_wildcards") + 1),
        ),
    )
    return F.when(F.col("fields").isNotNull(), keys).otherwise(F.array("shape"))


def _flag_rare_fields(lines: DataFrame, min_documents: int) -> DataFrame:
    """Witnesses with a bit in ``rare`` for each field whose value too few of their leaf have for it to be constant."""
    distinct = lines.select("shape", "text_hash", "leaf", "fields").distinct()
    values = distinct.select(
        "shape", "leaf", F.posexplode("fields").alias("at", "value")
    )
    same_value = Window.partitionBy("leaf", "at", "value")
    rare = (
        values.withColumn("place", F.row_number().over(same_value.orderBy("shape")))
        .filter(F.col("place") <= min_documents)
        .withColumn("holders", F.count("*").over(same_value))
        .filter(F.col("holders") < min_documents)
        .groupBy("shape")
        .agg(F.expr("bit_or(shiftleft(1, at)) AS rare"))
    )
    return lines.join(rare.hint(_JOIN_HINT), "shape", "left").fillna(0, "rare")


def _explode_candidate_templates(lines: DataFrame) -> DataFrame:
    """Lines in a ``branch`` for each full choice of wildcards among the ``varying`` fields that covers the ``rare``."""
    chosen = F.col("chosen")
    choices = F.broadcast(lines.sparkSession.range(1 << MAX_FIELDS).toDF("chosen"))
    fits = F.expr(
        "bit_count(chosen) = max_wildcards AND chosen & rare = rare AND chosen & varying = chosen"
    )
    held = F.transform(
        "fields",
        lambda field, at: F.when(F.getbit(chosen, at) == 0, field).otherwise(0),
    )
    return lines.join(choices, fits).withColumn(
        "branch", F.xxhash64("leaf", chosen, held)
    )


def _find_candidate_shapes(lines: DataFrame) -> DataFrame:
    """Each ``shape`` that takes a branch with enough lines for a template. No other can recur."""
    branches = lines.select(
        "shape", "min_texts", F.explode(_leaf_branches()).alias("branch")
    )
    counted = branches.groupBy("branch", "min_texts").agg(F.count("*").alias("lines"))
    busy = checkpoint_as_table(counted.filter("lines >= min_texts").select("branch"))
    return checkpoint_as_table(
        branches.join(busy.hint(_JOIN_HINT), "branch").select("shape").distinct()
    )


def _select_first_occurrences(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Each shape in its first ``min_documents`` texts, which settle whether a template recurs and who has it first."""
    holders = candidates.groupBy(
        "shape", "leaf", "fields", "max_wildcards", "min_texts", "text_hash"
    ).agg(
        F.struct(
            F.isnull(F.min("doc_id")).alias("no_id"),
            F.min("doc_id").alias("doc_id"),
            "text_hash",
        ).alias("holder")
    )
    place = F.row_number().over(Window.partitionBy("shape").orderBy("holder"))
    return (
        holders.withColumn("place", place)
        .filter(F.col("place") <= min_documents)
        .drop("place")
    )


def _find_recurring_shapes(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Each ``shape`` that fits recurring templates, with their ``first_text`` and the broadest one's ``wildcards``."""
    witnesses = _select_first_occurrences(candidates, min_documents)
    fields = [F.get("fields", at) for at in range(MAX_FIELDS)]
    differing = sum(
        F.when(F.min(field) != F.max(field), 1 << at).otherwise(0)
        for at, field in enumerate(fields)
    )
    is_template = F.bit_count("wildcards") <= F.col("max_wildcards")
    is_busy = F.col("texts") >= F.when(
        F.col("wildcards") == 0, F.col("min_texts")
    ).otherwise(min_documents)

    def in_busy_branches(lines: DataFrame, *kept: str) -> DataFrame:
        members = checkpoint_as_table(lines.select(*witnesses.columns, *kept, "branch"))
        branches = members.groupBy("branch", "min_texts").agg(
            F.count_distinct("text_hash").alias("texts"),
            F.min("holder").alias("first"),
            differing.alias("wildcards"),
        )
        busy = branches.filter(is_busy).drop("min_texts")
        return checkpoint_as_table(members.join(busy.hint(_JOIN_HINT), "branch"))

    # Each shape is also a branch of its own, so exact repeats count whatever else is near them.
    first_branches = F.explode(F.array_union(_leaf_branches(), F.array("shape")))
    levels = [in_busy_branches(witnesses.withColumn("branch", first_branches))]
    if not (mixed := levels[-1].filter(~is_template)).isEmpty():
        hopeful = _flag_rare_fields(mixed, min_documents).filter(
            F.bit_count("rare") <= F.col("max_wildcards")
        )
        levels.append(in_busy_branches(hopeful, "rare"))
        if not (mixed := levels[-1].filter(~is_template)).isEmpty():
            unsettled = mixed.groupBy(*witnesses.columns, "rare").agg(
                F.bit_or("wildcards").alias("varying")
            )
            levels.append(in_busy_branches(_explode_candidate_templates(unsettled)))
    fitting = reduce(DataFrame.union, [level.drop("rare") for level in levels]).filter(
        is_template
    )
    return fitting.groupBy("shape").agg(
        F.min("first")["text_hash"].alias("first_text"),
        F.max(F.struct("texts", "wildcards"))["wildcards"].alias("wildcards"),
    )


def _render_template(line: Column, wildcards: Column) -> Column:
    """The line with a wildcard for each token that is masked or lies in a field whose bit is set."""

    def generalised(tokens: Column) -> Column:
        def shown(token: Column, at: Column) -> Column:
            place = (at - LEADING_TOKENS + 1).cast("long")
            field = (
                (place * _field_count(tokens) - 1) / (F.size(tokens) - LEADING_TOKENS)
            ).cast("int")
            return (
                F.when(place <= 0, token)
                .when(F.getbit(wildcards, field) == 1, WILDCARD)
                .otherwise(token)
            )

        return F.array_join(
            F.when(wildcards == 0, tokens).otherwise(F.transform(tokens, shown)), " "
        )

    return let(_tokenize_line(line), generalised)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    text, removed = docs["text"], removals["removed"]

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
        )
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    def templates(lines: Column) -> Column:
        return F.transform(
            removed,
            lambda line: _render_template(lines[line["line_no"]], line["wildcards"]),
        )

    lines = F.split(text, "\n")
    is_whole = removed.isNull()
    results = {
        "text": F.when(is_whole, text).otherwise(let(lines, remaining)),
        "dropped_templates": F.when(is_whole, F.array()).otherwise(
            let(lines, templates)
        ),
    }
    joined = docs.join(
        removals,
        F.xxhash64(docs["doc_id"], F.xxhash64(text)) == removals["row_key"],
        "left",
    )
    return joined.withColumns(results).drop(removals["row_key"], removed)
