"""Tests for removing lines that match recurring templates. The posts and log lines are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from orgweave.llm import line_templates
from orgweave.llm.line_templates import drop_template_lines
from orgweave.llm.queries import read_table, texts_without_templates
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_sentence,
    with_colliding_columns,
    split_words,
)
from tests.support import as_tuples, assert_same_rows, sample_dir
from tests.traffic import tables_stored_by


def run_drop_template_lines(spark, texts) -> list[tuple]:
    return as_tuples(
        drop_template_lines(documents(spark, texts))
        .orderBy("doc_id")
        .select("text", "dropped_templates")
    )


def test_numeric_and_text_fields_become_wildcards(spark):
    rng = random.Random(1)
    bodies = [
        random_sentence(rng, 9) + "\n\n" + random_sentence(rng, 40) for _ in range(30)
    ]
    texts = [
        f"Posted by {body.split()[1]} in {body.split()[2]} on 2024-01-{i} with thanks\n{body}\n  Page {i} of\t30"
        for i, body in enumerate(bodies)
    ]
    templates = ["Posted by <*> in <*> on <*> with thanks", "Page <*> of <*>"]
    assert run_drop_template_lines(spark, texts) == [
        (body, templates) for body in bodies
    ]


def test_finds_multiple_templates_in_leaf_with_unrelated_lines(spark):
    rng = random.Random(2)
    names = ["ada", "bea", "cem", "dov"]
    unrelated = [f"The job {random_sentence(rng, 5)}" for _ in range(20)]
    texts = [*(f"The job was started today by {name}" for name in names), *unrelated]
    texts += [f"The job of {name} has now failed" for name in names]
    assert run_drop_template_lines(spark, texts) == [
        *[("", ["The job was started today by <*>"])] * 4,
        *[(line, []) for line in unrelated],
        *[("", ["The job of <*> has now failed"])] * 4,
    ]


def test_finds_both_templates_with_common_suffix(spark):
    words = iter(random_sentence(random.Random(5), 41).split())
    formats = [
        "Posted by {} in {} on the blog",
        "Posted by {} about {} for the blog",
    ] * 10
    texts = [fmt.format(next(words), next(words)) for fmt in formats]
    assert run_drop_template_lines(spark, texts) == [
        ("", [fmt.format("<*>", "<*>")]) for fmt in formats
    ]


def test_drops_exact_duplicate_line_when_many_unrelated_lines_share_its_branches(spark):
    words = iter(dict.fromkeys(random_sentence(random.Random(6), 900).split()))
    formats = [
        "Click here to {} {}",
        "Click here {} read {}",
        "Click here {} {} more",
    ] * 100
    unrelated = [fmt.format(next(words), next(words)) for fmt in formats]
    result = run_drop_template_lines(
        spark, [f"{line}\nClick here to read more" for line in unrelated]
    )
    assert result == [(line, ["Click here to read more"]) for line in unrelated]


def test_dropped_lines_match_brute_force_for_large_leaves(spark):
    rng = random.Random(7)
    lines = {
        " ".join(["The", "job", *rng.choices(values, k=num_fields)])
        for num_fields, values in [
            (3, "abcdefghijklmn"),
            (6, "abcde"),
            (8, "abcd"),
            (12, "abc"),
        ]
        for _ in range(150)
    }
    matches = defaultdict(set)
    for line in lines:
        tokens = line.split()
        for num_wildcards in range(3 * len(tokens) // 10 + 1):
            for wildcards in combinations(range(2, len(tokens)), num_wildcards):
                matches[
                    " ".join(
                        "<*>" if i in wildcards else token
                        for i, token in enumerate(tokens)
                    )
                ].add(line)
    recurring = {
        line for members in matches.values() if len(members) >= 3 for line in members
    }
    assert 100 < len(recurring) < len(lines) - 100
    for line, (text, templates) in zip(
        sorted(lines), run_drop_template_lines(spark, sorted(lines)), strict=True
    ):
        assert text == ("" if line in recurring else line)
        assert all(
            line in matches[template] and len(matches[template]) >= 3
            for template in templates
        )


def test_near_duplicate_lines_have_bounded_fan_out(spark):
    rng = random.Random(9)
    words = iter(dict.fromkeys(random_sentence(rng, 3_000).split()))
    original = [next(words) for _ in range(14)]
    edits = [rng.sample(range(2, 14), rng.randint(3, 6)) for _ in range(300)]
    lines = [
        " ".join(
            next(words) if i in edited else word for i, word in enumerate(original)
        )
        for edited in edits
    ]
    with tables_stored_by(line_templates) as stored_dfs:
        result = run_drop_template_lines(spark, lines)
    wildcard_sets = map(set, combinations(range(2, 14), 4))
    matches = [
        [line for line, edited in zip(lines, edits) if wildcards.issuperset(edited)]
        for wildcards in wildcard_sets
    ]
    recurring = {line for members in matches if len(members) >= 3 for line in members}
    assert recurring and [text for text, _ in result] == [
        "" if line in recurring else line for line in lines
    ]
    assert max(df.count() for df in stored_dfs) <= 6 * len(lines)


def test_drops_short_and_mostly_numeric_templates_but_keeps_numeric_data_rows(spark):
    numeric_rows = [
        f"{i}.5 {i}% $1,20{i} kg\n2024-02-1{i} | {i} {i}.25 7" for i in range(4)
    ]
    texts = [
        f"Updated 2024-01-1{i} 12:3{i}\nPosted by {name} today\n2024-01-1{i} 08:0{i} GET 200 {i} 5 9\n{rows}"
        for i, (name, rows) in enumerate(
            zip(["ada", "bea", "cem", "dov"], numeric_rows)
        )
    ]
    templates = [
        "Updated <*> <*>",
        "Posted by <*> today",
        "<*> <*> GET <*> <*> <*> <*>",
    ]
    assert run_drop_template_lines(spark, texts) == [
        (rows, templates) for rows in numeric_rows
    ]


def test_keeps_lines_that_do_not_recur_across_distinct_texts(spark):
    duplicates = ["Same text.\nIn all its copies."] * 9
    texts = [
        *duplicates,
        "Echo.\n" * 9,
        "In two texts.\nA",
        "In two texts.\nB",
        *(f"{i} 2 3 kg" for i in range(9)),
    ]
    assert run_drop_template_lines(spark, texts) == [(text, []) for text in texts]


def test_keeps_recurring_passage_only_in_first_document(spark):
    rng = random.Random(3)
    passage = random_sentence(rng, 20_000)
    unique_lines = [random_sentence(rng, 12) for _ in range(4)]
    result = run_drop_template_lines(
        spark, [f"{line}\n{passage}" for line in unique_lines]
    )
    assert [text for text, _ in result] == [
        f"{unique_lines[0]}\n{passage}",
        *unique_lines[1:],
    ]


def test_deduplicates_passage_across_two_distinct_texts_but_not_identical_texts(spark):
    rng = random.Random(8)
    passage = random_sentence(rng, 30)
    short_line = random_sentence(rng, 29)
    duplicate = random_sentence(rng, 60)
    texts = [
        f"One\n{passage}\n{short_line}",
        f"{short_line}\n{passage}\nOther",
        duplicate,
        duplicate,
    ]
    assert run_drop_template_lines(spark, texts) == [
        (texts[0], []),
        (f"{short_line}\nOther", [passage]),
        (duplicate, []),
        (duplicate, []),
    ]


def test_exact_duplicates_remain_identical_when_one_keeps_a_passage(spark):
    rng = random.Random(4)
    passage = random_sentence(rng, 60)
    lines = [random_sentence(rng, 12) for _ in range(3)]
    first, second, third = (f"{line}\n{passage}" for line in lines)
    rows = [
        (None, third),
        (1, first),
        (2, second),
        (3, first),
        (4, second),
        (None, first),
    ]
    result = drop_template_lines(
        create_local_df(spark, rows, "doc_id long, text string")
    ).select("doc_id", "text")
    assert_same_rows(
        result,
        [
            (None, lines[2]),
            (1, first),
            (2, lines[1]),
            (3, first),
            (4, lines[1]),
            (None, first),
        ],
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Share\na"),
        *[(50, "b\nShare")] * 2,
        (50, "Share\n" * 30_000 + "c"),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    result = drop_template_lines(with_colliding_columns(docs, "dropped_templates"))
    assert_same_rows(
        result.select("doc_id", "text"),
        [*rows[:-4], (None, "a"), (50, "b"), (50, "b"), (50, "c")],
    )
    assert_colliding_columns_preserved(result)
    assert drop_template_lines(documents(spark, [])).count() == 0


def test_drops_recurring_lines_and_keeps_most_unique_lines_in_sample_data(spark):
    before = dict(
        as_tuples(
            read_table(spark, sample_dir("sf0.01"), "documents").select(
                "doc_id", "text"
            )
        )
    )
    after = as_tuples(texts_without_templates(spark, sample_dir("sf0.01")))
    texts_by_line = defaultdict(set)
    for text in before.values():
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    remaining_lines = {line for _, text, *_ in after for line in text.split("\n")}
    assert not [
        line
        for line in remaining_lines
        if len(texts_by_line[line]) >= 3 and 0 < len(split_words(line)) < 30
    ]
    unique_lines = [line for line, texts in texts_by_line.items() if len(texts) == 1]
    assert sum(line in remaining_lines for line in unique_lines) >= 0.99 * len(
        unique_lines
    )
    assert sorted(row[0] for row in after) == sorted(before)
