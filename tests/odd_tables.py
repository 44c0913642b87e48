"""Small input tables covering edge cases. All names, addresses and data quality issues are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from functools import cache

from orgweave.functions.us_rules import build_us_rules

START = datetime(2025, 3, 8, tzinfo=UTC)

BRAND_RULES = [
    (1, 1, "starts", "ZAP", None, "ZAP SUBS"),
    (2, 1, "starts", "OLD YURT", None, "PIZZA YURT HOUSE"),
    (3, 2, "contains", "PIZZA YURT", None, "PIZZA YURT"),
    (4, 2, "contains", "WILLOWS", "DBA", "WILLOW'S"),
    (5, 2, "contains", "ORV", None, "ORV PHARMACY"),
    (6, 2, "starts", "MC-TAV", None, "MCTAV"),
]
CONFIGURATION = {
    "rewrite_rules": [
        (rule.rule_no, rule.applies_to, "any", *rule[2:])
        for rule in build_us_rules().rewrites
    ],
    "brand_rules": BRAND_RULES,
    "zip_directory": [
        ("00777", "ELMFORD", "QA", []),
        ("12345", "SAINT ODA", "QB", ["ST ODA"]),
        ("50232", "DELMIX", "QB", []),
    ],
}

_NAMES = [
    *(
        "Joe's Pizza",
        "JOES PIZZA RESTAURANT",
        "Blue Heron Cafe",
        "CAFE BLUE HERON",
        "Blue Heron Cafe & Grill",
    ),
    *(
        "Tide",
        "Diet",
        "Zap #12",
        "Old Yurt 3",
        "The Pizza Yurt",
        "Acme dba Willows",
        "Corvid Books",
        "ORV 17",
    ),
    *(
        "Straße ﬁve Bäckerei",
        "PRINCEINC",
        "Zinc",
        "A Ltd Inc Corp",
        "very long pasted note " * 12,
    ),
]
_SUFFIXES = ["", "", "", " INC", ", Inc.", " LLC", "  co ltd", " Corp LLC"]
_HOT_PLACE = ("4400 Mail Blvd Ste 100", "Delmix", "50232")
_STREETS = [
    *("N. Main St", "North Main Street", "Main Str Suite9"),
    *("Hwy41A", "MilitaryHwy", "OakBlvd", "Oak Pl", "Oak Place"),
]
_CITY_ZIPS = [
    ("Elmford", "777"),
    ("ELMFORD", "00777"),
    ("Elmfrod", "777"),
    ("St. Oda", "12345-6789"),
    ("Nowhere", "99999"),
]
_DIRTY_VALUES = [
    *(
        None,
        None,
        "",
        " ",
        "  ",
        "NAN",
        "nan",
        "NaN",
        " nan",
        "###",
        "777.0",
        "1 - 2",
        "a & b",
        "\ttab\x0bbed\u00a0x ",
    ),
    *(
        "two\nlines",
        "crlf\r\nend\r",
        'say "hi", ok',
        "back\\slash\\",
        '\\"',
        "#hash",
        "\ufeffbom",
        "北京 😀",
        "1 A ",
    ),
    *("\0nul\0", '"', '""', "end,\\", "line\u2028break\x85"),
]
_CSV_LINES = [
    *(
        "a,b,c,d",
        '"a, b",c,d,00042',
        'a"b,c\\,d,e',
        '"say \\"hi\\" \\\\",b,c,d',
        '"\\x",b,c,d',
        '"",nan, ,NAN',
    ),
    *(
        "a,b,c",
        "a,b,c,d,",
        "a;b;c;d",
        ",,,",
        '"open,b,c,d',
        '"a"x,b,c,d',
        '"a""b",c,d,e',
    ),
    *('a,b,c,d,"open', '"a\\",b,c,d'),
    *("", "   ", "\t", " a , b ,😀,d\r"),
    *(
        "name1,address1,city1,zip1",
        "\ufeffname2,address2,city2,zip2",
        '"' + "x" * 20_000,
    ),
]
_STORED_NAMES = [
    *("JOES PIZZA", "JOES PIZZA RESTAURANT", "BLUE HERON CAFE", "CAFE BLUE HERON"),
    *("BLUE HERON CAFE  GRILL", "ZAP SUBS"),
    *(
        "TIDE",
        "DIET",
        "AB",
        "CAFÉ 😀 HERON",
        "CAFÉ ￮ HERON",
        "VERY LONG PASTED NOTE " * 11 + "VERY LONG PASTED NOTE",
    ),
]
_STORED_HOT_PLACE = ("4400 MAIL BOULEVARD SUITE 100", "DELMIX", "50232")
_STORED_STREETS = [
    "NORTH MAIN STREET",
    "MAIN STREET SUITE 9",
    "MAIN STREET",
    "41A HIGHWAY",
    "OAK PL",
    "OAK PLACE",
]
_STORED_CITY_ZIPS = [
    ("ELMFORD", "00777"),
    ("ELMFORD", "00777"),
    ("ELMFROD", "00777"),
    ("ST ODA", "12345"),
]


@cache
def odd_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    master_rows = _make_master(rng)
    master_ids = [row[0] for row in master_rows]
    source_rows = [_random_raw_record(rng) for _ in range(500)] + [(None,) * 4] * 6
    rng.shuffle(source_rows)
    return CONFIGURATION | {
        "org_file1": source_rows[:350] + rng.sample(source_rows[:350], 30),
        "org_file2": source_rows[330:],
        "csv_lines": [
            (file_no, line_no, file_no, line)
            for file_no in (1, 2)
            for line_no, line in enumerate(_CSV_LINES, file_no)
        ],
        "incoming_records": _simulate_redelivery(
            rng, [_random_feed_record(rng, record_id) for record_id in range(300)]
        ),
        "master_records": master_rows,
        "master_edits": _simulate_redelivery(rng, _make_edits(rng, master_ids)),
        "pair_reviews": _make_reviews(rng, master_rows),
    }


def _maybe_add_typo(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return (
        text
        if rng.random() < 0.7
        else text[:pos] + rng.choice(["", "X", text[pos] * 2]) + text[pos + 1 :]
    )


def _random_place(
    rng: random.Random, hot_key: tuple, streets: list, city_zips: list
) -> tuple:
    return (
        hot_key
        if rng.random() < 1 / 3
        else (f"{rng.randint(1, 5)} {rng.choice(streets)}", *rng.choice(city_zips))
    )


def _random_raw_record(rng: random.Random, names: list[str] = _NAMES) -> tuple:
    record = (
        _maybe_add_typo(rng, rng.choice(names)) + rng.choice(_SUFFIXES),
        *_random_place(rng, _HOT_PLACE, _STREETS, _CITY_ZIPS),
    )
    return tuple(
        rng.choice(_DIRTY_VALUES) if rng.random() < 0.06 else value for value in record
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw from a small set of timestamps so that ties and gaps of exactly one day are common."""
    return START + timedelta(
        hours=12 * rng.randrange(20), microseconds=rng.choice([0, 0, 1])
    )


def _random_feed_record(rng: random.Random, record_id: int) -> tuple:
    sent_at = rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)])
    return (
        record_id,
        rng.randint(1, 2),
        sent_at,
        _random_timestamp(rng),
        *_random_raw_record(rng, _NAMES + _NAMES[:2] * 9),
    )


def _simulate_redelivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_master(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in [-7, 0, *rng.sample(range(1, 1 << 40), 208)]:
        location = _random_place(
            rng, _STORED_HOT_PLACE, _STORED_STREETS, _STORED_CITY_ZIPS
        )
        record = (_maybe_add_typo(rng, rng.choice(_STORED_NAMES)), *location)
        record = [
            (
                rng.choice([None, "", " ", " PAD\t", 'Q",\\'])
                if rng.random() < 0.03
                else text
            )
            for text in record
        ]
        rows.append(
            (row_id, *record, rng.choice([1, 1, 1, 2, 2, 3]), rng.randint(1, 4))
        )
    return rows


def _make_edits(rng: random.Random, master_ids: list[int]) -> list[tuple]:
    edits = []
    for _ in range(150):
        master_id = (
            master_ids[5]
            if rng.random() < 1 / 3
            else rng.choice([*master_ids[:40], 404])
        )
        values = [rng.choice([None, None, None, "", "ONE", "TWO"]) for _ in range(4)]
        kind = rng.choice(["fix", "fix", "fix", "close", "reopen", "merge", "note"])
        edits.append(
            (
                master_id,
                kind,
                _random_timestamp(rng),
                *values,
                rng.choice([None, 404, master_id, *master_ids[:9]]),
            )
        )
    # Add merges that form a long chain, a cycle, and a path leading into that cycle.
    for path in (
        master_ids[50:75],
        [*master_ids[80:87], master_ids[80]],
        [*master_ids[90:95], master_ids[83]],
    ):
        edits += [
            (source_id, "merge", START, None, None, None, None, target_id)
            for source_id, target_id in zip(path, path[1:])
        ]
    return [(edit_id, *edit) for edit_id, edit in enumerate(edits)]


def _make_reviews(rng: random.Random, master_rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(master_rows, key=lambda row: row[2] or "")
    pairs = [
        (row[0], rng.choice(sorted_rows[i : i + 6])[0])
        for i, row in enumerate(sorted_rows)
        for _ in range(3)
    ]
    pairs += [(id_2, id_1) for id_1, id_2 in rng.sample(pairs, 60)] + [
        (master_rows[0][0], 404)
    ]
    return [
        (
            review_id,
            *pair,
            f"r{review_id % 3}",
            _random_timestamp(rng),
            rng.choice([True, True, False, False, None]),
        )
        for review_id, pair in enumerate(pairs)
    ]
