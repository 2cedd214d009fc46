"""Check field drift against Python's JSON parser. All lines, including malformed ones, are synthetic."""

import json
import random
from collections import Counter

from eventstrata.operators.quality import compute_field_drift
from eventstrata.sources.events import LINE_SCHEMA
from tests.builders import bag, make_df, march, collect_rows

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
FIELD_NAMES = [
    "a",
    "A",
    "",
    "id12345",
    'say "x":',
    "back\\",
    ":100",
    "ü",
    ": ",
    ":12,",
    'x":12,',
]
FIELD_VALUES = [
    *FIELD_NAMES,
    "tab\t",
    0,
    100,
    -1234.0005,
    1e200,
    True,
    None,
    ["a", ":100"],
    {"k123": "v"},
]
SEPARATORS = [(",", ":"), (", ", ": "), (" , ", " : ")]


def generate_line(rng):
    objects = [
        {name: rng.choice(FIELD_VALUES) for name in rng.sample(FIELD_NAMES, 3)}
        for _ in range(2)
    ]
    document = rng.choice([objects[0], objects[0], objects, [objects[0], "text"]])
    line = json.dumps(document, separators=rng.choice(SEPARATORS))
    offset = rng.randrange(len(line))
    return rng.choice(
        [
            line,
            line,
            line[:offset],
            line[:offset] + rng.choice('"\\:\t') + line[offset:],
        ]
    )


def extract_field_types(line):
    try:
        document = json.loads(line)
    except ValueError:
        return []
    elements = document if isinstance(document, list) else [document]
    objects = (element for element in elements if isinstance(element, dict))
    return [
        (name, JSON_TYPES.get(type(value), "number"))
        for obj in objects
        for name, value in obj.items()
    ]


def test_field_counts_match_python_json_parser(spark):
    rng = random.Random(3)
    lines = [generate_line(rng) for _ in range(10_000)]
    lines += ['{"leading zeros": 007}', json.dumps({"long": 50_000 * 'a"'})]
    expected = Counter(field for line in lines for field in extract_field_types(line))
    report_df = compute_field_drift(
        make_df(spark, [(line, march(1), "f") for line in lines], LINE_SCHEMA)
    )
    assert collect_rows(report_df, "field_name", "json_type", "objects") == bag(
        *((*field, count) for field, count in expected.items())
    )
