"""Numbers keep their text, and path lookups stop where they should."""

import pytest

from clinlake.functions.json_text import json_field, mark_numbers, restore_numbers

ODD = [
    '{"a": 1.50, "b":[72.00,-3e5,12345678901234567890.10], "s":"x \\" 5.0: 6 \\\\", "t": "tail 7"}',
    '{"note":"' + '\\n1' * 100_000 + '","b":2.0}',
    "[1, \"2\", {\"c\": -0.0}]",
    "no json 5",
]


def test_numbers_survive_a_round_trip(spark):
    rows = spark.createDataFrame([(t,) for t in ODD], "j string")
    assert [r[0] for r in rows.select(restore_numbers(mark_numbers("j"))).collect()] == ODD


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ('{"meta":{"source":"lab"}}', "lab"),
        ('{"meta":{"source":""}}', ""),
        ('{"meta":{"source":1.50}}', "1.50"),
        ('{"meta":{"source":true}}', "true"),
        ('{"meta":{"source":{"x":[1.0,"2.0"]}}}', '{"x":[1.0,"2.0"]}'),
        ('{"meta":{"source":null}}', "none"),
        ('{"meta":{"Source":"lab"}}', "none"),
        ('{"meta":[{"source":"lab"}]}', "none"),
        ('{"meta":"source"}', "none"),
        ("[]", "none"),
        ("junk", "none"),
        (None, "none"),
    ],
)
def test_field_by_path(spark, text, value):
    row = spark.createDataFrame([(text,)], "j string").select(json_field("j", ["meta", "source"], "none"))
    assert row.first()[0] == value
