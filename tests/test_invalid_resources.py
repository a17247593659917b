"""Rules for stored resources, on rows made up for the test."""

import pytest

from clinlake.operators.checks import invalid_resources

LONG = "a" * 65
CASES = [
    ("Patient", '{"resourceType":"Patient","id":"p-1.x","gender":"male"}', []),
    ("Patient", '{"resourceType":"Patient","id":"p1","gender":null}', []),
    ("Patient", '{"resourceType":"Patient","id":"p 1","gender":"Male"}', [("id", "p 1"), ("gender", "Male")]),
    ("Patient", '{"resourceType":"Patient","id":"' + LONG + '"}', [("id", LONG)]),
    ("Patient", '{"resourceType":"Patient","gender":""}', [("id", None), ("gender", "")]),
    ("Patient", '{"resourceType":"Group","gender":"x"}', [("resourceType", "Group")]),
    ("Patient", '{"id":"p1"}', [("resourceType", None)]),
    ("Patient", "[1]", [("resourceType", None)]),
    ("Patient", "no JSON", [("resourceType", None)]),
    ("Patient", "", [("resourceType", None)]),
    ("Patient", None, [("resourceType", None)]),
    (
        "Encounter",
        '{"resourceType":"Encounter","id":"e","status":"finished","period":{"start":"2020-01-01T10:00:00","end":"2020-01-01T10:00:00+02:00"}}',
        [("period.start", "2020-01-01T10:00:00")],
    ),
    ("Encounter", '{"resourceType":"Encounter","id":"e","period":{"start":"2020-01-01"}}', [("status", None)]),
    ("Observation", '{"resourceType":"Observation","id":"o","status":"final","valueQuantity":{"value":72.00}}', []),
    (
        "Observation",
        '{"resourceType":"Observation","id":"o","status":"done","effectiveDateTime":"2020-01-01T10:00Z ","valueQuantity":{"value":"72.00"}}',
        [("status", "done"), ("effectiveDateTime", "2020-01-01T10:00Z "), ("valueQuantity.value", "72.00")],
    ),
    ("Observation", '{"resourceType":"Observation","id":"o","status":{"a":1.50}}', [("status", '{"a":1.50}')]),
    ("Condition", '{"resourceType":"Condition","id":"c","subject":{"reference":"Patient/1"},"onsetDateTime":"2020-01-01T10:00:00Z"}', []),
    ("Condition", '{"resourceType":"Condition","id":"c","subject":null}', [("subject", None)]),
]


@pytest.mark.parametrize("kind", ["Patient", "Encounter", "Observation", "Condition"])
def test_reasons(spark, kind):
    cases = [(str(i), text, reasons) for i, (own, text, reasons) in enumerate(CASES) if own == kind]
    rows = spark.createDataFrame([case[:2] for case in cases] * 2, "resource_id string, raw_json string")
    found = sorted((r.resource_id, r.raw_json, [tuple(x) for x in r.reasons]) for r in invalid_resources(rows, kind).fillna("", ["raw_json"]).collect())
    assert found == sorted((i, text or "", reasons) for i, text, reasons in cases * 2 if reasons)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "resource_id string, raw_json string")
    assert invalid_resources(rows, "Patient").count() == 0
