import datetime

from pyspark.sql import functions as F

from clinlake.functions import fhir
from clinlake.functions.digest import version_hash, version_hash_concat
from clinlake.functions.text import WHITESPACE, parse_instant, reference_id, strip_ws


def test_strip_removes_unicode_and_control_whitespace(spark):
    df = spark.createDataFrame([(" \t a b\n 　",), (" ",), (None,), ("x",)], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["a b", "", None, "x"]
    assert all(c.isspace() for c in WHITESPACE)


def test_parse_instant_formats(spark):
    values = [
        ("2026-06-18T08:34:46-04:00", datetime.datetime(2026, 6, 18, 12, 34, 46)),
        ("2026-06-19T01:52:38.735Z", datetime.datetime(2026, 6, 19, 1, 52, 38, 735000)),
        ("2026-06-18", datetime.datetime(2026, 6, 18)),
        ("2026-06-18T02:59:58", datetime.datetime(2026, 6, 18, 2, 59, 58)),
        ("2026-06-18T00:03:21.2334567+09:00", datetime.datetime(2026, 6, 17, 15, 3, 21, 233456)),
        (" 2026-06-18T00:00:00Z\t", datetime.datetime(2026, 6, 18)),
        ("junk", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    got = [r[0] for r in df.select(parse_instant("s")).collect()]
    assert got == [e for _, e in values]


def test_reference_id(spark):
    refs = ["Patient/7", "Patient/7/_history/2", "Group/5", "https://x.test/r4/Patient/9", "Patient/", "12", None, ""]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    assert [r[0] for r in df.select(reference_id("r")).collect()] == ["7", "2", "5", "9", None, "12", None, None]


def _parsed(spark, resources):
    import json

    df = spark.createDataFrame([(json.dumps(r, ensure_ascii=False),) for r in resources], "j string")
    return df.select(fhir.parse_resource("j").alias("r"), fhir.object_keys("j").alias("k"))


def test_codeable_concept_display_falls_back_to_text(spark):
    rows = _parsed(
        spark,
        [
            {"code": {"coding": [{"system": "s", "code": "c", "display": "d"}], "text": "t"}},
            {"code": {"coding": [{"system": "s", "code": "c", "display": ""}], "text": "t"}},
            {"code": {"coding": [], "text": "only text"}},
            {"code": {"text": "Hæmoglobin"}},
            {},
        ],
    )
    s, c, d = fhir.codeable_concept(F.col("r.code"))
    got = [tuple(r) for r in rows.select(s, c, d).collect()]
    assert got == [("s", "c", "d"), ("s", "c", "t"), (None, None, "only text"), (None, None, "Hæmoglobin"), (None, None, None)]


def test_first_coding_code_never_uses_text(spark):
    rows = _parsed(spark, [{"clinicalStatus": {"coding": [{"code": "active"}]}}, {"clinicalStatus": {"text": "x", "coding": []}}, {}])
    got = [r[0] for r in rows.select(fhir.first_coding_code(F.col("r.clinicalStatus"))).collect()]
    assert got == ["active", None, None]


def test_human_name(spark):
    rows = _parsed(
        spark,
        [
            {"name": [{"family": "Lee", "given": ["Ann", "Marie"]}, {"family": "Other"}]},
            {"name": [{"family": "Lee"}]},
            {"name": [{"given": ["Ann"]}]},
            {"name": []},
            {},
            {"name": [{"family": "Mensah", "given": ["\tLéa"]}]},
        ],
    )
    g, f, full = fhir.human_name(fhir.first(F.col("r.name")))
    got = [tuple(r) for r in rows.select(g, f, full).collect()]
    assert got == [
        ("Ann Marie", "Lee", "Ann Marie Lee"),
        ("", "Lee", "Lee"),
        ("Ann", None, "Ann"),
        ("", None, None),
        ("", None, None),
        ("\tLéa", "Mensah", "\tLéa Mensah"),
    ]


def test_observation_value_kinds(spark):
    rows = _parsed(
        spark,
        [
            {"valueQuantity": {"value": 72.0, "unit": "kg"}},
            {"valueQuantity": {"value": 170}},
            {"valueQuantity": {"value": "< 5", "unit": "mg"}},
            {"valueString": "free text"},
            {"valueCodeableConcept": {"coding": [{"code": "A7"}]}},
            {"valueCodeableConcept": {"coding": [{"code": "A5", "display": ""}], "text": "A5 (uncoded)"}},
            {"valueBoolean": False},
            {"valueInteger": 6},
            {"valueString": "first", "valueInteger": 3},
            {"valueQuantity": None},
            {"valueRange": {"low": {"value": 1}}},
            {},
        ],
    )
    v, u, t = fhir.observation_value(F.col("r"), F.col("k"))
    got = [tuple(r) for r in rows.select(v, u, t).collect()]
    assert got == [
        ("72.0", "kg", "Quantity"),
        ("170", None, "Quantity"),
        ("< 5", "mg", "Quantity"),
        ("free text", None, "String"),
        ("A7", None, "CodeableConcept"),
        ("A5 (uncoded)", None, "CodeableConcept"),
        ("False", None, "Boolean"),
        ("6", None, "Integer"),
        ("first", None, "String"),
        (None, None, "Quantity"),
        (None, None, None),
        (None, None, None),
    ]


def test_choice_datetime(spark):
    rows = _parsed(
        spark,
        [
            {"effectiveDateTime": "2026-06-18"},
            {"effectiveDateTime": "", "effectivePeriod": {"start": "2026-06-17T10:00:00Z"}},
            {"effectivePeriod": {"start": "2026-06-16"}},
            {},
        ],
    )
    got = [r[0] for r in rows.select(fhir.choice_datetime(F.col("r.effectiveDateTime"), F.col("r.effectivePeriod"))).collect()]
    assert got == ["2026-06-18", "2026-06-17T10:00:00Z", "2026-06-16", None]


def test_version_hash_ignores_excluded_columns_and_nulls(spark):
    a = spark.createDataFrame(
        [("1", "male", "2026-01-01", None), ("1", "male", "2026-02-02", None)],
        "resource_id string, gender string, extraction_timestamp string, extra string",
    )
    hashes = [r[0] for r in a.select(version_hash(a)).collect()]
    assert hashes[0] == hashes[1] and len(hashes[0]) == 64
    b = spark.createDataFrame([("1", "male", "2026-01-01")], "resource_id string, gender string, extraction_timestamp string")
    assert b.select(version_hash(b)).first()[0] == hashes[0]
    c = spark.createDataFrame([("1", "female", "2026-01-01")], "resource_id string, gender string, extraction_timestamp string")
    assert c.select(version_hash(c)).first()[0] != hashes[0]
    # A value moved between columns is a different row.
    d = spark.createDataFrame([("1", None, "male")], "resource_id string, gender string, state string")
    e = spark.createDataFrame([("1", "male", None)], "resource_id string, gender string, state string")
    assert d.select(version_hash(d)).first()[0] != e.select(version_hash(e)).first()[0]


def test_version_hash_concat_matches_python(spark):
    import hashlib

    df = spark.createDataFrame([("1", True, None, "x")], "resource_id string, active boolean, gender string, raw_json string")
    expected = hashlib.sha256("1||true||".encode()).hexdigest()
    assert df.select(version_hash_concat(df)).first()[0] == expected
