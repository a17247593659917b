"""Reports over a small folder of tables with known results.  All patients and
searches are made up."""

import json
from datetime import date, datetime

import pytest

from clinlake.plans import queries
from clinlake.plans.initial import initial_load
from clinlake.schemas import RESOURCE_TYPES, RUN_LOG_LINES_SCHEMA, bronze_schema
from tests.helpers import bundle, page, pages_frame

DAY1, DAY2, DAY3 = (f"2026-06-0{d}T06:00:00.000000+00:00" for d in (1, 2, 3))

PATIENTS = [
    {"resource_id": "p1", "full_name": "Ann Lee", "gender": "female", "city": "Rome", "state": "NY", "extraction_timestamp": DAY1},
    {"resource_id": "p1", "full_name": "Ann Lee", "gender": "female", "city": "Troy", "state": "NY", "extraction_timestamp": DAY2},
    {"resource_id": " p1 ", "full_name": "Ann Lee", "gender": "female", "city": "Troy", "state": "NY", "extraction_timestamp": DAY2},
    {"resource_id": "p2", "full_name": "Bo Ek", "gender": "male", "state": "MA", "extraction_timestamp": DAY2},
    {"resource_id": " ", "full_name": "No One", "extraction_timestamp": DAY2},
]
STAY = {"class_code": "IMP", "status": "finished", "patient_id": "p1", "extraction_timestamp": DAY1}
ENCOUNTERS = [
    {**STAY, "resource_id": "e1", "period_start": "2026-01-01T10:00:00Z", "period_end": "2026-01-02", "type_code": "A", "type_display": "Ward"},
    {**STAY, "resource_id": "e2", "period_start": "2026-01-02T23:59:59.999999Z", "period_end": "2026-01-05T00:00:00Z"},
    {**STAY, "resource_id": "e3", "period_start": "2026-02-04T00:00:00Z", "period_end": "2026-02-01T00:00:00Z"},
    {**STAY, "resource_id": "e4", "period_start": "2026-01-20", "status": "cancelled"},
    {**STAY, "resource_id": "e5", "period_start": "2026-01", "patient_id": "gone"},
]
OBSERVATIONS = [
    {"resource_id": "o1", "patient_id": "p1", "encounter_id": "e1", "effective_datetime": "2026-01-01T12:00:00+02:00", "code": "T", "extraction_timestamp": DAY1},
    {"resource_id": "o2", "patient_id": "gone", "encounter_id": "lost", "extraction_timestamp": DAY3},
    {"resource_id": "o3", "patient_id": None, "encounter_id": "lost", "extraction_timestamp": DAY1},
    {"resource_id": "o3", "patient_id": None, "encounter_id": "lost", "extraction_timestamp": DAY1},
]
CONDITIONS = [{"resource_id": "c1", "patient_id": "p1", "encounter_id": "gone", "code": "C", "code_display": "Cold", "extraction_timestamp": DAY1}]
LINES = [
    {"resource": "Patient", "pages": 1, "entries": 2, "api_call_timestamp": DAY1, "saved_timestamp": DAY1},
    {"resource": "Patient", "raw_pages": 2, "raw_entries": 3, "run_id": "r", "api_call_timestamp": DAY1, "saved_timestamp": DAY2},
    {"resource": "Condition", "pages": 1, "entries": 4, "api_call_timestamp": DAY3, "saved_timestamp": DAY3},
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in zip(RESOURCE_TYPES, (PATIENTS, ENCOUNTERS, OBSERVATIONS, CONDITIONS)):
        schema = bronze_schema(name)
        fixed = {"resource_type": name, "raw_json": "{}", "api_call_timestamp": DAY1}
        full = [tuple({**fixed, **row}.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/bronze_{name.lower()}.parquet")
    lines = [("logs/w/ingestion_log.jsonl", i + 1, json.dumps(line)) for i, line in enumerate(LINES)] + [("logs/w/ingestion_log.jsonl", 9, " ")]
    spark.createDataFrame(lines, RUN_LOG_LINES_SCHEMA).write.parquet(f"{folder}/run_log_lines.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def at(text):
    return datetime.fromisoformat(text)


def test_timeline(spark, tables):
    found = rows(queries.patient_timeline(spark, tables), "patient_id", "position", "kind", "fact_id", "happened_at")
    assert found == [
        ("gone", 1, "encounter", "e5", None),
        ("gone", 2, "observation", "o2", None),
        ("p1", 1, "encounter", "e1", at("2026-01-01T10:00:00")),
        ("p1", 2, "observation", "o1", at("2026-01-01T10:00:00")),
        ("p1", 3, "encounter", "e2", at("2026-01-02T23:59:59.999999")),
        ("p1", 4, "encounter", "e4", at("2026-01-20T00:00:00")),
        ("p1", 5, "encounter", "e3", at("2026-02-04T00:00:00")),
        ("p1", 6, "condition", "c1", None),
    ]


def test_readmissions(spark, tables):
    """A transfer at the moment of discharge and an admission 30 days later."""
    found = rows(queries.readmissions(spark, tables), "encounter_id", "discharged_at", "next_encounter_id", "readmitted")
    assert found == [
        ("e1", at("2026-01-02T23:59:59.999999"), "e3", False),
        ("e2", at("2026-01-05T00:00:00"), "e3", True),
    ]


def test_missing_references(spark, tables):
    assert rows(queries.missing_references(spark, tables)) == [
        ("Encounter", "gone", 0, 0, 1),
        ("Encounter", "lost", 0, 2, 0),
        ("Patient", "gone", 1, 1, 0),
    ]


def test_field_changes_and_past_summary(spark, tables):
    assert rows(queries.version_field_changes(spark, tables)) == [("Patient", "p1", at("2026-06-02T06:00:00"), "city", "Rome", "Troy")]
    then = queries.summary_as_of(spark, tables, at("2026-06-01T06:00:00+00:00"))
    assert rows(then) == [("p1", "Ann Lee", "female", None, "Rome", "NY", 4, 1, 1)]
    assert rows(queries.summary_as_of(spark, tables, at("2026-06-01T05:59:59+00:00"))) == []


def test_views_and_cleaning(spark, tables):
    assert [r[0] for r in rows(queries.encounters_by_patient(spark, tables), "encounter_id")] == ["e1", "e2", "e3", "e4"]
    assert rows(queries.conditions_by_patient(spark, tables), "full_name", "condition_id", "code_display") == [("Ann Lee", "c1", "Cold")]
    assert [r[0] for r in rows(queries.drop_missing_keys(spark, tables), "resource_id")] == [" p1 ", "p1", "p1", "p2"]


VALUES = [
    ({"valueQuantity": {"value": "@72.00", "unit": "kg"}, "valueString": "x"}, ("72.00", "kg", "Quantity")),
    ({"valueQuantity": {"value": "< 5"}}, ("< 5", None, "Quantity")),
    ({"valueQuantity": {"value": "@12345678901234567890.5"}}, ("12345678901234567890.5", None, "Quantity")),
    ({"valueString": " a"}, (" a", None, "String")),
    ({"valueCodeableConcept": {"coding": [{"code": "A1"}], "text": "Never"}}, ("Never", None, "CodeableConcept")),
    ({"valueCodeableConcept": {"coding": [{"code": "A1"}]}}, ("A1", None, "CodeableConcept")),
    ({"valueBoolean": True}, ("True", None, "Boolean")),
    ({"valueInteger": 7}, ("7", None, "Integer")),
    ({"valueRange": {"low": {"value": 1}}}, (None, None, None)),
]


def test_flattening_from_sql_keeps_number_text(spark, tmp_path):
    texts = [json.dumps({"resourceType": "Observation", "id": str(i), **value}).replace('"@', "").replace('00"', "00").replace('.5"', ".5") for i, (value, _) in enumerate(VALUES)]
    odd = [json.dumps({"resourceType": "Patient", "id": "p"}), "[" + texts[0] + "]", "junk"]
    spark.createDataFrame([(t,) for t in texts + odd], "raw_json string").write.parquet(str(tmp_path / "bronze_observation.parquet"))
    found = queries.flatten_observation_sql(spark, str(tmp_path)).select("resource_id", "value", "value_unit", "value_type")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {str(i): want for i, (_, want) in enumerate(VALUES)}


def test_sql_function_equals_the_flattener(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    stored = spark.read.parquet(f"{tables}/bronze_observation.parquet").filter("get_json_object(raw_json, '$.resourceType') = 'Observation'")
    found = queries.flatten_observation_sql(spark, tables)
    assert rows(found) == rows(stored, *found.columns)


def test_search_coverage(spark, tmp_path):
    """A complete search, then one whose second page is missing."""
    def search(run, since, called, last):
        url = f"https://server.test/r4/Patient?_count=50&_lastUpdated=ge{since}"
        return page(run, "Patient", 0, [], None if last else "more", api_url=url, api_call_timestamp=called)

    pages = [search("r1", "2026-06-01", "2026-06-03T06:00:00Z", True), search("r2", "2026-06-02", "2026-06-05T06:00:00Z", False)]
    pages_frame(spark, pages + pages[:1]).write.parquet(str(tmp_path / "search_pages.parquet"))
    first = at("2026-06-03T06:00:00")
    assert rows(queries.search_coverage(spark, str(tmp_path))) == [
        ("Patient", date(2026, 6, 1), 1, 1, first, "covered"),
        ("Patient", date(2026, 6, 2), 2, 1, first, "covered"),
        ("Patient", date(2026, 6, 3), 1, 0, None, "gap"),
        ("Patient", date(2026, 6, 4), 1, 0, None, "gap"),
    ]
