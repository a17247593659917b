"""Person index, record export and de-identified release, on patients made up
for the test."""

import hashlib
import hmac
import json

from pyspark.sql import functions as F

from clinlake.operators.persons import person_index
from clinlake.operators.release import deidentified, keyed_digest, patient_records

PATIENT = "resource_id string, full_name string, gender string, birth_date string, raw_json string"


def identified(*pairs, kind="Patient"):
    return json.dumps({"resourceType": kind, "identifier": [{"system": s, "value": v} for s, v in pairs]})


def test_persons_are_linked_by_identifier_and_description(spark):
    rows = [
        ("5", "Léa  Mensah", "female", "1980-01-02", identified(("mrn", "A1"))),
        ("10", "LÉA MENSAH", "Female", "1980-01-02", identified(("mrn", " B7 "))),
        ("7", "Other Name", "male", "1980-01-02", identified(("ssn", "1"), ("mrn", "B7"))),
        ("8", "Lea Mensah", "female", "1980-01-02", identified(("ssn", "B7"))),
        ("20", "Ann Lee", "female", "1980", identified(("mrn", ""))),
        ("21", "Ann Lee", "female", "1980", identified(("mrn", " "), ("", "A1"))),
        ("22", "Ann Lee", None, "1980-01-02", None),
        ("23", "Ann Lee", None, "1980-01-02", "no JSON"),
        ("24", "Group", "male", "1980-01-02", identified(("mrn", "A1"), kind="Group")),
        ("30", None, None, None, '{"identifier":[null,{"system":"n","value":7.50}]}'),
        ("31", None, None, None, '{"identifier":[{"system":"n","value":"7.50"}]}'),
        ("32", None, None, None, '{"identifier":[{"system":"n","value":7.5}]}'),
    ]
    found = {r.patient_id: (r.person_id, r.records) for r in person_index(spark.createDataFrame(rows, PATIENT)).collect()}
    alone = {i: (i, 1) for i in ("8", "20", "21", "22", "23", "32")}
    assert found == alone | {i: ("10", 3) for i in ("10", "5", "7")} | {i: ("30", 2) for i in ("30", "31")}


def test_identifier_shared_by_many_records(spark):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("resource_id"), *(F.lit(None).cast("string").alias(c) for c in ("full_name", "gender", "birth_date")))
    rows = rows.withColumn("raw_json", F.lit(identified(("mrn", "000"))))
    assert [tuple(r) for r in person_index(rows).select("person_id", "records").distinct().collect()] == [("0", 3000)]
    assert person_index(rows.limit(0)).count() == 0


def test_record_is_paged_and_keeps_resources_as_received(spark):
    text = '{ "resourceType":"%s", "value": 72.00, "note":"a \\"b\\" é" }'
    patients = spark.createDataFrame([("p1", text % "Patient"), ("p3", text % "Group")], "resource_id string, raw_json string")
    columns = "resource_id string, patient_id string, raw_json string"
    observations = spark.createDataFrame([(f"o{i:03d}", "p1", text % "Observation") for i in range(99)] + [("x", " ", text % "Observation")], columns)
    encounters = spark.createDataFrame([("e1", 'p"2', None), ("e2", 'p"2', "no JSON")], columns)
    current = {"Patient": patients, "Encounter": encounters, "Observation": observations, "Condition": observations.limit(0)}
    found = {(r.patient_id, r.page_no): r for r in patient_records(current).collect()}
    assert sorted(found) == [('p"2', 0), ("p1", 0), ("p1", 1)]
    names = ["Patient/p1"] + [f"Observation/o{i:03d}" for i in range(99)]
    assert found["p1", 0].resources + found["p1", 1].resources == names
    for (patient, page), row in found.items():
        bundle = json.loads(row.bundle)
        assert [e["fullUrl"] for e in bundle["entry"]] == row.resources
        assert [link["relation"] for link in bundle["link"]] == (["self", "next"] if (patient, page) == ("p1", 0) else ["self"])
    assert found["p1", 0].bundle.count(text % "Observation") == 49
    assert all("resource" not in e for e in json.loads(found['p"2', 0].bundle)["entry"])


def test_release_holds_relative_days_capped_ages_and_pseudonyms(spark):
    none = lambda columns: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    encounters = spark.createDataFrame(
        [("e1", "p1", "2020-03-01T23:30:00-02:00", "T", "Visit"), ("e2", "p2", "2020-01-01", "T", "Visit"), ("e3", None, "2020-01-01", "T", "Visit")],
        "encounter_id string, patient_id string, period_start string, type_code string, type_display string",
    )
    observations = spark.createDataFrame(
        [
            ("o1", "p1", None, "2020-02-28", "8867-4", "Pulse", "Quantity", "72.50", "/min"),
            ("o2", "p1", None, None, "note", "Note", "String", "lives in Lyon", None),
        ],
        "observation_id string, patient_id string, encounter_id string, effective_datetime string, code string, code_display string, "
        "value_type string, value string, value_unit string",
    )
    conditions = none(["condition_id", "patient_id", "onset_datetime", "code", "code_display"])
    patients = spark.createDataFrame([("p1", "female", "NY", "1900-05-05")], "patient_id string, gender string, state string, birth_date string")
    name = lambda patient, secret="key": hmac.new(secret.encode(), patient.encode(), hashlib.sha256).hexdigest()
    found = deidentified((encounters, observations, conditions), patients, "key")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            (name("p1"), "female", "NY", "encounter", "T", 3, 90, None, None),
            (name("p1"), "female", "NY", "observation", "8867-4", 0, 90, 72.5, "/min"),
            (name("p1"), "female", "NY", "observation", "note", None, None, None, None),
            (name("p2"), None, None, "encounter", "T", 0, None, None, None),
        ],
        key=str,
    )
    long = "long secret " * 9
    assert spark.range(1).select(keyed_digest(F.lit("é"), long)).first()[0] == name("é", long)
