import json

import pytest
from pyspark.sql import functions as F

from clinlake.operators import flatten
from clinlake.sources import pages as page_ops
from tests.helpers import page, pages_frame, wrap

RUN = "20260621T060000Z"


def obs(i, **fields):
    base = {"resourceType": "Observation", "id": str(i), "meta": {"versionId": "1", "lastUpdated": "2026-06-20T10:00:00Z"}}
    base.update(fields)
    return base


def test_entries_unwrap_drop_and_keep_repeats(spark):
    entries = [
        wrap(obs(1, valueQuantity={"value": 72.0, "unit": "kg"}, subject={"reference": "Patient/7"})),
        obs(2, valueString="bare entry"),  # no resource wrapper
        wrap({"resourceType": "Observation", "meta": {}}),  # no id
        wrap(obs("", valueString="empty id")),
        wrap({"resourceType": "OperationOutcome", "id": "oo-1", "issue": []}),
        wrap({"resourceType": "Patient", "id": "9"}),  # foreign type
        wrap(obs(1, valueQuantity={"value": 72.0, "unit": "kg"}, subject={"reference": "Patient/7"})),  # repeat
        {"resource": {}, "resourceType": "Observation", "id": "3"},  # empty resource object
    ]
    p = pages_frame(spark, [page(RUN, "Observation", 0, entries)])
    rows = flatten.flatten_pages(p, "Observation").orderBy("resource_id").collect()
    assert [r.resource_id for r in rows] == ["1", "1", "2", "3"]
    assert rows[0].value == "72.0" and rows[0].patient_id == "7" and rows[0].value_type == "Quantity"
    assert rows[2].value == "bare entry"


def test_pages_landed_twice_count_once_and_xml_gives_nothing(spark):
    one = page(RUN, "Observation", 0, [wrap(obs(1, valueInteger=3))])
    xml = {
        "page_path": f"observation/2026/06/21/bundle_{RUN}_p0000.xml",
        "run_id": RUN,
        "resource": "Observation",
        "bundle": '<Bundle xmlns="http://hl7.org/fhir"/>',
    }
    p = pages_frame(spark, [one, one, xml])
    assert flatten.flatten_pages(p, "Observation").count() == 1
    manifest = page_ops.page_manifest(p).collect()
    assert len(manifest) == 1 and manifest[0].entries == 1 and manifest[0].next_url is None


def test_page_manifest_next_link_and_total(spark):
    a = page(RUN, "Encounter", 0, [], next_url="https://server.test/r4?page=2")
    a["bundle"] = json.dumps({**json.loads(a["bundle"]), "total": 60})
    b = page(RUN, "Encounter", 1, [])
    b["bundle"] = json.dumps({"resourceType": "Bundle", "link": [{"relation": "previous", "url": "x"}]})
    got = {r.page_no: r for r in page_ops.page_manifest(pages_frame(spark, [a, b])).collect()}
    assert got[0].next_url == "https://server.test/r4?page=2" and got[0].declared_total == 60
    assert got[1].next_url is None and got[1].entries == 0 and got[1].declared_total is None


def test_flatten_patient_fields(spark):
    patient = {
        "resourceType": "Patient",
        "id": " 42 ",
        "meta": {"versionId": "3", "lastUpdated": "2026-06-20"},
        "active": True,
        "gender": "female",
        "birthDate": "1990-01-02",
        "name": [{"family": "Ngũyen", "given": ["Ann", "Bé"]}],
        "telecom": [{"system": "email", "value": "a@mail.test"}, {"system": "phone", "value": "555"}],
        "address": [{"city": "São Paulo", "state": "SP", "country": "BR", "postalCode": "01000"}],
    }
    p = pages_frame(spark, [page(RUN, "Patient", 0, [wrap(patient), wrap({"resourceType": "Patient", "id": "43", "name": [{"family": "Solo"}]})])])
    rows = {r.resource_id: r for r in flatten.flatten_pages(p, "Patient").collect()}
    r = rows[" 42 "]
    assert (r.resource_version_id, r.fhir_last_updated, r.active, r.gender, r.birth_date) == ("3", "2026-06-20", True, "female", "1990-01-02")
    assert (r.given_name, r.family_name, r.full_name) == ("Ann Bé", "Ngũyen", "Ann Bé Ngũyen")
    assert r.phone == "a@mail.test"
    assert (r.city, r.state, r.country, r.postal_code) == ("São Paulo", "SP", "BR", "01000")
    s = rows["43"]
    assert (s.given_name, s.full_name, s.phone, s.city) == ("", "Solo", None, None)


def test_flatten_encounter_and_condition(spark):
    enc = {
        "resourceType": "Encounter",
        "id": "e1",
        "status": "finished",
        "class": {"code": "AMB"},
        "type": [{"coding": [{"system": "s", "code": "ET-1"}], "text": "Visit"}],
        "subject": {"reference": "Patient/"},
        "period": {"start": "2026-06-01", "end": "2026-06-02"},
    }
    cond = {
        "resourceType": "Condition",
        "id": "c1",
        "clinicalStatus": {"coding": [{"code": "active"}]},
        "verificationStatus": {"text": "confirmed"},
        "code": {"coding": [{"system": "dx", "code": "D1", "display": "Flu"}]},
        "subject": {"reference": "https://server.test/r4/Patient/7/_history/2"},
        "encounter": {"reference": "Encounter/e1"},
        "onsetPeriod": {"start": "2026-05-30"},
        "recordedDate": "2026-06-01",
    }
    p = pages_frame(spark, [page(RUN, "Encounter", 0, [wrap(enc)]), page(RUN, "Condition", 0, [wrap(cond)])])
    e = flatten.flatten_pages(p, "Encounter").first()
    assert (e.class_code, e.type_system, e.type_code, e.type_display, e.patient_id, e.patient_reference) == (
        "AMB", "s", "ET-1", "Visit", None, "Patient/"
    )
    assert (e.period_start, e.period_end) == ("2026-06-01", "2026-06-02")
    c = flatten.flatten_pages(p, "Condition").first()
    assert (c.clinical_status, c.verification_status, c.code, c.code_display) == ("active", None, "D1", "Flu")
    assert (c.patient_id, c.encounter_id, c.onset_datetime, c.recorded_date) == ("2", "e1", "2026-05-30", "2026-06-01")


def test_bronze_records_lineage_is_one_value_per_search(spark):
    p0 = page(RUN, "Observation", 0, [wrap(obs(1, valueInteger=1))], next_url="u1",
              api_call_timestamp="2026-06-21T06:00:01.000000+00:00", saved_timestamp="2026-06-21T06:00:03.000000+00:00")
    p1 = page(RUN, "Observation", 1, [wrap(obs(2, valueInteger=2))], api_url="https://server.test/r4?page=2",
              api_call_timestamp="2026-06-21T06:00:02.000000+00:00", saved_timestamp="2026-06-21T06:00:04.000000+00:00")
    rows = flatten.bronze_records(pages_frame(spark, [p0, p1]), "Observation").collect()
    assert len(rows) == 2
    lineage = {(r.extraction_timestamp, r.api_url_or_params, r.api_call_timestamp, r.saved_timestamp, r.load_timestamp) for r in rows}
    assert len(lineage) == 1
    x, summary, call, saved, load = lineage.pop()
    assert call == "2026-06-21T06:00:01.000000+00:00" and x == "2026-06-21T06:00:02.000000+00:00"
    assert saved == load == "2026-06-21T06:00:04.000000+00:00"
    parsed = json.loads(summary)
    assert parsed["pages"] == 2 and len(parsed["urls"]) == 2
    assert parsed["params"] == {"_count": "50", "_lastUpdated": "ge2026-06-18"}
    assert json.loads(rows[0].raw_json)["resourceType"] == "Observation"


def test_unknown_type_is_rejected(spark):
    p = pages_frame(spark, [page(RUN, "Observation", 0, [])])
    with pytest.raises(ValueError):
        flatten.bronze_records(p, "Medication")


@pytest.mark.parametrize("resource_type", ["Patient", "Encounter", "Observation", "Condition"])
def test_flattening_bronze_resource_text_gives_its_columns(spark, data_dir, resource_type):
    """Each Bronze row keeps the resource as received next to the columns
    flattened from it; flattening that text again must give the same columns."""
    import os

    from clinlake.plans.lakehouse import read_bronze
    from clinlake.schemas import FLAT_COLUMNS

    cols = FLAT_COLUMNS[resource_type]
    bronze = read_bronze(spark, os.path.join(data_dir, "sf0.01"), resource_type).filter(
        F.get_json_object("raw_json", "$.resourceType") == resource_type
    )
    entries = bronze.select(
        F.lit(resource_type).alias("resource"), F.col("raw_json").alias("resource_json"), *[F.col(c).alias(f"orig_{c}") for c in cols]
    )
    flat = flatten.flatten_resources(entries, resource_type, keep=tuple(f"orig_{c}" for c in cols))
    assert flat.count() == bronze.count() > 0
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"orig_{c}"))
    assert flat.filter(differs).count() == 0
