
from clinlake.operators import audit, history, marts
from clinlake.schemas import silver_schema


def current(spark, resource_type, rows):
    """Current Silver rows from dicts (missing columns null)."""
    schema = silver_schema(resource_type)
    full = [tuple(r.get(f.name, True if f.name == "is_current" else None) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_patient_summary_counts_without_multiplying(spark):
    pats = current(spark, "Patient", [{"resource_id": "1", "full_name": "A"}, {"resource_id": "2", "full_name": "B"}])
    encs = current(spark, "Encounter", [{"resource_id": "e1", "patient_id": "1"}, {"resource_id": "e2", "patient_id": "1"}, {"resource_id": "e3", "patient_id": "99"}])
    obs = current(spark, "Observation", [{"resource_id": f"o{i}", "patient_id": "1"} for i in range(3)] + [{"resource_id": "o9", "patient_id": None}])
    cond = current(spark, "Condition", [{"resource_id": "c1", "patient_id": "1"}])
    s = marts.patient_summary(
        marts.dim_patient(pats), marts.fact_encounter(encs), marts.fact_observation(obs), marts.fact_condition(cond)
    )
    got = {r.patient_id: (r.encounter_count, r.observation_count, r.condition_count) for r in s.collect()}
    assert got == {"1": (2, 3, 1), "2": (0, 0, 0)}


def test_empty_inputs_keep_schema(spark):
    empty = {t: current(spark, t, []) for t in ("Patient", "Encounter", "Observation", "Condition")}
    dim = marts.dim_patient(empty["Patient"])
    s = marts.patient_summary(dim, marts.fact_encounter(empty["Encounter"]), marts.fact_observation(empty["Observation"]), marts.fact_condition(empty["Condition"]))
    assert s.count() == 0 and s.columns[-3:] == ["encounter_count", "observation_count", "condition_count"]
    codes = marts.dim_condition_code(empty["Condition"])
    assert codes.count() == 0 and codes.columns == ["condition_code_sk", "code_system", "code", "code_display"]


def test_condition_codes_dense_and_star_navigation(spark):
    cond = current(
        spark,
        "Condition",
        [
            {"resource_id": "c1", "code_system": "dx", "code": "D1", "code_display": "Flu", "encounter_id": "e1"},
            {"resource_id": "c2", "code_system": "dx", "code": "D1", "code_display": "Influenza"},
            {"resource_id": "c3", "code_system": None, "code": "D1", "code_display": None},
            {"resource_id": "c4", "code_system": "dx2", "code": "D1", "code_display": "Flu"},
            {"resource_id": "c5", "code_system": "dx", "code": None, "code_display": "no code"},
            {"resource_id": "c6", "code_system": "dx", "code": "D1", "code_display": "Flu"},
        ],
    )
    codes = marts.dim_condition_code(cond).orderBy("condition_code_sk").collect()
    assert [(r.condition_code_sk, r.code_system, r.code_display) for r in codes] == [
        (1, None, None),
        (2, "dx", "Flu"),
        (3, "dx", "Influenza"),
        (4, "dx2", "Flu"),
    ]
    enc = current(spark, "Encounter", [{"resource_id": "e1", "status": "finished"}])
    obs = current(spark, "Observation", [{"resource_id": "o1", "encounter_id": "e1"}, {"resource_id": "o2", "encounter_id": None}, {"resource_id": "o3", "encounter_id": "gone"}])
    nav = marts.star_navigation(marts.fact_encounter(enc), marts.fact_observation(obs), cond, marts.dim_condition_code(cond))
    got = {(r.fact, r.fact_id): (r.encounter_status, r.condition_code_sk) for r in nav.collect()}
    assert len(got) == nav.count() == 9
    assert got[("condition", "c1")] == ("finished", 2)
    assert got[("condition", "c3")] == (None, 1)
    assert got[("condition", "c5")] == (None, None)
    assert got[("observation", "o1")] == ("finished", None)
    assert got[("observation", "o2")] == (None, None) and got[("observation", "o3")] == (None, None)


def test_observations_numeric_keeps_unreadable_values(spark):
    obs = current(
        spark,
        "Observation",
        [
            {"resource_id": "1", "value": "72", "value_type": "Quantity"},
            {"resource_id": "2", "value": "72.0", "value_type": "Quantity"},
            {"resource_id": "3", "value": "< 5", "value_type": "Quantity"},
            {"resource_id": "4", "value": "NaN", "value_type": "Quantity"},
            {"resource_id": "5", "value": "text", "value_type": "String"},
        ],
    )
    got = {r.observation_id: r.value_num for r in marts.observations_numeric(marts.fact_observation(obs)).collect()}
    assert got == {"1": 72.0, "2": 72.0, "3": None, "4": None}


def test_top_patients_and_preview_are_repeatable(spark):
    rows = [(str(i), f"n{i}", None, None, None, None, 0, i % 3, 0) for i in range(30)]
    summary = spark.createDataFrame(
        rows,
        "patient_id string, full_name string, gender string, birth_date string, city string, state string, "
        "encounter_count long, observation_count long, condition_count long",
    ).repartition(5)
    top = audit.top_patients(summary, 4).orderBy("rank").collect()
    assert [(r.rank, r.patient_id) for r in top] == [(1, "11"), (2, "14"), (3, "17"), (4, "2")]
    preview = [r.patient_id for r in audit.summary_preview(summary, 3).collect()]
    assert preview == ["0", "1", "10"]


def test_distinct_patients_approx_within_two_percent(spark):
    df = spark.range(200000).selectExpr("cast(id % 50000 as string) as patient_id")
    est = audit.distinct_patients_approx(df).first()[0]
    assert abs(est - 50000) / 50000 < 0.02


def test_row_index_is_dense_across_partitions(spark):
    from clinlake.operators.ordering import with_row_index

    df = spark.range(1000).selectExpr("cast(id * 7 % 1000 as long) as k").repartition(7)
    got = [r.i for r in with_row_index(df, ["k"], "i").orderBy("k").collect()]
    assert got == list(range(1, 1001))


def test_version_summary_counts(spark):
    rows = spark.createDataFrame(
        [("1", "2026-06-01", "2026-06-01T00:00:00Z", "A", "r"), ("1", "2026-06-02", "2026-06-02T00:00:00Z", "B", "r")],
        "resource_id string, fhir_last_updated string, extraction_timestamp string, gender string, raw_json string",
    )
    h = history.scd2_replay(rows)
    got = audit.version_summary({"Patient": h}).first()
    assert (got.total_versions, got.current_rows, got.historical_rows) == (2, 1, 1)

