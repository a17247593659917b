CREATE OR REPLACE TEMPORARY FUNCTION flatten_observation(resource_text STRING)
RETURNS ARRAY<STRUCT<
  resource_id: STRING, resource_type: STRING, resource_version_id: STRING, fhir_last_updated: STRING, status: STRING,
  code_system: STRING, code: STRING, code_display: STRING, patient_id: STRING, patient_reference: STRING,
  encounter_id: STRING, encounter_reference: STRING, effective_datetime: STRING,
  value: STRING, value_unit: STRING, value_type: STRING>>
RETURN transform(
  filter(
    -- Numbers become strings first, so that they keep their text.
    array(struct(from_json(regexp_replace(resource_text, r'@NUMBER', r'$1"$2"'), '@RESOURCE') AS r, json_object_keys(resource_text) AS k)),
    o -> o.k IS NOT NULL AND o.r.resourceType = 'Observation'),
  o -> named_struct(
    'resource_id', o.r.id,
    'resource_type', 'Observation',
    'resource_version_id', o.r.meta.versionId,
    'fhir_last_updated', o.r.meta.lastUpdated,
    'status', o.r.status,
    'code_system', get(o.r.code.coding, 0).system,
    'code', get(o.r.code.coding, 0).code,
    'code_display', coalesce(nullif(get(o.r.code.coding, 0).display, ''), o.r.code.text),
    'patient_id', nullif(substring_index(o.r.subject.reference, '/', -1), ''),
    'patient_reference', o.r.subject.reference,
    'encounter_id', nullif(substring_index(o.r.encounter.reference, '/', -1), ''),
    'encounter_reference', o.r.encounter.reference,
    'effective_datetime', coalesce(nullif(o.r.effectiveDateTime, ''), o.r.effectivePeriod.start),
    'value', CASE
      WHEN array_contains(o.k, 'valueQuantity') THEN o.r.valueQuantity.value
      WHEN array_contains(o.k, 'valueString') THEN o.r.valueString
      WHEN array_contains(o.k, 'valueCodeableConcept') THEN coalesce(
        nullif(coalesce(nullif(get(o.r.valueCodeableConcept.coding, 0).display, ''), o.r.valueCodeableConcept.text), ''),
        get(o.r.valueCodeableConcept.coding, 0).code)
      WHEN array_contains(o.k, 'valueBoolean') THEN initcap(o.r.valueBoolean)
      WHEN array_contains(o.k, 'valueInteger') THEN o.r.valueInteger
    END,
    'value_unit', CASE WHEN array_contains(o.k, 'valueQuantity') THEN o.r.valueQuantity.unit END,
    'value_type', CASE
      WHEN array_contains(o.k, 'valueQuantity') THEN 'Quantity'
      WHEN array_contains(o.k, 'valueString') THEN 'String'
      WHEN array_contains(o.k, 'valueCodeableConcept') THEN 'CodeableConcept'
      WHEN array_contains(o.k, 'valueBoolean') THEN 'Boolean'
      WHEN array_contains(o.k, 'valueInteger') THEN 'Integer'
    END))
