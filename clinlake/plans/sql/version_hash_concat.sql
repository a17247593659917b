-- Digest of the non-excluded columns in table order, null as empty text,
-- joined by two pipes.
SELECT resource_id, extraction_timestamp,
       sha256(concat_ws('||', coalesce(resource_id, ''), coalesce(resource_type, ''), coalesce(resource_version_id, ''),
              coalesce(fhir_last_updated, ''), coalesce(CAST(active AS VARCHAR), ''), coalesce(gender, ''),
              coalesce(birth_date, ''), coalesce(family_name, ''), coalesce(given_name, ''), coalesce(full_name, ''),
              coalesce(phone, ''), coalesce(city, ''), coalesce(state, ''), coalesce(country, ''),
              coalesce(postal_code, ''))) AS version_hash
FROM bronze_patient
