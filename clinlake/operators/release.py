"""Records that leave the lakehouse: whole for one patient, or without anything
that identifies one."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.fhir import states_other_type
from clinlake.functions.text import col_of, nonblank
from clinlake.operators.marts import observations_numeric
from clinlake.operators.ordering import with_group_index
from clinlake.operators.timeline import patient_facts
from clinlake.schemas import RESOURCE_TYPES

#: Resources in one bundle of an exported record.
PAGE_SIZE = 50
#: Ages above this one are too rare to be told apart.
OLDEST = 89


def keyed_digest(text: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal digits.  The key becomes part of the
    query plan, so event logs of the session must be kept as safe as the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, col_of(text).cast("binary")), 256))), 256)


def deidentified(facts: tuple[DataFrame, DataFrame, DataFrame], patients: DataFrame, secret: str) -> DataFrame:
    """Every fact of every patient with a pseudonym for the patient, the day since
    the patient's first fact and the age in years.

    ``facts`` are the encounters, observations and conditions; ``patients`` has
    gender, state and birth_date by patient_id.  Ages above ``OLDEST`` are given as
    the next year, those below 0 as null.  Only numeric quantities keep their
    value.  Rows are sorted by pseudonym, so their order tells nothing of the ids."""
    rows = patient_facts(*facts)
    values = observations_numeric(facts[1]).select(
        F.lit("observation").alias("kind"), F.col("observation_id").alias("fact_id"), F.col("value_num").alias("value"), F.col("value_unit").alias("unit")
    )
    born = F.regexp_extract("birth_date", "^[0-9]{4}", 0).try_cast("int")
    known = patients.select("patient_id", "gender", "state", born.alias("born"))
    people = rows.groupBy("patient_id").agg(F.to_date(F.min("happened_at")).alias("first")).join(known, "patient_id", "left")
    age = F.year("happened_at") - F.col("born")
    return (
        rows.join(values, ["kind", "fact_id"], "left")
        .join(people, "patient_id")
        .select(
            keyed_digest("patient_id", secret).alias("pseudonym"),
            "gender",
            "state",
            "kind",
            "code",
            F.date_diff(F.to_date("happened_at"), F.col("first")).cast("long").alias("day"),
            F.when(age >= 0, F.least(age, F.lit(OLDEST + 1))).cast("long").alias("age"),
            "value",
            "unit",
        )
        .sortWithinPartitions("pseudonym", "day", "kind", "code", "value")
    )


def patient_records(current: Mapping[str, DataFrame]) -> DataFrame:
    """The current record of every patient as bundles of ``PAGE_SIZE`` resources:
    patient_id, page_no from 0, resources (type and id of each entry) and bundle.

    ``current`` has the current rows by type.  A record is ordered by type, then
    id.  Resources are copied as they were received; one whose text is no JSON
    object has an entry with its URL only.  Rows that hold another type of
    resource are left out, as are facts without a patient.  A patient with most
    of all rows is numbered and packed in several tasks."""
    parts = []
    for rank, kind in enumerate(RESOURCE_TYPES):
        rows = current[kind].filter(~states_other_type("raw_json", kind))
        owner = F.col("resource_id" if kind == "Patient" else "patient_id")
        parts.append(rows.filter(nonblank(owner)).select(owner.alias("patient_id"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "resource_id", "raw_json"))
    numbered = with_group_index(reduce(DataFrame.unionByName, parts), "patient_id", ["rank", "resource_id"], "at", start=0)

    name = F.concat_ws("/", "kind", "resource_id")
    # The closing brace of the URL's object gives way to the resource.
    url = F.to_json(F.struct(name.alias("fullUrl")))
    resource = F.when(F.json_object_keys("raw_json").isNotNull(), F.concat(F.lit(',"resource":'), "raw_json", F.lit("}")))
    entry = F.concat(F.expr("left(url, length(url) - 1)"), F.coalesce(resource, F.lit("}")))
    page = F.floor(F.col("at") / PAGE_SIZE)
    items = numbered.withColumn("url", url).select("patient_id", page.alias("page_no"), F.struct("at", name.alias("name"), entry.alias("entry")).alias("item"))
    # The first resource of a page also tells the page before that it is not the last.
    starts = (F.col("item.at") % PAGE_SIZE == 0) & (F.col("page_no") > 0)
    own = F.struct("page_no", "item")
    notice = F.when(starts, F.struct((F.col("page_no") - 1).alias("page_no"), F.lit(None).cast(items.schema["item"].dataType).alias("item")))
    sent = items.select("patient_id", F.explode(F.array_compact(F.array(own, notice))).alias("sent")).select("patient_id", "sent.*")
    pages = sent.groupBy("patient_id", "page_no").agg(F.array_sort(F.collect_list("item")).alias("items"), F.bool_or(F.col("item").isNull()).alias("more"))

    def link(relation: str, number: Column) -> Column:
        address = F.concat(F.lit("Patient/"), F.url_encode("patient_id"), F.lit("/$everything?page="), number.cast("string"))
        return F.struct(F.lit(relation).alias("relation"), address.alias("url"))

    links = F.array_compact(F.array(link("self", F.col("page_no")), F.when(F.col("more"), link("next", F.col("page_no") + 1))))
    bundle = F.concat(
        F.lit('{"resourceType":"Bundle","type":"searchset","link":'),
        F.to_json(links),
        F.lit(',"entry":['),
        F.array_join("items.entry", ","),
        F.lit("]}"),
    )
    return pages.select("patient_id", "page_no", F.col("items.name").alias("resources"), bundle.alias("bundle"))
