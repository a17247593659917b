"""Bronze to Silver: cleaning, deduplication and type 2 history.

The history operators take the key, ordering and exclusions as arguments so
they work on any flat table.  Merges are joins of a batch against current rows
only; the replay of many runs is computed in one pass with window functions
over per-(key, run) rows instead of one merge per run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinlake.functions.digest import hashed_columns, version_hash
from clinlake.functions.text import nonblank, parse_instant, strip_ws
from clinlake.schemas import HASH_EXCLUDE, HISTORY_COLUMNS

KEY = "resource_id"


def _ts(value: datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def trim_strings(df: DataFrame, skip: Iterable[str] = ("raw_json",)) -> DataFrame:
    """Strip surrounding white space (Unicode included) from every string
    column except ``skip``; blanks stay ``""``, other types are unchanged."""
    skipped = set(skip)
    return df.select(
        *[
            strip_ws(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in skipped
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_missing_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Drop rows whose key is null or blank after stripping; kept rows are
    returned unchanged."""
    return df.filter(nonblank(key))


def clean(df: DataFrame, key: str = KEY) -> DataFrame:
    """Trim first, then drop blank keys, so a padded blank id is dropped."""
    return drop_missing_keys(trim_strings(df), key)


def ranking(df: DataFrame) -> list[Column]:
    """Leading sort keys used to choose the latest row of a key: newest update
    instant (null or junk loses), newest extraction instant, then greatest
    resource text.  ``latest_rows`` appends the whole row as the final key, so
    exact ties are broken the same way on every run."""
    order = []
    for name, alias in (("fhir_last_updated", "_k_updated"), ("extraction_timestamp", "_k_extracted")):
        if name in df.columns:
            order.append(parse_instant(name).alias(alias))
    if "raw_json" in df.columns:
        order.append(F.col("raw_json").alias("_k_raw"))
    return order


def latest_rows(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """The first row of each group by ``ranking``.

    Written as a grouped ``max`` of a struct, so each partition reduces its
    rows to one per group before the shuffle: a key holding a large share of
    all rows costs no more than any other key."""
    cols = df.columns
    best = F.max(F.struct(*ranking(df), F.struct(*[F.col(c) for c in cols]).alias("_row"))).alias("_best")
    agg = df.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]).agg(best)
    return agg.select(*[F.col("_best._row")[c].alias(c) for c in cols])


def latest_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Clean the rows, then keep one row per key: the newest update, then the
    newest extraction, then the greatest resource text."""
    return latest_rows(clean(df, key), [key])


def with_version_hash(df: DataFrame, exclude: Iterable[str] = HASH_EXCLUDE) -> DataFrame:
    return df.withColumn("version_hash", version_hash(df, exclude))


def _open(df: DataFrame, as_of: Column) -> DataFrame:
    return df.withColumns(
        {
            "effective_from": as_of,
            "effective_to": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
        }
    )


def scd2_initial_load(df: DataFrame, as_of: datetime | str | Column, key: str = KEY) -> DataFrame:
    """First versions when no history exists: the latest row per key, its
    version hash, effective from ``as_of``, open-ended and current."""
    latest = latest_per_key(df, key)
    return _open(with_version_hash(latest), _ts(as_of))


def scd2_adopt_table(df: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Give a plain table the history columns it lacks (effective from
    ``as_of``, open-ended, current, empty hash).  The empty hash makes each row
    re-versioned when its key next arrives."""
    defaults = {
        "version_hash": F.lit(""),
        "effective_from": _ts(as_of),
        "effective_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    }
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})


def current_rows(history: DataFrame) -> DataFrame:
    """Rows of a history table whose flag is true (or absent)."""
    if "is_current" not in history.columns:
        return history
    return history.filter(F.coalesce(F.col("is_current"), F.lit(True)))


def scd2_changes(history: DataFrame, batch: DataFrame, key: str = KEY, hash_col: str = "version_hash") -> DataFrame:
    """Classify each key of a (one row per key) batch against the current
    history rows: ``new``, ``changed`` (null-safe hash difference) or
    ``unchanged``."""
    if hash_col not in batch.columns:
        batch = with_version_hash(batch)
    cur = current_rows(history).select(F.col(key).alias("_hk"), F.col(hash_col).alias("_hh"))
    b = batch.select(key, hash_col)
    j = b.join(cur, b[key] == cur["_hk"], "left")
    change = (
        F.when(F.col("_hk").isNull(), F.lit("new"))
        .when(~F.col(hash_col).eqNullSafe(F.col("_hh")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(F.col(key), change.alias("change"))


def _conform(df: DataFrame, types: dict) -> DataFrame:
    """Select ``types``' columns in order, casting, with nulls for missing ones."""
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    )


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    as_of: datetime | str | Column,
    key: str = KEY,
    hash_col: str = "version_hash",
    exclude: Iterable[str] = HASH_EXCLUDE,
    check_unique: bool = True,
    skip_stale: bool = False,
) -> DataFrame:
    """Merge a batch (at most one row per key) into type 2 history.

    Current rows of changed keys close at ``as_of``; changed and new keys open
    a version at ``as_of``.  Unchanged keys keep their row and lineage, closed
    rows and keys absent from the batch stay as they are (no deletes), and a
    hash supplied with the batch is used as is.  A batch column the history
    lacks is added, null in earlier rows.  A batch with a repeated key is
    rejected (``check_unique``; callers that already reduced the batch with
    ``latest_per_key`` may skip the check).  With ``skip_stale``, batch rows
    whose update instant is earlier than their key's current version (a null
    instant being earlier than any) are left out first.

    Current rows meet only the batch's key set, through a semi and an anti
    join whose build side is the batch: when the batch is small, adaptive
    execution broadcasts it and the current rows are read but never
    shuffled.  The version logic then runs on the affected rows only."""
    ts = _ts(as_of)
    if check_unique:
        repeated = batch.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"batch holds more than one row for {key} {repeated[0][key]!r}; reduce it with latest_per_key first")
    if hash_col not in batch.columns:
        batch = with_version_hash(batch, exclude)
    history = scd2_adopt_table(history, ts)
    types = {f.name: f.dataType for f in history.schema.fields}
    for f in batch.schema.fields:
        types.setdefault(f.name, f.dataType)
    history = _conform(history, types)

    is_cur = F.coalesce(F.col("is_current"), F.lit(True))
    closed = history.filter(~is_cur)
    current = history.filter(is_cur)

    keys = batch.select(F.col(key).alias("_bk"))
    untouched = current.join(keys, current[key] == keys["_bk"], "left_anti")
    affected = current.join(keys, current[key] == keys["_bk"], "left_semi")

    prior = affected.select(*[F.col(c).alias(f"_p_{c}") for c in types])
    j = batch.join(prior, batch[key] == prior[f"_p_{key}"], "left")
    has_prior = F.col(f"_p_{key}").isNotNull()
    stale = F.lit(False)
    if skip_stale:
        inst, prior_inst = parse_instant("fhir_last_updated"), parse_instant("_p_fhir_last_updated")
        stale = has_prior & prior_inst.isNotNull() & (inst.isNull() | (inst < prior_inst))
    changed = has_prior & ~stale & ~F.col(hash_col).eqNullSafe(F.col(f"_p_{hash_col}"))

    # One pass over the affected rows: each gives its prior current row
    # (closed at as_of when its key changed; a stale batch row leaves it as
    # it was) and, for a new or changed key, the batch row opened at as_of.
    prior_row = F.struct(
        *[
            (F.when(changed, ts).otherwise(F.col(f"_p_{c}")) if c == "effective_to"
             else F.when(changed, F.lit(False)).otherwise(F.col(f"_p_{c}")) if c == "is_current"
             else F.col(f"_p_{c}")).cast(t).alias(c)
            for c, t in types.items()
        ]
    )
    opened_values = {"effective_from": ts, "effective_to": F.lit(None), "is_current": F.lit(True)}
    opened_row = F.struct(
        *[
            (opened_values[c] if c in opened_values else F.col(c) if c in batch.columns else F.lit(None)).cast(t).alias(c)
            for c, t in types.items()
        ]
    )
    rows = F.array(F.when(has_prior, prior_row), F.when(~has_prior | changed, opened_row))
    emitted = (
        j.select(F.explode(rows).alias("_o"))
        .filter(F.col("_o").isNotNull())
        .select(*[F.col(f"_o.{c}").alias(c) for c in types])
    )
    out = _conform(closed, types)
    for part in (untouched, emitted):
        out = out.unionByName(_conform(part, types))
    return out


def drop_stale(batch: DataFrame, history: DataFrame, key: str = KEY) -> DataFrame:
    """Drop batch rows whose update instant is earlier than their key's current
    version (a null instant is earlier than any instant).  Current rows are
    first narrowed to the batch's keys with a semi join."""
    keys = batch.select(F.col(key).alias("_bk"))
    cur = current_rows(history)
    cur = cur.join(keys, cur[key] == keys["_bk"], "left_semi").select(
        F.col(key).alias("_sk"), parse_instant("fhir_last_updated").alias("_cur_inst")
    )
    j = batch.join(cur, batch[key] == cur["_sk"], "left")
    inst = parse_instant("fhir_last_updated")
    stale = F.col("_sk").isNotNull() & F.col("_cur_inst").isNotNull() & (inst.isNull() | (inst < F.col("_cur_inst")))
    return j.filter(~stale).drop("_sk", "_cur_inst")


def scd2_replay(
    df: DataFrame,
    batch_col: str = "extraction_timestamp",
    key: str = KEY,
    exclude: Iterable[str] = HASH_EXCLUDE,
) -> DataFrame:
    """Full type 2 history from merging the batches of ``df`` (rows grouped by
    ``batch_col``) one after another in ascending instant order, each batch
    merged at its own instant.

    Equivalent to a loop of ``latest_per_key`` + stale drop + ``scd2_merge``
    per batch, computed in one pass:

    1. clean and reduce to one row per (key, batch) with the grouped ranking
       (map-side pre-aggregation, so hot keys and repeats shrink first);
    2. per key in batch order, drop a row whose update instant is earlier than
       the newest instant of the key's earlier batches (the current version's
       instant never decreases, and dropped rows are below it);
    3. open a version wherever the hash differs from the previous kept row;
    4. close each version where the next one opens.

    Steps 2-4 window over at most one row per key and batch, so no task ever
    holds more than the number of batches for a key."""
    cleaned = clean(df, key)
    per_batch = latest_rows(cleaned, [key, batch_col])
    hashed = with_version_hash(per_batch, exclude).withColumns(
        {"_bi": parse_instant(batch_col), "_ui": parse_instant("fhir_last_updated")}
    )
    by_key = Window.partitionBy(key).orderBy(F.col("_bi").asc_nulls_first(), F.col(batch_col))
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    with_prev = hashed.withColumn("_prev_max", F.max("_ui").over(earlier)).withColumn(
        "_seen", F.count(F.lit(1)).over(earlier)
    )
    stale = (F.col("_seen") > 0) & F.col("_prev_max").isNotNull() & (
        F.col("_ui").isNull() | (F.col("_ui") < F.col("_prev_max"))
    )
    kept = with_prev.filter(~stale)
    versions = kept.withColumn("_prev_hash", F.lag("version_hash").over(by_key)).filter(
        F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("version_hash"))
    )
    opened = versions.withColumns(
        {
            "effective_from": F.col("_bi"),
            "effective_to": F.lead("_bi").over(by_key),
            # the last version of a key is current, even if times are unreadable
            "is_current": F.lead(F.lit(1)).over(by_key).isNull(),
        }
    )
    out = opened
    return out.select(*per_batch.columns, *HISTORY_COLUMNS)


def incremental_lookback(df: DataFrame, as_of: datetime | str | Column, days: int = 3) -> DataFrame:
    """Rows updated on or after the UTC date ``days`` before ``as_of``'s date;
    no upper bound.  Null or unparseable update times are dropped."""
    start = F.date_sub(F.to_date(_ts(as_of)), days)
    inst = parse_instant("fhir_last_updated")
    return df.filter(inst.isNotNull() & (F.to_date(inst) >= start))


def current_snapshot(history: DataFrame) -> DataFrame:
    """Current rows of a history table (one per key)."""
    return history.filter(F.col("is_current"))


def field_changes(history: DataFrame, key: str = KEY) -> DataFrame:
    """Every field that differs between consecutive versions of a key, with its
    old and new value as text: key, changed_at, field, old_value, new_value.
    One window pass; only fields that ``version_hash`` covers are compared."""
    fields = [c for c in hashed_columns(history) if c != key]
    values = F.struct(*(F.col(c).cast("string").alias(c) for c in fields))
    by_key = Window.partitionBy(key).orderBy(F.col("effective_from").asc_nulls_first())
    pairs = history.select(key, "effective_from", values.alias("new")).withColumn("old", F.lag("new").over(by_key))
    each = F.array(*(F.struct(F.lit(c).alias("field"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in fields))
    changed = F.filter(each, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    found = pairs.filter("old IS NOT NULL").select(key, F.col("effective_from").alias("changed_at"), F.explode(changed).alias("f"))
    return found.select(key, "changed_at", "f.*")


def step_changes(current: DataFrame, batches: DataFrame, batch_col: str, key: str = KEY) -> DataFrame:
    """What merging ``batches`` one after another, in the order of
    ``batch_col``, does to each key: new, changed, unchanged or stale.

    ``current`` has the current versions to begin with.  One window pass over at
    most one row per key and batch takes the place of a merge per batch: a row
    is stale if its update instant is before the newest one so far, and changed
    if its hash differs from the last row that was not stale."""
    latest = with_version_hash(latest_rows(clean(batches, key), [key, batch_col]), (*HASH_EXCLUDE, batch_col))
    columns = [key, parse_instant("fhir_last_updated").alias("updated"), "version_hash"]
    rows = current.select(F.lit(None).cast("string").alias("batch"), *columns).union(latest.select(F.col(batch_col).cast("string"), *columns))
    by_key = Window.partitionBy(key).orderBy(F.col("batch").asc_nulls_first())
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("updated").over(earlier)
    ranked = rows.withColumns({"first": F.row_number().over(by_key) == 1, "newest": newest})
    stale = ~F.col("first") & F.col("newest").isNotNull() & (F.col("updated").isNull() | (F.col("updated") < F.col("newest")))
    ranked = ranked.withColumn("kept", F.when(~stale, F.col("version_hash")))
    before = F.last("kept", ignorenulls=True).over(earlier)
    change = F.when(stale, "stale").when(F.col("first"), "new").when(F.col("kept") != F.col("before"), "changed").otherwise("unchanged")
    return ranked.withColumn("before", before).filter("batch IS NOT NULL").select(key, F.col("batch").alias(batch_col), change.alias("change"))
