"""Cleaning: raw text tables to typed, valid, one-row-per-key tables.

De-duplication keeps a preferred row per key with ``min`` over a struct of
sort keys. That is a plain hash aggregate: partial aggregation runs before the
shuffle, so a key repeated millions of times (a hot device) costs one row per
task, not one oversized window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.parsing import (
    epoch_millis,
    iso_timestamp,
    lenient_double,
    strict_date,
    with_event_time,
    zero_if_missing,
)
from readerpulse.operators.joins import DEVICE_SHARES, SHARE, broadcast_if_small
from readerpulse.schemas import (
    ORGANIC_CAMPAIGN,
    OTHER_LANGUAGE,
    UNKNOWN_AUTHOR,
    UNKNOWN_DISTRICT,
    VALID_EVENT_NAMES,
    require_columns,
)

USER_KEY = ["deviceid"]
EVENT_KEY = ["deviceid", "content_id", "eventtimestamp", "eventname"]
CONTENT_KEY = ["_id"]


# Single steps ------------------------------------------------------------

def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def keep_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose ``col`` is exactly one of ``allowed``; NULL is dropped."""
    return df.where(F.col(col).isin(list(allowed)))


def lenient_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read text columns as ``double``, ``bigint``, ``date`` or ``timestamp``; unreadable text becomes NULL."""
    readers = {"double": lenient_double, "bigint": epoch_millis, "date": strict_date, "timestamp": iso_timestamp}
    return df.withColumns({column: readers[kind](column) for column, kind in types.items()})


def uppercase(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Upper-case ``cols``; NULL stays NULL, nothing is trimmed."""
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN in double columns) per column."""
    return df.fillna(defaults)


def split_list(df: DataFrame, src: str, dst: str, sep: str = "|") -> DataFrame:
    """Split ``src`` on the literal ``sep`` into array ``dst``.

    Empty, blank-led and repeated tokens are kept in order; NULL stays NULL.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return df.withColumn(dst, F.split(F.col(src), pattern, -1))


def asc_nulls_last(col: str | Column) -> list[Column]:
    """Sort-key pair ordering ``col`` ascending with NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def prefer_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` keys are smallest.

    ``order`` is a list of column expressions compared left to right (build
    NULL-last keys with :func:`asc_nulls_last`). Every output column appears
    after the order keys in the compared struct, so the pick is deterministic.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    value_fields = [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*order_fields, *value_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


# Users -----------------------------------------------------------------

def typed_users(raw: DataFrame, *extra: str) -> DataFrame:
    """Row rules of user cleaning, before the one-row-per-device step; ``extra`` columns are kept as they are."""
    require_columns(raw.columns, "User")
    return (require_keys(raw, USER_KEY)
            .select("deviceid", "lang", "district", F.upper("platform").alias("platform"),
                    strict_date("install_dt").alias("install_dt"), "campaign_id", *extra))


def user_preference() -> list[Column]:
    """Earliest install date, then smallest lang, district, platform, campaign; NULL last."""
    keys: list[Column] = []
    for c in ["install_dt", "lang", "district", "platform", "campaign_id"]:
        keys += asc_nulls_last(c)
    return keys


def pick_users(typed: DataFrame) -> DataFrame:
    """One preferred row per device, before defaults are filled."""
    return prefer_one(typed, USER_KEY, user_preference(),
                      ["lang", "district", "platform", "install_dt", "campaign_id"])


def finish_users(picked: DataFrame, *extra: str) -> DataFrame:
    """Fill dimension defaults: organic campaign, unknown district."""
    return fill_defaults(picked, {"campaign_id": ORGANIC_CAMPAIGN, "district": UNKNOWN_DISTRICT}).select(
        "deviceid", "lang", "district", "platform", "install_dt", "campaign_id", *extra)


def clean_users(raw: DataFrame) -> DataFrame:
    """Raw device records to one typed row per device."""
    return finish_users(pick_users(typed_users(raw)))


def user_history(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every version of each device's record, with the time span in which it held.

    Each landed file gives one record per device, picked and typed as in
    :func:`clean_users`. A version starts with a device's first record and
    with each one that differs from the record before it. Files follow each
    other by landing time, then name; files that the manifest lacks come first.
    """
    attributes = ["lang", "district", "platform", "install_dt", "campaign_id"]
    records = finish_users(prefer_one(typed_users(raw, "src_file"), [*USER_KEY, "src_file"], user_preference(), attributes), "src_file")
    files = manifest.select(F.col("file_name").alias("src_file"), "landed_at")
    in_order = Window.partitionBy("deviceid").orderBy(F.asc_nulls_first("landed_at"), "src_file")
    record = F.struct(*attributes)
    before = F.lag(record).over(in_order)
    versions = (records.join(broadcast_if_small(files), "src_file", "left")
                .withColumn("changed", before.isNull() | ~record.eqNullSafe(before)).where("changed"))
    following = F.lead(F.struct("landed_at")).over(in_order)
    return versions.select(
        "deviceid", F.row_number().over(in_order).alias("version"), *attributes, F.col("landed_at").alias("valid_from"),
        following["landed_at"].alias("valid_to"), following.isNull().alias("is_current"))


# Events ----------------------------------------------------------------

def valid_events(raw: DataFrame) -> DataFrame:
    """Row rules of event cleaning: valid name, device and article present."""
    require_columns(raw.columns, "Event")
    kept = keep_values(raw, "eventname", VALID_EVENT_NAMES)
    return require_keys(kept, ["deviceid", "content_id"])


def typed_events(raw: DataFrame, *extra: str) -> DataFrame:
    """Valid raw events with ``timespent`` as a double (missing time is 0); ``extra`` columns are kept as they are."""
    return valid_events(raw).select(
        "deviceid", "content_id", "eventtimestamp", "eventname",
        zero_if_missing(lenient_double("timespent")).alias("timespent"), *extra)


def merge_event_copies(typed: DataFrame) -> DataFrame:
    """One row per event key with the largest time spent, and its event time.

    ``event_ts`` depends only on the key's raw time text, so it is derived
    after the aggregate, once per clean row.

    Events hardly repeat, so merging before the shuffle would hold most rows of
    a scan split in memory for little. Rows are dealt by device and article
    first: reports that go on to group by both, and more, need no other shuffle.
    """
    merged = typed.repartition("deviceid", "content_id").groupBy(*EVENT_KEY).agg(F.max("timespent").alias("timespent"))
    return with_event_time(merged).select(
        "deviceid", "content_id", "eventtimestamp", "timespent", "eventname", "event_ts")


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw events to typed, valid, de-duplicated rows."""
    return merge_event_copies(typed_events(raw))


def clean_events_by_device(raw: DataFrame) -> DataFrame:
    """Clean events with their ``device_share``, dealt so that :func:`join_devices` needs no other shuffle of them."""
    typed = typed_events(raw).withColumn(SHARE, F.pmod(F.hash("content_id"), F.lit(DEVICE_SHARES)))
    dealt = typed.repartition("deviceid", SHARE)
    return with_event_time(dealt.groupBy(SHARE, *EVENT_KEY).agg(F.max("timespent").alias("timespent")))


# Content ---------------------------------------------------------------

def typed_content(raw: DataFrame, *extra: str) -> DataFrame:
    """Row rules of article cleaning, before the one-row-per-article step; ``extra`` columns are kept as they are."""
    require_columns(raw.columns, "Content")
    return require_keys(raw, CONTENT_KEY).select(
        "_id", iso_timestamp("createdAt").alias("createdAt"), "newsLanguage", "categories", "author", *extra)


def content_preference() -> list[Column]:
    """Latest creation time, then smallest raw language, categories, author; NULL last."""
    keys = [F.col("createdAt").isNull(), -F.unix_micros("createdAt")]
    for c in ["newsLanguage", "categories", "author"]:
        keys += asc_nulls_last(c)
    return keys


def pick_content(typed: DataFrame) -> DataFrame:
    """One preferred row per article, raw values kept."""
    return prefer_one(typed, CONTENT_KEY, content_preference(),
                      ["createdAt", "newsLanguage", "categories", "author"])


def finish_content(picked: DataFrame) -> DataFrame:
    """Category list, default author and language, upper-cased language."""
    out = split_list(picked, "categories", "categories_array")
    out = fill_defaults(out, {"author": UNKNOWN_AUTHOR, "newsLanguage": OTHER_LANGUAGE})
    out = uppercase(out, ["newsLanguage"])
    return out.select("_id", "createdAt", "newsLanguage", "categories", "author", "categories_array")


def clean_content(raw: DataFrame) -> DataFrame:
    """Raw article records to one typed row per article with a category list."""
    return finish_content(pick_content(typed_content(raw)))
