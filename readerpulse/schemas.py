"""Dataset names, required raw columns and the clean table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Dataset name -> raw table name, as landed.
DATASET_TABLES = {"User": "app_users", "Event": "app_events", "Content": "articles"}

# Columns each cleaning step reads, by dataset.
REQUIRED_COLUMNS = {
    "User": ["deviceid", "lang", "district", "platform", "install_dt", "campaign_id"],
    "Event": ["deviceid", "content_id", "eventtimestamp", "timespent", "eventname"],
    "Content": ["_id", "createdAt", "newsLanguage", "categories", "author"],
}

# The only event names a clean event may carry (exact, case-sensitive).
VALID_EVENT_NAMES = ["Opened", "Shown", "Front", "Back", "Shared"]

# Defaults filled into clean dimension tables.
ORGANIC_CAMPAIGN = "organic"
UNKNOWN_DISTRICT = "Unknown"
UNKNOWN_AUTHOR = "Unknown"
OTHER_LANGUAGE = "other"

# Time spent above this many seconds (three hours) is an idle outlier.
OUTLIER_SECONDS = 10800

CLEAN_USERS = T.StructType([
    T.StructField("deviceid", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("install_dt", T.DateType()),
    T.StructField("campaign_id", T.StringType()),
])

CLEAN_EVENTS = T.StructType([
    T.StructField("deviceid", T.StringType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("eventtimestamp", T.StringType()),
    T.StructField("timespent", T.DoubleType()),
    T.StructField("eventname", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
])

CLEAN_CONTENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("newsLanguage", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("categories_array", T.ArrayType(T.StringType())),
])

FACT_COLUMNS = [
    "deviceid", "user_lang", "district", "platform", "install_dt", "campaign_id",
    "content_id", "eventname", "event_ts", "timespent", "content_lang",
    "categories_array", "author",
]


def raw_schema(dataset: str, with_source: bool = True) -> T.StructType:
    """All-string schema of a raw dataset, optionally with its ``src_file``."""
    cols = list(REQUIRED_COLUMNS[dataset]) + (["src_file"] if with_source else [])
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


def missing_columns(columns: list[str], dataset: str) -> list[str]:
    """Required columns of ``dataset`` absent from ``columns`` (exact names), sorted."""
    present = set(columns)
    return sorted(c for c in REQUIRED_COLUMNS[dataset] if c not in present)


class MissingColumnsError(ValueError):
    """A raw dataset lacks columns its cleaning needs; the message names the dataset."""


def require_columns(columns: list[str], dataset: str) -> None:
    """Raise :class:`MissingColumnsError` naming ``dataset`` if required columns are absent."""
    missing = missing_columns(columns, dataset)
    if missing:
        raise MissingColumnsError(f"dataset {dataset} lacks raw columns: {','.join(missing)}")
