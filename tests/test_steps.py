"""Sources, sinks and single cleaning steps as queries over a data folder."""

import pytest
from pyspark.sql import functions as F

from readerpulse import jobs
from readerpulse.functions.parsing import epoch_millis
from readerpulse.lake import Lake
from readerpulse.sources.tables import rows_of_files
from tests.compare import same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_csv_round_trip_keeps_text_and_reads_empty_as_null(spark, folder):
    raw = Lake(spark, folder).raw_events()
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    assert same_rows(jobs.csv_scan(spark, folder).collect(), expected.collect())


def test_views_count_each_table(spark, folder):
    lake = Lake(spark, folder)
    got = {r.view_name: r.rows for r in jobs.sql_views(spark, folder).collect()}
    assert got["raw_events"] == lake.raw_events().count()
    assert got["clean_events"] == got["enriched_events"] == lake.events().count()


def test_parquet_sinks_and_scan(spark, folder):
    lake = Lake(spark, folder)
    assert same_rows(jobs.parquet_overwrite(spark, folder).collect(), lake.users().collect())
    (row,) = jobs.parquet_repartitioned(spark, folder).collect()
    assert row.files == 5 and row.rows == lake.events().count()
    scan = jobs.parquet_scan(spark, folder)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(eventname), EqualTo(eventname,Opened)]" in plan
    assert scan.count() == lake.events().where(F.col("eventname") == "Opened").count()


def test_single_steps(spark, folder):
    raw_events = Lake(spark, folder).raw_events()
    assert jobs.drop_null_keys(spark, folder).where(F.col("deviceid").isNull()).count() == 0
    assert {r.eventname for r in jobs.filter_allowed_values(spark, folder).select("eventname").distinct().collect()} \
        <= {"Opened", "Shown", "Front", "Back", "Shared"}
    assert jobs.lenient_cast(spark, folder).count() == raw_events.count()
    assert jobs.epoch_millis_to_timestamp(spark, folder).where(
        F.col("eventtimestamp").rlike("^[0-9]{13}$") & F.col("event_ts").isNull()).count() == 0
    assert jobs.normalize_case(spark, folder).where(F.col("platform") != F.upper("platform")).count() == 0
    filled = jobs.fill_defaults(spark, folder)
    assert filled.where(F.col("campaign_id").isNull() | F.col("district").isNull()).count() == 0
    split = jobs.split_to_array(spark, folder).where(F.col("categories").isNotNull())
    assert split.where(F.array_join("categories_array", "|") != F.col("categories")).count() == 0
    deduped = jobs.dedupe_by_key(spark, folder)
    assert deduped.count() == deduped.select("deviceid").distinct().count()


def test_rows_of_files_prune_the_scan(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)], "n int, src_file string").write.parquet(f"{tmp_path}/raw")
    raw = spark.read.parquet(f"{tmp_path}/raw")
    found = rows_of_files(raw, spark.createDataFrame([("b",), ("d",)], "src_file string"))
    assert sorted(r.n for r in found.collect()) == [2, 4]
    assert "GreaterThanOrEqual(src_file,b), LessThanOrEqual(src_file,d)" in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of_files(raw, raw.where("n > 5").select("src_file")).isEmpty()


def test_whole_numbers_in_any_spelling(spark):
    # Made-up texts: the number as Spark writes it, other spellings of it, and texts that are no whole number.
    texts = {"12": 12, "-3": -3, "0": 0, "+5": 5, "007": 7, " 12\t": 12, "-0": 0, "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
             "12.0": None, "1e3": None, "": None, "1 2": None, "\x0012": None, "12L": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", epoch_millis("text").alias("number"))
    assert {r.text: r.number for r in found.collect()} == texts
