"""Report definitions restated as DuckDB SQL over the raw tables.

Each constant states what one report returns, independently of the Spark
plan; the tests compare the two. Rounded means go through DECIMAL so that
half-up rounding matches Spark's decimal rounding of doubles.
"""

from readerpulse.operators.cleaning_sql import over_clean
from readerpulse.schemas import DATASET_TABLES, REQUIRED_COLUMNS

_WEEK = "CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE)"
_OFFSET = "datediff('day', install_dt, CAST(event_ts AS DATE))"

TOTAL_USERS_SQL = over_clean("SELECT count(DISTINCT deviceid) AS total_users FROM clean_users")
INSTALLS_DAILY_SQL = over_clean(
    "SELECT install_dt, count(DISTINCT deviceid) AS installs FROM clean_users GROUP BY 1 ORDER BY 1 NULLS FIRST")
INSTALLS_WEEKLY_SQL = over_clean(
    "SELECT CAST(isoyear(install_dt) AS INT) AS year, CAST(week(install_dt) AS INT) AS week, "
    "count(DISTINCT deviceid) AS installs FROM clean_users GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
INSTALLS_MONTHLY_SQL = over_clean(
    "SELECT CAST(year(install_dt) AS INT) AS year, CAST(month(install_dt) AS INT) AS month, "
    "count(DISTINCT deviceid) AS installs FROM clean_users GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
USERS_BY_PLATFORM_SQL = over_clean(
    "SELECT platform, count(DISTINCT deviceid) AS users FROM clean_users GROUP BY 1 ORDER BY 2 DESC")
TOP_LANGUAGE_DISTRICTS_SQL = over_clean(
    "SELECT lang, district, count(DISTINCT deviceid) AS users FROM clean_users GROUP BY 1, 2 "
    "ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10")
USERS_BY_CAMPAIGN_SQL = over_clean(
    "SELECT coalesce(campaign_id, 'organic') AS campaign, count(DISTINCT deviceid) AS users "
    "FROM clean_users GROUP BY 1 ORDER BY 2 DESC")

TOTAL_CONTENT_SQL = over_clean("SELECT count(DISTINCT _id) AS total_content FROM clean_content")
CONTENT_DAILY_SQL = over_clean(
    "SELECT CAST(createdAt AS DATE) AS day, count(DISTINCT _id) AS articles FROM clean_content "
    "GROUP BY 1 ORDER BY 1 NULLS FIRST")
CONTENT_MONTHLY_SQL = over_clean(
    "SELECT CAST(year(createdAt) AS INT) AS year, CAST(month(createdAt) AS INT) AS month, "
    "count(DISTINCT _id) AS articles FROM clean_content GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
CONTENT_BY_LANGUAGE_SQL = over_clean(
    "SELECT newsLanguage, count(DISTINCT _id) AS articles FROM clean_content GROUP BY 1 ORDER BY 2 DESC")
CONTENT_BY_CATEGORY_SQL = over_clean(
    "SELECT category, count(DISTINCT _id) AS articles FROM "
    "(SELECT _id, unnest(categories_array) AS category FROM clean_content) GROUP BY 1 ORDER BY 2 DESC")
TOP_AUTHORS_SQL = over_clean(
    "SELECT author, count(DISTINCT _id) AS articles FROM clean_content GROUP BY 1 "
    "ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10")

TOTAL_EVENTS_SQL = over_clean("SELECT count(*) AS total_events FROM clean_events")
EVENTS_BY_TYPE_SQL = over_clean(
    "SELECT eventname, count(*) AS event_count FROM clean_events GROUP BY 1 ORDER BY 2 DESC")
DAILY_ACTIVE_USERS_SQL = over_clean(
    "SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT deviceid) AS dau FROM clean_events "
    "GROUP BY 1 ORDER BY 1 NULLS FIRST")
WEEKLY_ACTIVE_USERS_SQL = over_clean(
    "SELECT CAST(isoyear(event_ts) AS INT) AS year, CAST(week(event_ts) AS INT) AS week, "
    "count(DISTINCT deviceid) AS wau FROM clean_events GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
MONTHLY_ACTIVE_USERS_SQL = over_clean(
    "SELECT CAST(year(event_ts) AS INT) AS year, CAST(month(event_ts) AS INT) AS month, "
    "count(DISTINCT deviceid) AS mau FROM clean_events GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
TIMESPENT_BY_TYPE_SQL = over_clean(
    "SELECT eventname, avg(timespent) AS avg_time, max(timespent) AS max_time FROM clean_events GROUP BY 1")
TIMESPENT_OUTLIERS_SQL = over_clean(
    "SELECT CAST(count(*) FILTER (WHERE timespent > 10800) AS BIGINT) AS outliers FROM clean_events")
TOP_ACTIVE_USERS_SQL = over_clean(
    "SELECT deviceid, count(*) AS total_events, sum(timespent) AS total_time FROM clean_events "
    "GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10")
HOURLY_ACTIVITY_PROFILE_SQL = over_clean(
    "SELECT CAST(hour(event_ts) AS INT) AS hour, eventname, count(*) AS events, "
    "count(DISTINCT deviceid) AS devices, avg(timespent) AS avg_time FROM clean_events GROUP BY 1, 2")
DEVICE_ACTIVITY_SUMMARY_SQL = over_clean(
    f"SELECT deviceid, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events, "
    f"count(DISTINCT CAST(event_ts AS DATE)) AS active_days, count(DISTINCT {_WEEK}) AS active_weeks, "
    f"sum(timespent) AS total_time FROM clean_events GROUP BY 1")
ROLLING_7DAY_ACTIVE_USERS_SQL = over_clean(
    "SELECT CAST(d.day AS DATE) AS day, count(DISTINCT e.deviceid) AS active_7d FROM "
    "(SELECT unnest(generate_series(min(CAST(event_ts AS DATE)), max(CAST(event_ts AS DATE)), INTERVAL 1 DAY)) AS day "
    " FROM clean_events) d "
    "LEFT JOIN (SELECT DISTINCT deviceid, CAST(event_ts AS DATE) AS day FROM clean_events WHERE event_ts IS NOT NULL) e "
    "ON e.day BETWEEN CAST(d.day AS DATE) - 6 AND CAST(d.day AS DATE) "
    "WHERE d.day IS NOT NULL GROUP BY 1 ORDER BY 1")
STICKINESS_DAU_MAU_SQL = over_clean(
    ", dd AS (SELECT DISTINCT deviceid, CAST(event_ts AS DATE) AS day FROM clean_events WHERE event_ts IS NOT NULL), "
    "daily AS (SELECT day, count(*) AS dau FROM dd GROUP BY 1), "
    "m AS (SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, count(DISTINCT deviceid) AS mau "
    "      FROM dd GROUP BY 1, 2), "
    "a AS (SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, avg(dau) AS avg_dau "
    "      FROM daily GROUP BY 1, 2) "
    "SELECT m.year, m.month, mau, avg_dau, avg_dau / mau AS stickiness FROM m JOIN a USING (year, month) "
    "ORDER BY 1, 2")

FUNNEL_BY_PLATFORM_SQL = over_clean(
    "SELECT platform, eventname, count(*) AS events FROM fact GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 3 DESC")
FUNNEL_BY_CAMPAIGN_SQL = over_clean(
    "SELECT campaign_id, eventname, count(*) AS events FROM fact GROUP BY 1, 2")
FUNNEL_BY_CONTENT_LANGUAGE_SQL = over_clean(
    "SELECT content_lang, eventname, count(*) AS events FROM fact GROUP BY 1, 2")
CATEGORY_ENGAGEMENT_SQL = over_clean(
    "SELECT category, count(*) AS interactions, "
    "CAST(round(CAST(avg(timespent) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_time FROM "
    "(SELECT timespent, unnest(categories_array) AS category FROM fact) GROUP BY 1 ORDER BY 2 DESC")
CAMPAIGN_EFFECTIVENESS_SQL = over_clean(
    "SELECT campaign_id, count(DISTINCT deviceid) AS users, count(*) AS total_events, "
    "CAST(round(CAST(avg(timespent) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_timespent "
    "FROM fact GROUP BY 1 ORDER BY 2 DESC")
ENGAGEMENT_BY_PLATFORM_SQL = over_clean(
    "SELECT platform, count(DISTINCT deviceid) AS users, count(*) AS total_events, sum(timespent) AS total_time, "
    "sum(timespent) / count(*) AS avg_timespent FROM fact GROUP BY 1")
DAU_BY_PLATFORM_SQL = over_clean(
    "SELECT CAST(event_ts AS DATE) AS day, platform, count(DISTINCT deviceid) AS dau FROM fact GROUP BY 1, 2")
AUTHOR_ENGAGEMENT_SQL = over_clean(
    "SELECT author, count(DISTINCT content_id) AS articles_viewed, count(DISTINCT deviceid) AS devices, "
    "count(*) AS events, sum(timespent) AS total_time FROM fact GROUP BY 1")
LANGUAGE_MATCH_MATRIX_SQL = over_clean(
    "SELECT user_lang, content_lang, count(*) AS events, count(DISTINCT deviceid) AS devices FROM fact GROUP BY 1, 2")
CATEGORY_DAILY_TREND_SQL = over_clean(
    "SELECT day, category, count(*) AS interactions, count(DISTINCT deviceid) AS devices FROM "
    "(SELECT deviceid, CAST(event_ts AS DATE) AS day, unnest(categories_array) AS category FROM fact) GROUP BY 1, 2")
NEW_VS_RETURNING_DAILY_SQL = over_clean(
    "SELECT day, count(*) AS dau, CAST(count(*) FILTER (WHERE install_dt = day) AS BIGINT) AS new_devices, "
    "CAST(count(*) FILTER (WHERE install_dt < day) AS BIGINT) AS returning_devices, "
    "CAST(count(*) FILTER (WHERE install_dt IS NULL OR install_dt > day) AS BIGINT) AS unknown_install FROM "
    "(SELECT DISTINCT CAST(event_ts AS DATE) AS day, deviceid, install_dt FROM fact WHERE event_ts IS NOT NULL) "
    "GROUP BY 1 ORDER BY 1")
ACTIVATION_BY_INSTALL_DAY_SQL = over_clean(
    "SELECT u.install_dt, count(*) AS installs, count(a.deviceid) AS activated, "
    "CAST(count(*) FILTER (WHERE a.same_day) AS BIGINT) AS same_day FROM clean_users u LEFT JOIN "
    "(SELECT e.deviceid, bool_or(coalesce(CAST(e.event_ts AS DATE) = u2.install_dt, false)) AS same_day "
    " FROM clean_events e JOIN clean_users u2 ON e.deviceid = u2.deviceid GROUP BY 1) a "
    "ON u.deviceid = a.deviceid GROUP BY 1 ORDER BY 1 NULLS FIRST")


def _retention(lo: int, hi: int, name: str) -> str:
    return over_clean(
        f"SELECT CAST(count(*) FILTER (WHERE r) AS DOUBLE) / nullif(count(*), 0) AS {name} FROM "
        f"(SELECT deviceid, bool_or({_OFFSET} BETWEEN {lo} AND {hi}) AS r FROM fact GROUP BY 1)")


RETENTION_D1_SQL = _retention(1, 1, "d1_retention")
RETENTION_W1_SQL = _retention(1, 7, "w1_retention")
RETENTION_M1_SQL = _retention(1, 30, "m1_retention")
RETENTION_ALL_WINDOWS_SQL = over_clean(
    "SELECT CAST(count(*) FILTER (WHERE d1) AS DOUBLE) / nullif(count(*), 0) AS d1_retention, "
    "CAST(count(*) FILTER (WHERE w1) AS DOUBLE) / nullif(count(*), 0) AS w1_retention, "
    "CAST(count(*) FILTER (WHERE m1) AS DOUBLE) / nullif(count(*), 0) AS m1_retention FROM "
    f"(SELECT deviceid, bool_or({_OFFSET} = 1) AS d1, bool_or({_OFFSET} BETWEEN 1 AND 7) AS w1, "
    f"bool_or({_OFFSET} BETWEEN 1 AND 30) AS m1 FROM fact GROUP BY 1)")
RETENTION_BY_CAMPAIGN_SQL = over_clean(
    "SELECT campaign_id, count(*) AS devices, CAST(count(*) FILTER (WHERE d1) AS DOUBLE) / count(*) AS d1_retention, "
    "CAST(count(*) FILTER (WHERE w1) AS DOUBLE) / count(*) AS w1_retention, CAST(count(*) FILTER (WHERE m1) AS DOUBLE) / count(*) AS m1_retention "
    f"FROM (SELECT deviceid, max(campaign_id) AS campaign_id, bool_or({_OFFSET} = 1) AS d1, "
    f"bool_or({_OFFSET} BETWEEN 1 AND 7) AS w1, bool_or({_OFFSET} BETWEEN 1 AND 30) AS m1 FROM fact GROUP BY 1) "
    "GROUP BY 1")
RETENTION_BY_INSTALL_WEEK_SQL = over_clean(
    "SELECT CAST(date_trunc('week', install_dt) AS DATE) AS cohort_week, count(*) AS devices, "
    "CAST(count(*) FILTER (WHERE d1) AS BIGINT) AS retained_d1, CAST(count(*) FILTER (WHERE w1) AS BIGINT) AS retained_w1, "
    "CAST(count(*) FILTER (WHERE m1) AS BIGINT) AS retained_m1 "
    f"FROM (SELECT deviceid, max(install_dt) AS install_dt, bool_or({_OFFSET} = 1) AS d1, "
    f"bool_or({_OFFSET} BETWEEN 1 AND 7) AS w1, bool_or({_OFFSET} BETWEEN 1 AND 30) AS m1 FROM fact GROUP BY 1) "
    "GROUP BY 1")
RETENTION_CURVE_SQL = over_clean(
    "SELECT CAST(n.day_n AS INT) AS day_n, count(DISTINCT f.deviceid) AS active, "
    "count(DISTINCT f.deviceid) / (SELECT count(DISTINCT deviceid) FROM fact) AS share "
    "FROM (SELECT unnest(range(1, 31)) AS day_n) n "
    f"LEFT JOIN fact f ON {_OFFSET.replace('install_dt', 'f.install_dt').replace('event_ts', 'f.event_ts')} = n.day_n "
    "WHERE (SELECT count(*) FROM fact) > 0 GROUP BY 1 ORDER BY 1")

WEEKLY_CHURN_SQL = over_clean(
    f"SELECT w.week_start, CAST(week(w.week_start) AS INT) AS wk, count(*) AS active_users, "
    f"count(*) - count(n.deviceid) AS churned FROM (SELECT DISTINCT deviceid, {_WEEK} AS week_start FROM fact) w "
    f"LEFT JOIN (SELECT DISTINCT deviceid, {_WEEK} AS week_start FROM fact) n "
    f"ON w.deviceid = n.deviceid AND n.week_start = w.week_start + 7 GROUP BY 1, 2 ORDER BY 1 NULLS FIRST")
WEEKLY_CHURN_BY_PLATFORM_SQL = over_clean(
    f"SELECT w.platform, w.week_start, count(*) AS active_users, count(*) - count(n.deviceid) AS churned "
    f"FROM (SELECT DISTINCT deviceid, platform, {_WEEK} AS week_start FROM fact) w "
    f"LEFT JOIN (SELECT DISTINCT deviceid, {_WEEK} AS week_start FROM fact) n "
    f"ON w.deviceid = n.deviceid AND n.week_start = w.week_start + 7 GROUP BY 1, 2")
_DOMINANT = (
    f"dom AS (SELECT deviceid, week_start, category FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY deviceid, week_start ORDER BY n DESC, category ASC) AS rn FROM "
    f"(SELECT deviceid, week_start, category, count(*) AS n FROM "
    f"(SELECT deviceid, {_WEEK} AS week_start, unnest(categories_array) AS category FROM fact) GROUP BY 1, 2, 3)) "
    f"WHERE rn = 1), "
    f"pairs AS (SELECT a.category AS current_category, b.category AS next_category FROM dom a "
    f"LEFT JOIN dom b ON a.deviceid = b.deviceid AND b.week_start = a.week_start + 7) ")
CATEGORY_CHURN_SQL = over_clean(
    f", {_DOMINANT} SELECT current_category, count(*) AS users, "
    "CAST(count(*) FILTER (WHERE next_category IS NULL) AS BIGINT) AS churned_out, "
    "CAST(count(*) FILTER (WHERE next_category IS NOT NULL AND next_category <> current_category) AS BIGINT) AS switched, "
    "CAST(count(*) FILTER (WHERE next_category = current_category) AS BIGINT) AS retained FROM pairs GROUP BY 1 ORDER BY 2 DESC")
CATEGORY_SWITCH_MATRIX_SQL = over_clean(
    f", {_DOMINANT} SELECT current_category, next_category, count(*) AS device_weeks FROM pairs "
    "WHERE next_category IS NOT NULL GROUP BY 1, 2")
COHORT_ACTIVITY_MATRIX_SQL = over_clean(
    f"SELECT cohort_week, week_start, CAST(datediff('day', cohort_week, week_start) / 7 AS INT) AS weeks_since_install, "
    f"count(*) AS devices FROM (SELECT DISTINCT deviceid, CAST(date_trunc('week', install_dt) AS DATE) AS cohort_week, "
    f"{_WEEK} AS week_start FROM fact WHERE event_ts IS NOT NULL) GROUP BY 1, 2")
ORPHAN_EVENTS_SQL = over_clean(
    "SELECT count(*) AS events, CAST(count(*) FILTER (WHERE u.deviceid IS NULL) AS BIGINT) AS no_user, "
    "CAST(count(*) FILTER (WHERE c._id IS NULL) AS BIGINT) AS no_content, "
    "CAST(count(*) FILTER (WHERE u.deviceid IS NULL AND c._id IS NULL) AS BIGINT) AS no_either, "
    "count(DISTINCT CASE WHEN u.deviceid IS NULL THEN e.deviceid END) AS unknown_devices, "
    "count(DISTINCT CASE WHEN c._id IS NULL THEN e.content_id END) AS unknown_articles "
    "FROM clean_events e LEFT JOIN clean_users u ON e.deviceid = u.deviceid "
    "LEFT JOIN clean_content c ON e.content_id = c._id")
TOP_CONTENT_SQL = over_clean(
    "SELECT t.content_id, opens, devices, total_time, c.author, c.newsLanguage FROM "
    "(SELECT content_id, count(*) AS opens, count(DISTINCT deviceid) AS devices, sum(timespent) AS total_time "
    " FROM clean_events WHERE eventname = 'Opened' GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 1 ASC LIMIT 10) t "
    "LEFT JOIN clean_content c ON t.content_id = c._id ORDER BY 2 DESC, 3 DESC, 1 ASC")

SESSION_LENGTHS_SQL = over_clean(
    ", t AS (SELECT deviceid, content_id, event_ts, "
    "  CASE WHEN lag(event_ts) OVER (PARTITION BY deviceid ORDER BY event_ts) IS NULL "
    "         OR event_ts - lag(event_ts) OVER (PARTITION BY deviceid ORDER BY event_ts) > INTERVAL 30 MINUTE "
    "       THEN 1 ELSE 0 END AS opens FROM clean_events WHERE event_ts IS NOT NULL), "
    "s AS (SELECT *, sum(opens) OVER (PARTITION BY deviceid ORDER BY event_ts "
    "  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM t) "
    "SELECT deviceid, min(event_ts) AS session_start, max(event_ts) AS session_end, "
    "(epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds, "
    "count(*) AS events, count(DISTINCT content_id) AS articles FROM s GROUP BY deviceid, session")
# Sessions in which each event follows the one before by less than half an hour.
READING_SESSIONS_SQL = over_clean(
    ", t AS (SELECT deviceid, content_id, event_ts, coalesce(event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens "
    "FROM clean_events WHERE event_ts IS NOT NULL WINDOW w AS (PARTITION BY deviceid ORDER BY event_ts)), "
    "s AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY deviceid ORDER BY event_ts "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM t) "
    "SELECT deviceid, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events, "
    "count(DISTINCT content_id) AS articles FROM s GROUP BY deviceid, session")
ACTIVE_WEEK_STREAKS_SQL = over_clean(
    f", w AS (SELECT DISTINCT deviceid, {_WEEK} AS week_start FROM clean_events WHERE event_ts IS NOT NULL), "
    "r AS (SELECT deviceid, datediff('day', DATE '1970-01-05', week_start) // 7 "
    "  - row_number() OVER (PARTITION BY deviceid ORDER BY week_start) AS run FROM w), "
    "l AS (SELECT deviceid, run, count(*) AS len FROM r GROUP BY 1, 2) "
    "SELECT d.deviceid, coalesce(sum(l.len), 0)::BIGINT AS active_weeks, coalesce(max(l.len), 0)::BIGINT "
    "AS longest_streak FROM (SELECT DISTINCT deviceid FROM clean_events) d LEFT JOIN l USING (deviceid) "
    "GROUP BY d.deviceid")
ENGAGEMENT_CONCENTRATION_SQL = over_clean(
    ", c AS (SELECT deviceid, count(*) AS n FROM clean_events GROUP BY 1), "
    "r AS (SELECT n, row_number() OVER (ORDER BY n DESC, deviceid) AS rk FROM c), "
    "f AS (SELECT unnest([0.01, 0.1, 0.5]) AS top_fraction) "
    "SELECT CAST(f.top_fraction AS DOUBLE) AS top_fraction, "
    "CAST(ceil(CAST(f.top_fraction AS DECIMAL(20, 10)) * (SELECT count(*) FROM c)) AS BIGINT) AS devices, "
    "CAST(sum(r.n) AS BIGINT) AS events, "
    "sum(r.n) / (SELECT count(*) FROM clean_events) AS share FROM f JOIN r "
    "ON r.rk <= ceil(CAST(f.top_fraction AS DECIMAL(20, 10)) * (SELECT count(*) FROM c)) GROUP BY 1, 2")

_EVENT_REASON = ("CASE WHEN eventname IS NULL OR eventname NOT IN ('Opened', 'Shown', 'Front', 'Back', 'Shared') "
                 "THEN 'invalid_eventname' WHEN deviceid IS NULL THEN 'null_deviceid' "
                 "WHEN content_id IS NULL THEN 'null_content_id' END")
QUARANTINE_EVENTS_SQL = (
    f"SELECT deviceid, content_id, eventtimestamp, timespent, eventname, src_file, {_EVENT_REASON} AS reason "
    f"FROM app_events WHERE {_EVENT_REASON} IS NOT NULL")
CLEANING_REJECTS_SQL = (
    "WITH e AS (SELECT *, " + _EVENT_REASON + " AS reason FROM app_events), "
    "ek AS (SELECT count(*) AS c FROM e WHERE reason IS NULL GROUP BY deviceid, content_id, eventtimestamp, eventname), "
    "uk AS (SELECT count(*) AS c FROM app_users WHERE deviceid IS NOT NULL GROUP BY deviceid), "
    "ck AS (SELECT count(*) AS c FROM articles WHERE _id IS NOT NULL GROUP BY _id), "
    "allrows AS ("
    " SELECT 'Event' AS dataset, reason, count(*) AS rows FROM e WHERE reason IS NOT NULL GROUP BY 2"
    " UNION ALL SELECT 'Event', 'duplicate', sum(c - 1) FROM ek UNION ALL SELECT 'Event', 'kept', count(*) FROM ek"
    " UNION ALL SELECT 'User', 'null_deviceid', count(*) FROM app_users WHERE deviceid IS NULL"
    " UNION ALL SELECT 'User', 'duplicate', sum(c - 1) FROM uk UNION ALL SELECT 'User', 'kept', count(*) FROM uk"
    " UNION ALL SELECT 'Content', 'null_id', count(*) FROM articles WHERE _id IS NULL"
    " UNION ALL SELECT 'Content', 'duplicate', sum(c - 1) FROM ck UNION ALL SELECT 'Content', 'kept', count(*) FROM ck) "
    "SELECT dataset, reason, CAST(rows AS BIGINT) AS rows FROM allrows WHERE rows > 0")


def _conflicts(dataset: str, table: str, where: str, keys: str, others: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, count(*) FILTER (WHERE n >= 2) AS repeated_keys, "
            f"count(*) FILTER (WHERE v >= 2) AS conflicting_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows "
            f"FROM (SELECT {keys}, sum(c) AS n, count(*) AS v FROM (SELECT {keys}, {others}, count(*) AS c "
            f"FROM {table} WHERE {where} GROUP BY ALL) GROUP BY {keys})")


CONFLICTING_DUPLICATES_SQL = " UNION ALL ".join([
    _conflicts("User", "app_users", "deviceid IS NOT NULL", "deviceid",
               "lang, district, platform, install_dt, campaign_id"),
    _conflicts("Event", "app_events", f"{_EVENT_REASON} IS NULL", "deviceid, content_id, eventtimestamp, eventname",
               "timespent"),
    _conflicts("Content", "articles", "_id IS NOT NULL", "_id", "createdAt, newsLanguage, categories, author"),
])

LANDING_CHECK_SQL = (
    "WITH landed AS (SELECT 'User' AS dataset, src_file AS file_name, count(*) AS n FROM app_users GROUP BY 2 "
    " UNION ALL SELECT 'Event', src_file, count(*) FROM app_events GROUP BY 2 "
    " UNION ALL SELECT 'Content', src_file, count(*) FROM articles GROUP BY 2), "
    "listed AS (SELECT m.file_name, m.dataset, m.status, CAST(m.declared_rows AS BIGINT) AS declared_rows, "
    " CAST(m.attempts AS INT) AS attempts, coalesce(l.n, 0) AS landed_rows FROM landed_files m "
    " LEFT JOIN landed l ON l.file_name = m.file_name AND l.dataset = m.dataset), "
    "unlisted AS (SELECT l.file_name, l.dataset, NULL::VARCHAR, NULL::BIGINT, NULL::INT, l.n FROM landed l "
    " WHERE l.file_name NOT IN (SELECT file_name FROM landed_files)) "
    "SELECT file_name, dataset, status, declared_rows, attempts, CAST(landed_rows AS BIGINT) AS landed_rows, "
    "coalesce(status = 'complete' AND landed_rows = declared_rows, false) AS ok "
    "FROM (SELECT * FROM listed UNION ALL SELECT * FROM unlisted)")

LATE_ARRIVAL_PROFILE_SQL = (
    "WITH t AS (SELECT src_file, CASE WHEN try_cast(regexp_extract(eventtimestamp, '^\\s*([+-]?[0-9]+)\\s*$', 1) "
    " AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN try_cast(regexp_extract(eventtimestamp, "
    " '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) END AS ms FROM app_events) "
    "SELECT m.file_name, m.landed_at, count(t.src_file) AS rows, count(t.ms) AS timed_rows, "
    "max((epoch_us(m.landed_at) - t.ms * 1000) / 3.6e9) AS max_delay_hours, "
    "count(*) FILTER (WHERE (epoch_us(m.landed_at) - t.ms * 1000) / 3.6e9 > 48) AS late_rows "
    "FROM landed_files m LEFT JOIN t ON t.src_file = m.file_name WHERE m.dataset = 'Event' GROUP BY 1, 2")

INGEST_DATASETS_SQL = (
    "SELECT 'User' AS dataset, count(DISTINCT src_file) AS files, count(*) AS rows FROM app_users "
    "UNION ALL SELECT 'Event', count(DISTINCT src_file), count(*) FROM app_events "
    "UNION ALL SELECT 'Content', count(DISTINCT src_file), count(*) FROM articles")


def _profile(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE regexp_full_match({column}, '\\s*')) AS blanks, "
            f"count(DISTINCT {column}) AS distinct_values FROM {table}")


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    _profile(DATASET_TABLES[dataset], column)
    for dataset in ("User", "Event", "Content") for column in [*REQUIRED_COLUMNS[dataset], "src_file"])

# Clean events longer than three hours, as the outlier alerts must end up.
OUTLIER_EVENTS_SQL = over_clean("SELECT * FROM clean_events WHERE timespent > 10800")
# Clean events and distinct devices per whole UTC hour and event type.
HOURLY_WINDOWS_SQL = over_clean(
    "SELECT date_trunc('hour', event_ts) AS window_start, eventname, count(*) AS events, "
    "count(DISTINCT deviceid) AS devices FROM clean_events WHERE event_ts IS NOT NULL GROUP BY 1, 2")

CONTENT_FRESHNESS_SQL = over_clean(
    ", o AS (SELECT CAST(event_ts AS DATE) AS day, newsLanguage, epoch_us(event_ts) - epoch_us(createdAt) AS age "
    "FROM clean_events JOIN clean_content ON content_id = _id "
    "WHERE eventname = 'Opened' AND event_ts IS NOT NULL AND createdAt IS NOT NULL) "
    "SELECT day, newsLanguage, count(*) AS opens, count(*) FILTER (WHERE age BETWEEN 0 AND 86400000000) AS fresh_opens, "
    "count(*) FILTER (WHERE age BETWEEN 0 AND 86400000000) / count(*) AS fresh_share FROM o GROUP BY 1, 2")
TRENDING_ARTICLES_SQL = over_clean(
    ", r AS (SELECT CAST(event_ts AS DATE) AS day, content_id, count(DISTINCT deviceid) AS readers FROM clean_events "
    "WHERE eventname = 'Opened' AND event_ts IS NOT NULL GROUP BY 1, 2), "
    "d AS (SELECT r.*, coalesce(p.readers, 0) AS previous_readers, r.readers - coalesce(p.readers, 0) AS rise "
    "FROM r LEFT JOIN r p ON p.content_id = r.content_id AND p.day = r.day - 1) "
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, readers DESC, content_id) AS INT) AS rank, "
    "content_id, readers, previous_readers, rise FROM d WHERE rise > 0 QUALIFY rank <= 10")

RELATED_ARTICLES_SQL = over_clean(
    ", o AS (SELECT DISTINCT deviceid, content_id FROM clean_events WHERE eventname = 'Opened'), "
    "n AS (SELECT content_id, count(*) AS readers FROM o GROUP BY 1), "
    "p AS (SELECT a.content_id, b.content_id AS related_id, count(*) AS common_readers FROM o a JOIN o b "
    "ON a.deviceid = b.deviceid AND a.content_id <> b.content_id GROUP BY 1, 2 HAVING count(*) >= 3), "
    "s AS (SELECT p.*, common_readers / (n.readers + m.readers - common_readers) AS similarity FROM p "
    "JOIN n ON n.content_id = p.content_id JOIN n m ON m.content_id = p.related_id) "
    "SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, related_id) AS INT) AS rank, "
    "related_id, common_readers, similarity FROM s QUALIFY rank <= 10")


def _step(number: int, name: str) -> str:
    return (f"s{number} AS (SELECT s.deviceid, s.content_id, min(e.event_ts) AS at FROM s{number - 1} s JOIN clean_events e "
            f"ON e.deviceid = s.deviceid AND e.content_id = s.content_id AND e.eventname = '{name}' AND e.event_ts >= s.at "
            "GROUP BY 1, 2)")


_STEPS = ["Shown", "Opened", "Front", "Back", "Shared"]
ORDERED_FUNNEL_SQL = over_clean(
    ", s0 AS (SELECT deviceid, content_id, min(event_ts) AS at FROM clean_events WHERE event_ts IS NOT NULL GROUP BY 1, 2), "
    + ", ".join(_step(i, name) for i, name in enumerate(_STEPS, 1)) + ", reached AS ("
    + " UNION ALL ".join(f"SELECT deviceid, {i} AS step FROM s{i}" for i in range(1, 6)) + "), "
    "totals AS (SELECT platform, step, count(*) AS pairs FROM reached LEFT JOIN clean_users USING (deviceid) GROUP BY 1, 2), "
    "names AS (SELECT unnest(range(1, 6)) AS step, unnest(['Shown', 'Opened', 'Front', 'Back', 'Shared']) AS eventname) "
    "SELECT f.platform, CAST(n.step AS INT) AS step, n.eventname, coalesce(t.pairs, 0) AS pairs, "
    "coalesce(t.pairs, 0) / f.pairs AS share_of_shown FROM totals f CROSS JOIN names n "
    "LEFT JOIN totals t ON t.step = n.step AND t.platform IS NOT DISTINCT FROM f.platform WHERE f.step = 1")

_MILLIS = "try_cast(regexp_extract(eventtimestamp, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"
UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows FROM {table} "
    f"WHERE {column} IS NOT NULL AND ({unreadable}) GROUP BY 3" for table, column, unreadable in [
        ("app_users", "install_dt", "NOT regexp_matches(install_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') "
                                    "OR try_cast(substr(install_dt, 1, 10) AS DATE) IS NULL"),
        ("app_events", "eventtimestamp", f"{_MILLIS} IS NULL OR {_MILLIS} NOT BETWEEN -62135596800000 AND 253402300799999"),
        ("app_events", "timespent", "try_cast(timespent AS DOUBLE) IS NULL OR isnan(try_cast(timespent AS DOUBLE))"),
        ("articles", "createdAt", "NOT regexp_matches(createdAt, "
                                  "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?$') "
                                  "OR try_cast(replace(replace(createdAt, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL")])
USER_HISTORY_SQL = over_clean(
    ", typed AS (SELECT deviceid, src_file, lang, district, upper(platform) AS platform, CASE WHEN regexp_matches(install_dt, "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN try_cast(substr(install_dt, 1, 10) AS DATE) END AS install_dt, campaign_id "
    "FROM app_users WHERE deviceid IS NOT NULL), "
    "records AS (SELECT deviceid, src_file, landed_at, {'lang': lang, 'district': coalesce(district, 'Unknown'), "
    "'platform': platform, 'install_dt': install_dt, 'campaign_id': coalesce(campaign_id, 'organic')} AS r "
    "FROM typed LEFT JOIN landed_files ON file_name = src_file QUALIFY row_number() OVER (PARTITION BY deviceid, src_file "
    "ORDER BY install_dt NULLS LAST, lang NULLS LAST, district NULLS LAST, platform NULLS LAST, campaign_id NULLS LAST) = 1), "
    "versions AS (SELECT * FROM records WINDOW w AS (PARTITION BY deviceid ORDER BY landed_at NULLS FIRST, src_file) "
    "QUALIFY lag(r) OVER w IS NULL OR r IS DISTINCT FROM lag(r) OVER w) "
    "SELECT deviceid, CAST(row_number() OVER w AS INT) AS version, r.lang AS lang, r.district AS district, r.platform AS platform, "
    "r.install_dt AS install_dt, r.campaign_id AS campaign_id, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, "
    "lead(deviceid) OVER w IS NULL AS is_current FROM versions "
    "WINDOW w AS (PARTITION BY deviceid ORDER BY landed_at NULLS FIRST, src_file)")
