"""The cleaning rules restated as DuckDB SQL over the raw tables.

Used as an independent statement of what the Spark cleaning computes: the
tests run both and compare. Each constant is a chain of common table
expressions (without the leading ``WITH``) that report queries build on.
"""

CLEAN_USERS_CTE = r"""
typed_users AS (
  SELECT deviceid, lang, district, upper(platform) AS platform,
         CASE WHEN regexp_matches(install_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
              THEN try_cast(substr(install_dt, 1, 10) AS DATE) END AS install_dt,
         campaign_id
  FROM app_users WHERE deviceid IS NOT NULL
),
clean_users AS (
  SELECT deviceid, lang, coalesce(district, 'Unknown') AS district, platform, install_dt,
         coalesce(campaign_id, 'organic') AS campaign_id
  FROM (SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY install_dt ASC NULLS LAST,
          lang ASC NULLS LAST, district ASC NULLS LAST, platform ASC NULLS LAST,
          campaign_id ASC NULLS LAST) AS rn FROM typed_users)
  WHERE rn = 1
)"""

CLEAN_EVENTS_CTE = r"""
valid_events AS (
  SELECT deviceid, content_id, eventtimestamp, eventname,
         CASE WHEN try_cast(timespent AS DOUBLE) IS NULL OR isnan(try_cast(timespent AS DOUBLE)) THEN 0.0
              ELSE try_cast(timespent AS DOUBLE) END AS timespent
  FROM app_events
  WHERE eventname IN ('Opened', 'Shown', 'Front', 'Back', 'Shared')
    AND deviceid IS NOT NULL AND content_id IS NOT NULL
),
clean_events AS (
  SELECT deviceid, content_id, eventtimestamp, max(timespent) AS timespent, eventname,
         CASE WHEN try_cast(regexp_extract(eventtimestamp, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
                   BETWEEN -62135596800000 AND 253402300799999
              THEN epoch_ms(try_cast(regexp_extract(eventtimestamp, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT))
         END AS event_ts
  FROM valid_events GROUP BY deviceid, content_id, eventtimestamp, eventname
)"""

CLEAN_CONTENT_CTE = r"""
typed_content AS (
  SELECT _id,
         CASE WHEN regexp_matches(createdAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$')
              THEN try_cast(replace(replace(createdAt, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS createdAt,
         newsLanguage, categories, author
  FROM articles WHERE _id IS NOT NULL
),
clean_content AS (
  SELECT _id, createdAt, upper(coalesce(newsLanguage, 'other')) AS newsLanguage, categories,
         coalesce(author, 'Unknown') AS author,
         CASE WHEN categories IS NOT NULL THEN string_split(categories, '|') END AS categories_array
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY createdAt DESC NULLS LAST,
          newsLanguage ASC NULLS LAST, categories ASC NULLS LAST, author ASC NULLS LAST) AS rn
        FROM typed_content)
  WHERE rn = 1
)"""

FACT_CTE = r"""
fact AS (
  SELECT e.deviceid, u.lang AS user_lang, u.district, u.platform, u.install_dt, u.campaign_id,
         e.content_id, e.eventname, e.event_ts, e.timespent, c.newsLanguage AS content_lang,
         c.categories_array, c.author
  FROM clean_events e
  LEFT JOIN clean_users u ON e.deviceid = u.deviceid
  LEFT JOIN clean_content c ON e.content_id = c._id
)"""

ALL_CLEAN_CTE = ",".join([CLEAN_USERS_CTE, CLEAN_EVENTS_CTE, CLEAN_CONTENT_CTE, FACT_CTE])

CLEAN_USERS_SQL = f"WITH {CLEAN_USERS_CTE} SELECT * FROM clean_users"
CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean_events"
CLEAN_CONTENT_SQL = f"WITH {CLEAN_CONTENT_CTE} SELECT * FROM clean_content"
ENRICHED_EVENTS_SQL = f"WITH {ALL_CLEAN_CTE} SELECT * FROM fact"


def over_clean(select: str) -> str:
    """A complete query: the cleaning chain followed by ``select``."""
    return f"WITH {ALL_CLEAN_CTE} {select}"
