"""Reference SQL (DuckDB dialect) stating what the serving-log queries return.

Tables are registered as views under their own names.  The latest total of
a key is the click_count of its highest batch_id; the true per-minute count
sums those over query_name.
"""

_LATEST_PER_QUERY = """
  SELECT query_name, window_start, page_url,
         arg_max(click_count, batch_id) AS click_count,
         any_value(window_end) AS window_end, any_value(month) AS month
  FROM window_counts_log GROUP BY query_name, window_start, page_url
"""

_LATEST = f"""
  SELECT window_start, any_value(window_end) AS window_end, page_url,
         CAST(sum(click_count) AS BIGINT) AS click_count, any_value(month) AS month
  FROM ({_LATEST_PER_QUERY}) GROUP BY window_start, page_url
"""

LATEST_WINDOW_COUNTS_SQL = _LATEST

CLICKS_PER_PAGE_SQL = f"""
SELECT page_url, CAST(sum(click_count) AS BIGINT) AS clicks FROM ({_LATEST}) GROUP BY page_url
"""

LAST_MINUTE_CLICKS_SQL = f"""
WITH l AS ({_LATEST})
SELECT window_start, page_url, click_count FROM l WHERE window_start = (SELECT max(window_start) FROM l)
"""

CHANGELOG_OVERCOUNT_REPORT_SQL = f"""
WITH raw AS (SELECT page_url, CAST(sum(click_count) AS BIGINT) AS summed_clicks, count(*) AS rows,
                    count(DISTINCT (query_name, window_start)) AS keys
             FROM window_counts_log GROUP BY page_url),
     lat AS (SELECT page_url, CAST(sum(click_count) AS BIGINT) AS latest_clicks
             FROM ({_LATEST_PER_QUERY}) GROUP BY page_url)
SELECT raw.page_url, summed_clicks, latest_clicks, summed_clicks - latest_clicks AS overcount, rows, keys
FROM raw JOIN lat USING (page_url)
"""

HOURLY_PAGE_COUNTS_SQL = f"""
WITH l AS ({_LATEST})
SELECT 'hour' AS grain, date_trunc('hour', window_start) AS period_start, page_url,
       CAST(sum(click_count) AS BIGINT) AS clicks, count(*) AS minutes FROM l GROUP BY 2, 3
UNION ALL
SELECT 'day', date_trunc('day', window_start), page_url, CAST(sum(click_count) AS BIGINT), count(*) FROM l GROUP BY 2, 3
"""

PAGE_GROUP_CLICKS_SQL = f"""
WITH l AS ({_LATEST}),
     c AS (SELECT page_url, min(page_group) AS page_group FROM page_catalog GROUP BY page_url)
SELECT date_trunc('hour', window_start) AS hour_start, coalesce(c.page_group, 'other') AS page_group,
       CAST(sum(click_count) AS BIGINT) AS clicks, count(DISTINCT l.page_url) AS pages
FROM l LEFT JOIN c USING (page_url) GROUP BY 1, 2
"""

TOP_PAGES_PER_HOUR_SQL = f"""
WITH h AS (SELECT date_trunc('hour', window_start) AS hour_start, page_url,
                  CAST(sum(click_count) AS BIGINT) AS clicks FROM ({_LATEST}) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY clicks DESC, page_url) AS rank FROM h)
SELECT hour_start, CAST(rank AS INT) AS rank, page_url, clicks FROM r WHERE rank <= 10
"""

PAGE_CLICK_DROPS_SQL = f"""
WITH l AS ({_LATEST}),
     b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM l),
     pages AS (SELECT DISTINCT page_url FROM l),
     grid AS (SELECT page_url, m AS window_start FROM pages,
              (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS m FROM b)),
     filled AS (SELECT g.page_url, g.window_start, coalesce(l.click_count, 0) AS click_count
                FROM grid g LEFT JOIN l USING (page_url, window_start)),
     lagged AS (SELECT *, lag(click_count) OVER (PARTITION BY page_url ORDER BY window_start) AS prev_count FROM filled)
SELECT window_start, page_url, CAST(click_count AS BIGINT) AS click_count, CAST(prev_count AS BIGINT) AS prev_count
FROM lagged, b
WHERE window_start < b.hi AND prev_count >= 10 AND click_count <= 0.5 * prev_count
"""

CRITICAL_PAGE_SILENT_MINUTES_SQL = """
WITH b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM window_counts_log),
     crit AS (SELECT DISTINCT page_url FROM page_catalog WHERE is_critical),
     grid AS (SELECT page_url, m AS window_start FROM crit,
              (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS m FROM b))
SELECT page_url, window_start FROM grid
WHERE NOT EXISTS (SELECT 1 FROM window_counts_log w WHERE w.page_url = grid.page_url AND w.window_start = grid.window_start)
"""

LATEST_USER_VERDICTS_SQL = """
SELECT user_id, arg_max(verdict, (reviewed_at, review_id)) AS verdict,
       arg_max(reviewed_at, (reviewed_at, review_id)) AS reviewed_at,
       count(*) AS reviews, count(DISTINCT verdict) > 1 AS conflicting
FROM reviewed_users GROUP BY user_id
"""

PARTITION_OFFSET_CHECK_SQL = """
WITH o AS (SELECT *, lag(broker_ts) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset, msg_id) AS prev_ts
           FROM click_messages)
SELECT topic, topic_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS repeated,
       CAST(sum(CASE WHEN broker_ts < prev_ts THEN 1 ELSE 0 END) AS BIGINT) AS reversals,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM o GROUP BY topic, topic_partition
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT min(msg_id) AS first_msg_id, count(*) AS copies, min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts,
       CAST(epoch_ms(max(broker_ts)) - epoch_ms(min(broker_ts)) AS BIGINT) AS spread_ms
FROM click_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

THROUGHPUT_BYTES_SQL = """
SELECT date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM click_messages GROUP BY 1
"""

PAGE_SLOW_DECLINES_SQL = f"""
WITH span AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM window_counts_log),
     minutes AS (SELECT unnest(generate_series(lo, hi - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS window_start FROM span),
     critical AS (SELECT DISTINCT page_url FROM page_catalog WHERE is_critical),
     filled AS (SELECT page_url, window_start, coalesce(click_count, 0) AS click_count
                FROM critical CROSS JOIN minutes LEFT JOIN ({_LATEST}) USING (page_url, window_start)),
     means AS (SELECT *, sum(click_count) OVER (PARTITION BY page_url ORDER BY window_start
                                                ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING)::DOUBLE / 64 AS expected FROM filled),
     sums AS (SELECT *, sum(0.75::DOUBLE * expected - click_count) OVER (PARTITION BY page_url ORDER BY window_start) AS total
              FROM means, span WHERE window_start >= lo + INTERVAL 64 MINUTE),
     behind AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY page_url ORDER BY window_start)) AS missing FROM sums)
SELECT page_url, window_start, click_count, expected, missing, missing >= 25 AND missing >= 5 * expected AS alarm FROM behind
"""

TRENDING_PAGES_SQL = f"""
WITH l AS ({_LATEST}), newest AS (SELECT max(window_start) AS as_of FROM window_counts_log)
SELECT page_url, sum(click_count * 0.5 ^ (date_diff('second', window_start, as_of) / 3600)) AS score
FROM l, newest GROUP BY page_url
"""

HOURLY_TOTALS_SQL = f"""
SELECT date_trunc('hour', window_start) AS hour_start, page_url, CAST(sum(click_count) AS BIGINT) AS clicks
FROM ({_LATEST}) GROUP BY 1, 2
"""
