"""DuckDB SQL stating what the feed's batch queries return, used to check the Spark jobs.

The SQL reads the tables as views named ``order_lines``, ``order_files`` and ``job_runs`` and
uses the default clock 2026-04-01T00:00:00Z. It is written independently of the Spark plans:
plain window functions over whole orders, row by row JSON functions, no chunking.
"""

from __future__ import annotations

# Clock used by the batch queries, as an instant and as the text the future-date rule compares.
AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
AS_OF_TEXT = "'2026-04-01T00:00:00Z'"
ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$'"

# Landed lines with their file's landing time; every submission's JSON kinds and typed values.
SUBMISSIONS_CTE = f"""
lines AS (
  SELECT l.file_path, l.payload, f.landed_at::TIMESTAMPTZ AS landed_at, f.channel
  FROM order_lines l JOIN order_files f ON l.file_path = f.file_path
  WHERE f.landed_at <= {AS_OF}
),
obj AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END) END AS j
  FROM lines WHERE NOT regexp_matches(payload, '^\\s*$')
),
kinds AS (
  SELECT *, j IS NOT NULL AS is_object,
    json_type(j, '$.order_id') AS k_order_id, json_type(j, '$.customer_id') AS k_customer_id,
    json_type(j, '$.item_name') AS k_item_name, json_type(j, '$.quantity') AS k_quantity,
    json_type(j, '$.unit_price') AS k_unit_price, json_type(j, '$.order_date') AS k_order_date,
    json_type(j, '$.created_time') AS k_created_time, json_type(j, '$.coupon') AS k_coupon
  FROM obj
),
vals AS (
  SELECT *,
    CASE WHEN k_order_id <> 'NULL' THEN json_extract_string(j, '$.order_id') END AS order_id,
    CASE WHEN k_customer_id <> 'NULL' THEN json_extract_string(j, '$.customer_id') END AS customer_id,
    CASE WHEN k_item_name <> 'NULL' THEN json_extract_string(j, '$.item_name') END AS item_name,
    CASE WHEN k_order_id = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS s_order_id,
    CASE WHEN k_customer_id = 'VARCHAR' THEN json_extract_string(j, '$.customer_id') END AS s_customer_id,
    CASE WHEN k_item_name = 'VARCHAR' THEN json_extract_string(j, '$.item_name') END AS s_item_name,
    CASE WHEN k_quantity = 'VARCHAR' THEN json_extract_string(j, '$.quantity') END AS s_quantity,
    CASE WHEN k_unit_price = 'VARCHAR' THEN json_extract_string(j, '$.unit_price') END AS s_unit_price,
    CASE WHEN k_order_date = 'VARCHAR' THEN json_extract_string(j, '$.order_date') END AS s_order_date,
    CASE WHEN k_created_time = 'VARCHAR' THEN json_extract_string(j, '$.created_time') END AS s_created_time,
    CASE WHEN k_coupon = 'VARCHAR' THEN json_extract_string(j, '$.coupon') END AS coupon,
    CASE WHEN k_quantity IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.quantity')::BIGINT END AS quantity,
    CASE WHEN k_quantity IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.quantity')::DOUBLE END AS quantity_num,
    CASE WHEN k_unit_price IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.unit_price')::DOUBLE END AS price_num
  FROM kinds
),
typed AS (
  SELECT *,
    CASE WHEN isfinite(price_num) THEN price_num END AS unit_price,
    CASE WHEN regexp_matches(s_order_date, {ISO}) THEN TRY_CAST(s_order_date AS TIMESTAMPTZ) END AS order_ts,
    CASE WHEN regexp_matches(s_created_time, {ISO}) THEN TRY_CAST(s_created_time AS TIMESTAMPTZ) END AS created_ts
  FROM vals
),
flags AS (
  SELECT *,
    coalesce(is_object
      AND k_order_id IS NOT NULL AND k_order_id <> 'NULL' AND coalesce(s_order_id, 'x') <> ''
      AND k_customer_id IS NOT NULL AND k_customer_id <> 'NULL' AND coalesce(s_customer_id, 'x') <> ''
      AND k_item_name IS NOT NULL AND k_item_name <> 'NULL' AND coalesce(s_item_name, 'x') <> ''
      AND k_quantity IS NOT NULL AND k_quantity <> 'NULL' AND coalesce(s_quantity, 'x') <> ''
      AND k_unit_price IS NOT NULL AND k_unit_price <> 'NULL' AND coalesce(s_unit_price, 'x') <> ''
      AND k_order_date IS NOT NULL AND k_order_date <> 'NULL' AND coalesce(s_order_date, 'x') <> '', false) AS required_ok,
    coalesce(is_object AND quantity >= 1, false) AS quantity_ok,
    coalesce(is_object AND isfinite(quantity_num) AND unit_price IS NOT NULL AND quantity_num * unit_price > 0, false) AS amount_ok,
    is_object AND NOT coalesce(s_order_date > {AS_OF_TEXT}, false) AS date_ok
  FROM typed
),
sub AS (
  SELECT *,
    CASE WHEN NOT required_ok THEN 'missing_required_field'
         WHEN NOT quantity_ok THEN 'invalid_quantity'
         WHEN NOT amount_ok THEN 'invalid_amount'
         WHEN NOT date_ok THEN 'future_order_date'
         WHEN order_ts IS NULL THEN 'invalid_order_date'
         WHEN created_ts IS NULL THEN 'invalid_sequence'
    END AS rejection_reason
  FROM flags
)"""

# Accepted submissions, one kept per (order, sequence time), then versions with bounds and events.
VERSIONS_CTE = SUBMISSIONS_CTE + """,
acc AS (SELECT * FROM sub WHERE rejection_reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, created_ts
                               ORDER BY landed_at DESC, file_path DESC, payload DESC) AS rn
  FROM acc
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
linked AS (
  SELECT *,
    lead(created_ts) OVER w AS valid_to,
    lag(created_ts) OVER w AS prev_created,
    lag(customer_id) OVER w AS p_customer_id, lag(item_name) OVER w AS p_item_name,
    lag(quantity) OVER w AS p_quantity, lag(unit_price) OVER w AS p_unit_price,
    lag(order_ts) OVER w AS p_order_ts
  FROM kept
  WINDOW w AS (PARTITION BY order_id ORDER BY created_ts)
),
vers AS (
  SELECT order_id, customer_id, item_name, quantity, unit_price, order_ts AS order_date,
    created_ts AS created_time, file_path AS source_file, landed_at AS ingest_ts, channel, coupon,
    created_ts AS valid_from, valid_to, valid_to IS NULL AS is_current,
    prev_created, p_quantity, p_unit_price, p_item_name,
    (prev_created IS NULL OR customer_id IS DISTINCT FROM p_customer_id
      OR item_name IS DISTINCT FROM p_item_name OR quantity IS DISTINCT FROM p_quantity
      OR unit_price IS DISTINCT FROM p_unit_price OR order_ts IS DISTINCT FROM p_order_ts) AS is_event
  FROM linked
),
events AS (
  SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time,
    ingest_ts AS event_ts, channel
  FROM vers WHERE is_event
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


CLASSIFY_REJECTION = _with(SUBMISSIONS_CTE, """
SELECT file_path, payload, landed_at, order_id, rejection_reason FROM sub""")

SUBMISSION_RULE_FLAGS = _with(SUBMISSIONS_CTE, """
SELECT file_path, payload, required_ok, quantity_ok, amount_ok, date_ok FROM sub""")

EXPECTATION_METRICS = _with(SUBMISSIONS_CTE, """
, e AS (
  SELECT
    (order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> ''
      AND item_name IS NOT NULL AND item_name <> '' AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND order_ts_any IS NOT NULL) AS valid_required_fields,
    quantity > 0 AS valid_quantity,
    quantity * unit_price > 0 AS valid_amount,
    order_ts <= """ + AS_OF + """ AS valid_order_date
  FROM (SELECT *, CASE WHEN k_order_date <> 'NULL' THEN 1 END AS order_ts_any FROM sub)
)
SELECT 'valid_required_fields' AS expectation, count_if(coalesce(valid_required_fields, true))::BIGINT AS passed,
       count_if(NOT coalesce(valid_required_fields, true))::BIGINT AS failed FROM e
UNION ALL SELECT 'valid_quantity', count_if(coalesce(valid_quantity, true)), count_if(NOT coalesce(valid_quantity, true)) FROM e
UNION ALL SELECT 'valid_amount', count_if(coalesce(valid_amount, true)), count_if(NOT coalesce(valid_amount, true)) FROM e
UNION ALL SELECT 'valid_order_date', count_if(coalesce(valid_order_date, true)), count_if(NOT coalesce(valid_order_date, true)) FROM e""")

MALFORMED_LINES = _with(SUBMISSIONS_CTE, """
SELECT file_path, landed_at, payload, length(payload)::BIGINT AS length FROM sub WHERE NOT is_object""")

FILE_LOAD_SUMMARY = _with(SUBMISSIONS_CTE, """
, per AS (
  SELECT file_path, count(*) AS submissions, count_if(rejection_reason IS NULL) AS accepted,
         count_if(rejection_reason IS NOT NULL) AS rejected
  FROM sub GROUP BY file_path
), nlines AS (SELECT file_path, count(*) AS lines FROM order_lines GROUP BY file_path)
SELECT f.file_path, f.landed_at::TIMESTAMPTZ AS landed_at, f.channel,
  coalesce(n.lines, 0)::BIGINT AS lines, coalesce(p.submissions, 0)::BIGINT AS submissions,
  coalesce(p.accepted, 0)::BIGINT AS accepted, coalesce(p.rejected, 0)::BIGINT AS rejected
FROM order_files f LEFT JOIN per p ON f.file_path = p.file_path LEFT JOIN nlines n ON f.file_path = n.file_path
WHERE f.landed_at <= """ + AS_OF)

REJECTIONS_BY_REASON_DAILY = _with(SUBMISSIONS_CTE, """
, d AS (SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, rejection_reason FROM sub)
SELECT day, rejection_reason, count(*)::BIGINT AS rejected,
  count(*) / any_value(tot) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS tot FROM d)
WHERE rejection_reason IS NOT NULL GROUP BY day, rejection_reason""")

CHANNEL_QUALITY = _with(SUBMISSIONS_CTE, """
, per AS (
  SELECT file_path, count(*) AS subs, count_if(rejection_reason IS NOT NULL) AS rej,
    bool_or(rejection_reason IS NULL AND landed_at > order_ts + INTERVAL 24 HOURS) AS late
  FROM sub GROUP BY file_path
)
SELECT f.channel, count(*)::BIGINT AS files, coalesce(sum(subs), 0)::BIGINT AS submissions,
  coalesce(sum(rej), 0)::BIGINT AS rejected,
  CASE WHEN coalesce(sum(subs), 0) > 0 THEN sum(rej) / sum(subs) END AS rejection_rate,
  count_if(coalesce(late, false))::BIGINT AS late_files
FROM order_files f LEFT JOIN per p ON f.file_path = p.file_path
WHERE f.landed_at <= """ + AS_OF + """ GROUP BY f.channel""")

BUILD_ORDER_HISTORY = _with(VERSIONS_CTE, """
SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time,
  source_file, ingest_ts, valid_from, valid_to, is_current FROM vers""")

CURRENT_ORDERS = _with(VERSIONS_CTE, """
SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time, source_file, valid_from
FROM vers WHERE is_current""")

EXTRACT_VERSION_EVENTS = _with(VERSIONS_CTE, """
SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time, event_ts FROM events""")

SCD2_TRACKED_COLUMNS = _with(VERSIONS_CTE, """
, numbered AS (
  SELECT *, sum(is_event::INT) OVER (PARTITION BY order_id ORDER BY created_time ROWS UNBOUNDED PRECEDING) AS vn FROM vers
)
, folded AS (
  SELECT order_id, arg_min(customer_id, created_time) AS customer_id, arg_min(item_name, created_time) AS item_name,
    arg_min(quantity, created_time) AS quantity, arg_min(unit_price, created_time) AS unit_price,
    arg_min(order_date, created_time) AS order_date, min(created_time) AS valid_from,
    max(created_time) AS last_created, count(*)::BIGINT AS rows_merged
  FROM numbered GROUP BY order_id, vn
)
SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, valid_from, last_created,
  lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) IS NULL AS is_current, rows_merged
FROM folded""")

LINK_PREDECESSOR = _with(VERSIONS_CTE, """
SELECT order_id, valid_from, prev_created AS prior_valid_from, p_quantity AS prior_quantity,
  p_unit_price AS prior_unit_price, p_item_name AS prior_item_name, is_event AS changed FROM vers""")

ORDER_STATE_AS_OF = _with(VERSIONS_CTE, """
SELECT order_id, customer_id, item_name, quantity, unit_price, order_date, created_time, valid_from
FROM vers WHERE valid_from <= TIMESTAMPTZ '2026-03-20 12:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-03-20 12:00:00+00')""")

IDENTICAL_RESUBMISSIONS = _with(VERSIONS_CTE, """
SELECT order_id, count(*)::BIGINT AS versions, count_if(is_event)::BIGINT AS events,
  (count(*) - count_if(is_event))::BIGINT AS repeats, min(created_time) FILTER (WHERE NOT is_event) AS first_repeat
FROM vers GROUP BY order_id HAVING count(*) > count_if(is_event)""")

OUT_OF_ORDER_VERSIONS = _with(VERSIONS_CTE, """
SELECT a.order_id, a.created_time, a.ingest_ts, count(*)::BIGINT AS overtaken_by, min(b.ingest_ts) AS first_overtaker_landed
FROM vers a JOIN vers b ON a.order_id = b.order_id AND b.created_time > a.created_time AND b.ingest_ts < a.ingest_ts
GROUP BY a.order_id, a.created_time, a.ingest_ts""")

SEQUENCE_TIE_CONFLICTS = _with(VERSIONS_CTE, """
SELECT order_id, created_ts AS created_time, count(*)::BIGINT AS submissions,
  count(DISTINCT (customer_id, item_name, quantity, unit_price, order_ts))::BIGINT AS distinct_values,
  arg_max(file_path, (landed_at, file_path, payload)) AS kept_file,
  arg_max(quantity, (landed_at, file_path, payload)) AS kept_quantity
FROM acc GROUP BY order_id, created_ts HAVING count(*) >= 2""")

REVERT_EVENTS = _with(VERSIONS_CTE, """
SELECT order_id, created_time, quantity, unit_price, prev_same AS reverted_to FROM (
  SELECT *, lag(created_time) OVER (PARTITION BY order_id, customer_id, item_name, quantity, unit_price, order_date
                                    ORDER BY created_time) AS prev_same
  FROM events) WHERE prev_same IS NOT NULL""")

VERSION_COUNT_DISTRIBUTION = _with(VERSIONS_CTE, """
SELECT v AS versions, e AS events, count(*)::BIGINT AS orders FROM (
  SELECT order_id, count(*)::BIGINT AS v, count_if(is_event)::BIGINT AS e FROM vers GROUP BY order_id)
GROUP BY v, e""")

AMENDMENT_LATENCY = _with(VERSIONS_CTE, """
SELECT order_id, (count(*) - 1)::BIGINT AS changes, min(created_time) AS first_created, max(created_time) AS last_created,
  floor(epoch_us(max(created_time)) / 1e6 - epoch_us(min(created_time)) / 1e6)::BIGINT AS span_seconds,
  arg_max(order_date, created_time) AS order_date
FROM events GROUP BY order_id HAVING count(*) >= 2""")

ARRIVAL_DELAY_PROFILE = _with(VERSIONS_CTE, """
, d AS (SELECT channel, (epoch_us(ingest_ts) - epoch_us(order_date)) AS us FROM vers)
SELECT channel,
  CASE WHEN us < 0 THEN 'negative' WHEN us < 300e6 THEN 'under_5m' WHEN us < 3600e6 THEN '5m_1h'
       WHEN us < 7200e6 THEN '1h_2h' WHEN us < 86400e6 THEN '2h_24h' ELSE 'over_24h' END AS bucket,
  count(*)::BIGINT AS versions, floor(max(us) / 1e6)::BIGINT AS max_delay_seconds
FROM d GROUP BY ALL""")

HOURLY_TREND = _with(VERSIONS_CTE, """
SELECT date_trunc('hour', order_date) AS hour, count(*)::BIGINT AS order_count FROM events GROUP BY 1""")

DAILY_TREND = _with(VERSIONS_CTE, """
SELECT (order_date AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS order_count FROM events GROUP BY 1""")

HOURLY_TREND_24H = _with(VERSIONS_CTE, """
SELECT date_trunc('hour', order_date) AS hour, count(*)::BIGINT AS order_count FROM events GROUP BY 1
HAVING date_trunc('hour', order_date) >= """ + AS_OF + " - INTERVAL 24 HOURS")

REFRESH_TRENDS = _with(VERSIONS_CTE, """
SELECT 'hourly' AS series, date_trunc('hour', order_date) AS bucket_start, count(*)::BIGINT AS order_count FROM events GROUP BY 2
UNION ALL
SELECT 'hourly_24h', date_trunc('hour', order_date), count(*)::BIGINT FROM events GROUP BY 2
HAVING date_trunc('hour', order_date) >= """ + AS_OF + """ - INTERVAL 24 HOURS
UNION ALL
SELECT 'daily', ((order_date AT TIME ZONE 'UTC')::DATE)::TIMESTAMP AT TIME ZONE 'UTC', count(*)::BIGINT FROM events GROUP BY 2""")

DASHBOARD_SUMMARY = _with(VERSIONS_CTE, """
SELECT
  (SELECT count(*) FROM events)::BIGINT AS order_count_cumulative,
  (SELECT count(*) FROM events WHERE event_ts >= """ + AS_OF + """ - INTERVAL 24 HOURS)::BIGINT AS order_count_rolling_24h,
  (SELECT sum(quantity * unit_price) FROM events) AS total_amount_cumulative,
  (SELECT avg(quantity * unit_price) FROM events) AS avg_order_value_cumulative,
  (SELECT count(*) FROM sub WHERE rejection_reason IS NOT NULL)::BIGINT AS rejection_count_cumulative,
  (SELECT count(*) FROM sub WHERE rejection_reason IS NOT NULL AND landed_at >= """ + AS_OF + """ - INTERVAL 24 HOURS)::BIGINT AS rejection_count_rolling_24h,
  (SELECT count(*) FROM vers WHERE is_current)::BIGINT AS active_rows,
  (SELECT count(*) FROM vers WHERE NOT is_current)::BIGINT AS superseded_rows,
  """ + AS_OF + """ AS computed_at""")

REJECTION_RATES = _with(VERSIONS_CTE, """
, s AS (SELECT
  (SELECT count(*) FROM events) AS e,
  (SELECT count(*) FROM events WHERE event_ts >= """ + AS_OF + """ - INTERVAL 24 HOURS) AS e24,
  (SELECT count(*) FROM sub WHERE rejection_reason IS NOT NULL) AS r,
  (SELECT count(*) FROM sub WHERE rejection_reason IS NOT NULL AND landed_at >= """ + AS_OF + """ - INTERVAL 24 HOURS) AS r24)
SELECT r::BIGINT AS rejection_count_cumulative, e::BIGINT AS order_count_cumulative,
  CASE WHEN r + e = 0 THEN 0.0 ELSE round(r::DECIMAL(38,10) / (r + e), 4)::DOUBLE END AS rejection_rate_cumulative,
  r24::BIGINT AS rejection_count_rolling_24h, e24::BIGINT AS order_count_rolling_24h,
  CASE WHEN r24 + e24 = 0 THEN 0.0 ELSE round(r24::DECIMAL(38,10) / (r24 + e24), 4)::DOUBLE END AS rejection_rate_rolling_24h
FROM s""")

TOP_ITEMS = _with(VERSIONS_CTE, """
SELECT (row_number() OVER (ORDER BY order_count DESC, item_name))::INT AS item_rank, item_name, order_count
FROM (SELECT item_name, count(*)::BIGINT AS order_count FROM vers WHERE is_current GROUP BY item_name)
ORDER BY order_count DESC, item_name LIMIT 5""")

TOP_ITEMS_BY_QUANTITY = _with(VERSIONS_CTE, """
SELECT (row_number() OVER (ORDER BY total_quantity DESC, item_name))::INT AS item_rank, item_name, total_quantity, order_count
FROM (SELECT item_name, sum(quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS order_count
      FROM vers WHERE is_current GROUP BY item_name)
ORDER BY total_quantity DESC, item_name LIMIT 5""")

ITEM_DAILY_REVENUE = _with(VERSIONS_CTE, """
SELECT item_name, (order_date AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS events, sum(quantity * unit_price) AS amount
FROM events GROUP BY 1, 2""")

CUSTOMER_VALUE_SUMMARY = _with(VERSIONS_CTE, """
, u AS (
  SELECT customer_id, 1 AS src, quantity * unit_price AS amt FROM vers WHERE is_current
  UNION ALL SELECT customer_id, 2, NULL FROM events
  UNION ALL SELECT s_customer_id, 3, NULL FROM sub WHERE rejection_reason IS NOT NULL AND k_customer_id = 'VARCHAR'
)
SELECT customer_id, count_if(src = 1)::BIGINT AS current_orders, sum(amt) FILTER (WHERE src = 1) AS current_value,
  count_if(src = 2)::BIGINT AS events, count_if(src = 3)::BIGINT AS rejected
FROM u GROUP BY customer_id""")

TOP_CUSTOMERS = _with(VERSIONS_CTE, """
, c AS (SELECT customer_id, count(*)::BIGINT AS current_orders, sum(quantity * unit_price) AS current_value
        FROM vers WHERE is_current GROUP BY customer_id)
SELECT (row_number() OVER (ORDER BY current_value DESC, customer_id))::INT AS customer_rank, customer_id, current_value, current_orders
FROM c ORDER BY current_value DESC, customer_id LIMIT 10""")

COUPON_USAGE = _with(VERSIONS_CTE, """
SELECT coupon, count(*)::BIGINT AS orders, sum(quantity * unit_price) AS value, min(created_time) AS first_seen
FROM vers WHERE is_current GROUP BY coupon""")

TOP_ITEMS_DAILY = _with(VERSIONS_CTE, """
SELECT day, item_rank, item_name, events FROM (
  SELECT *, (row_number() OVER (PARTITION BY day ORDER BY events DESC, item_name))::INT AS item_rank FROM (
    SELECT (order_date AT TIME ZONE 'UTC')::DATE AS day, item_name, count(*)::BIGINT AS events FROM events GROUP BY 1, 2))
WHERE item_rank <= 3""")

ITEM_PRICE_CHANGES = _with(VERSIONS_CTE, """
SELECT item_name, count(DISTINCT order_id)::BIGINT AS orders,
  count(*) FILTER (unit_price > p_unit_price)::BIGINT AS raises, count(*) FILTER (unit_price < p_unit_price)::BIGINT AS cuts,
  coalesce(sum(unit_price - p_unit_price) FILTER (unit_price > p_unit_price), 0) AS raised_by,
  coalesce(sum(p_unit_price - unit_price) FILTER (unit_price < p_unit_price), 0) AS cut_by
FROM vers WHERE prev_created IS NOT NULL AND unit_price <> p_unit_price GROUP BY item_name""")

CUSTOMER_RETENTION = _with(VERSIONS_CTE, """
, w AS (SELECT DISTINCT customer_id, date_trunc('week', order_date AT TIME ZONE 'UTC')::DATE AS week FROM vers WHERE is_current),
c AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY customer_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, any_value(cohort_size)::BIGINT AS cohort_size,
  count(*)::BIGINT AS active, count(*) / any_value(cohort_size) AS retention
FROM w JOIN c USING (customer_id) JOIN s USING (cohort_week) GROUP BY 1, 2""")

ITEMS_BOUGHT_TOGETHER = _with(VERSIONS_CTE, """
, p AS (
  SELECT a.item_name, b.item_name AS other_item, count(DISTINCT a.customer_id)::BIGINT AS customers
  FROM (SELECT DISTINCT customer_id, item_name FROM vers WHERE is_current) a
  JOIN (SELECT DISTINCT customer_id, item_name FROM vers WHERE is_current) b
    ON a.customer_id = b.customer_id AND a.item_name <> b.item_name
  GROUP BY 1, 2)
SELECT item_name, (row_number() OVER (PARTITION BY item_name ORDER BY customers DESC, other_item))::INT AS item_rank, other_item, customers
FROM p QUALIFY item_rank <= 5""")

FRESHNESS_STATUS = _with(VERSIONS_CTE, """
, n AS (
  SELECT 'raw_submissions' AS dataset, (SELECT max(landed_at) FROM sub) AS newest
  UNION ALL SELECT 'rejected_orders', (SELECT max(landed_at) FROM sub WHERE rejection_reason IS NOT NULL)
  UNION ALL SELECT 'version_events', (SELECT max(event_ts) FROM events)
  UNION ALL SELECT 'channel:' || coalesce(channel, 'unknown'), max(landed_at::TIMESTAMPTZ)
    FROM order_files WHERE landed_at <= """ + AS_OF + """ GROUP BY channel
)
SELECT dataset, newest, (epoch_us(""" + AS_OF + """) - epoch_us(newest)) / 60e6 AS age_minutes,
  CASE WHEN newest IS NULL THEN 'No data yet'
       WHEN (epoch_us(""" + AS_OF + """) - epoch_us(newest)) / 60e6 < 15 THEN 'Live'
       WHEN (epoch_us(""" + AS_OF + """) - epoch_us(newest)) / 60e6 < 120 THEN 'Stale' ELSE 'Unknown' END AS status
FROM n""")

ROLLING_24H_KPIS_HOURLY = _with(VERSIONS_CTE, """
, hours AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('hour', min(landed_at::TIMESTAMPTZ)) FROM order_files WHERE landed_at <= """ + AS_OF + """),
    """ + AS_OF + """, INTERVAL 1 HOUR)) AS hour
), c AS (
  SELECT h.hour,
    (SELECT count(*) FROM events e WHERE e.event_ts >= h.hour - INTERVAL 24 HOURS AND e.event_ts < h.hour)::BIGINT AS events_24h,
    (SELECT count(*) FROM sub s WHERE s.rejection_reason IS NOT NULL
       AND s.landed_at >= h.hour - INTERVAL 24 HOURS AND s.landed_at < h.hour)::BIGINT AS rejections_24h
  FROM hours h
)
SELECT hour, events_24h, rejections_24h,
  CASE WHEN events_24h + rejections_24h = 0 THEN 0.0
       ELSE round(rejections_24h::DECIMAL(38,10) / (events_24h + rejections_24h), 4)::DOUBLE END AS rate
FROM c""")


CHECK_REQUIRED_FIELDS = _with(SUBMISSIONS_CTE, "SELECT file_path, payload, required_ok AS passed FROM sub")
CHECK_QUANTITY = _with(SUBMISSIONS_CTE, "SELECT file_path, payload, quantity_ok AS passed FROM sub")
CHECK_AMOUNT = _with(SUBMISSIONS_CTE, "SELECT file_path, payload, amount_ok AS passed FROM sub")
CHECK_FUTURE_DATE = _with(SUBMISSIONS_CTE, "SELECT file_path, payload, date_ok AS passed FROM sub")
ADD_PROVENANCE = _with(SUBMISSIONS_CTE.split(",\nobj AS")[0], "SELECT payload AS _raw, file_path AS _source_file, landed_at AS _ingest_ts FROM lines")

# The same results under the operator names the pipeline's stages go by.
SCD2_HISTORY = BUILD_ORDER_HISTORY
SCD2_CURRENT = CURRENT_ORDERS
VERSION_EVENTS = EXTRACT_VERSION_EVENTS


def all_sql() -> dict[str, str]:
    """Query name to SQL, for every query stated here."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and value.startswith("WITH ")
    }
