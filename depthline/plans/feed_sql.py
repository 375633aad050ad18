"""DuckDB SQL equivalents of the queries over raw messages."""

from depthline.plans.shared_sql import (
    IS_LIVE,
    NBBO_OF_BEST,
    PRICE_SORT_KEY,
    parse_json_object,
    parse_finite_double,
)

_ENTRIES_CTE = rf"""
WITH objects AS (SELECT *, {parse_json_object("payload")} AS body FROM feed_messages),
messages AS (
    SELECT *, body->>'type' AS message_type, body->>'product_id' AS product_id,
           CASE WHEN regexp_full_match(body->>'time', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{1,6}}Z')
                THEN try_cast(body->>'time' AS TIMESTAMP) END AS sent_at,
           coalesce(message_type IN ('snapshot', 'l2update') AND product_id IS NOT NULL, false) AS usable
    FROM objects),
listed AS (
    SELECT *, CASE message_type
        WHEN 'snapshot' THEN list_concat(
            [list_concat(['sell'], e) FOR e IN (body->'asks')::VARCHAR[][]],
            [list_concat(['buy'], e) FOR e IN (body->'bids')::VARCHAR[][]])
        ELSE (body->'changes')::VARCHAR[][] END AS triples
    FROM messages WHERE usable),
all_entries AS (
    SELECT message_id, (n - 1)::INT AS entry_no, received_at, message_type, product_id,
           date_trunc('second', sent_at) AS message_created_at_utc,
           e[1] AS side, e[2] AS price_text, e[3] AS size_text, {parse_finite_double("e[2]")} AS price, {parse_finite_double("e[3]")} AS size
    FROM (SELECT * EXCLUDE (payload, body, triples), unnest(triples) AS e, generate_subscripts(triples, 1) AS n
          FROM listed)),
entries AS (FROM all_entries WHERE side IS NOT NULL AND price_text IS NOT NULL AND size_text IS NOT NULL)
"""

_IS_LAST_ENTRY = """
row_number() OVER (PARTITION BY product_id, side, price_text ORDER BY message_id DESC, entry_no DESC) = 1
"""

LEVEL_ROWS = f"""{_ENTRIES_CTE}
SELECT message_id, entry_no, message_type, product_id || '-' || side || '-' || price_text AS message_key,
       product_id, side, price_text AS price, size_text AS size, message_created_at_utc
FROM entries
"""

LEVEL_RECORDS = f"""
SELECT * REPLACE (strftime(message_created_at_utc, '%Y-%m-%d %H:%M:%S') AS message_created_at_utc) FROM ({LEVEL_ROWS})
"""

KEYED_RECORDS = f"""
SELECT message_id, entry_no, encode(message_key) AS record_key,
       encode(to_json(struct_pack(message_type, message_key, product_id, side, price, size, message_created_at_utc)))
           AS record_value
FROM ({LEVEL_RECORDS})
"""

NBBO = f"""{_ENTRIES_CTE},
latest AS (FROM entries QUALIFY {_IS_LAST_ENTRY}),
best AS (FROM latest WHERE {IS_LIVE}
         QUALIFY row_number() OVER (PARTITION BY product_id, side ORDER BY {PRICE_SORT_KEY}, price_text) = 1)
{NBBO_OF_BEST}
"""

ARCHIVE_SUMMARY = f"""{_ENTRIES_CTE}
SELECT received_at::DATE AS received_date, product_id, count(*) AS level_rows,
       count(*) FILTER (message_type = 'snapshot') AS snapshot_rows, count(*) FILTER (size = 0) AS removal_rows,
       min(price) AS min_price, max(price) AS max_price,
       min(message_created_at_utc) AS first_time, max(message_created_at_utc) AS last_time
FROM entries WHERE price IS NOT NULL AND size IS NOT NULL GROUP BY ALL
"""

INVALID_MESSAGES = f"""{_ENTRIES_CTE}
SELECT message_id, CASE
    WHEN body IS NULL THEN 'unreadable'
    WHEN message_type IS NULL OR message_type NOT IN ('snapshot', 'l2update') THEN 'unexpected_type'
    WHEN product_id IS NULL THEN 'no_product'
    WHEN spoiled THEN 'bad_entry'
    WHEN sent_at IS NULL THEN 'bad_time' END AS reason, payload
FROM messages LEFT JOIN (SELECT DISTINCT message_id, true AS spoiled FROM all_entries
                         WHERE side IS NULL OR price IS NULL OR size IS NULL) USING (message_id)
WHERE reason IS NOT NULL
"""

BOOK_SINCE_LAST_SNAPSHOT = f"""{_ENTRIES_CTE},
latest AS (
    FROM entries e
    WHERE NOT EXISTS (FROM listed s WHERE s.message_type = 'snapshot' AND s.product_id = e.product_id
                                      AND s.message_id > e.message_id)
    QUALIFY {_IS_LAST_ENTRY})
SELECT product_id, side, price_text, price, size, message_id, message_type FROM latest WHERE {IS_LIVE}
"""

SNAPSHOT_RECONCILIATION = f"""{_ENTRIES_CTE},
levels AS (FROM entries WHERE side IN ('buy', 'sell') AND price IS NOT NULL AND size IS NOT NULL),
checks AS (
    SELECT product_id, message_id AS id, lag(message_id) OVER (PARTITION BY product_id ORDER BY message_id) AS earlier
    FROM listed WHERE message_type = 'snapshot' QUALIFY earlier IS NOT NULL),
sizes AS (
    SELECT id, c.product_id, side, price,
           coalesce(last(size ORDER BY entry_no) FILTER (message_id = id), 0) AS stated,
           coalesce(last(size ORDER BY message_id, entry_no) FILTER (message_id < id), 0) AS replayed
    FROM checks c LEFT JOIN levels l ON l.product_id = c.product_id AND message_id BETWEEN earlier AND id
    GROUP BY ALL)
SELECT id AS message_id, product_id,
       count(*) FILTER (stated <> 0 AND stated = replayed) AS matching,
       count(*) FILTER (stated <> 0 AND replayed <> 0 AND stated <> replayed) AS resized,
       count(*) FILTER (stated <> 0 AND replayed = 0) AS missed,
       count(*) FILTER (stated = 0 AND replayed <> 0) AS stale
FROM sizes GROUP BY ALL
"""

CONNECTION_REPORT = f"""{_ENTRIES_CTE},
marked AS (
    SELECT *, epoch_us(received_at)
                  - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at) AS silence,
           bool_or(usable AND message_type = 'snapshot') OVER (PARTITION BY connection_id, product_id) AS has_snapshot
    FROM messages)
SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS closed_at, count(*) AS messages,
       count(*) FILTER (usable AND message_type = 'snapshot') AS snapshots,
       count(*) FILTER (usable AND message_type = 'l2update') AS updates,
       count(*) FILTER (NOT usable) AS other_messages,
       count(DISTINCT product_id) FILTER (usable) AS products,
       count(DISTINCT product_id) FILTER (usable AND NOT has_snapshot) AS products_without_snapshot,
       max(silence) AS longest_silence_us
FROM marked GROUP BY ALL
"""

HEALTH_PER_MINUTE = f"""{_ENTRIES_CTE}
SELECT date_trunc('minute', received_at) AS minute_start, connection_id, count(*) AS messages,
       count(*) FILTER (usable AND message_type = 'snapshot') AS snapshots,
       count(*) FILTER (usable AND message_type = 'l2update') AS updates,
       count(*) FILTER (body IS NULL) AS unreadable,
       count(body) - count(*) FILTER (message_type IN ('snapshot', 'l2update')) AS unexpected_type,
       count(*) FILTER (message_type IN ('snapshot', 'l2update') AND product_id IS NULL) AS no_product,
       max(epoch_us(received_at) - epoch_us(sent_at)) FILTER (usable AND message_type = 'l2update') AS max_delay_us
FROM messages GROUP BY ALL
"""

SORTED_DELAYS = f"""{_ENTRIES_CTE}
SELECT connection_id, time_bucket(INTERVAL 15 MINUTE, received_at) AS period_start,
       list_sort(list(epoch_us(received_at) - epoch_us(sent_at))) AS delays
FROM messages WHERE message_type = 'l2update' AND sent_at IS NOT NULL GROUP BY ALL
"""
