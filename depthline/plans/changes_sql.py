"""DuckDB reference SQL for the queries over the `level_changes` change log."""

from depthline.plans.shared_sql import BEST_PRICES, IS_LIVE

_DEDUPLICATED_CTE = """
WITH once AS (SELECT DISTINCT *, message_created_at_utc AS happened FROM level_changes),
timed AS (FROM once WHERE product_id IS NOT NULL AND happened IS NOT NULL)
"""

LATEST_BY_EVENT_TIME = """
FROM level_changes WHERE message_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY message_created_at_utc DESC NULLS LAST, seq DESC) = 1
"""

BOOK_BY_EVENT_TIME = f"""
SELECT seq, message_type, message_key, product_id, side, price, size, price * size AS notional_size,
       message_created_at_utc
FROM ({LATEST_BY_EVENT_TIME}) WHERE {IS_LIVE}
"""

BOOK_BY_NUMERIC_PRICE = f"""{_DEDUPLICATED_CTE}
SELECT product_id, side, price, size, seq, message_created_at_utc,
       count(DISTINCT message_key) OVER same_level AS spellings
FROM once WHERE side IN ('buy', 'sell')
WINDOW same_level AS (PARTITION BY product_id, side, price)
QUALIFY seq = max(seq) OVER same_level AND {IS_LIVE}
"""

ARRIVAL_CONFLICTS = f"""{_DEDUPLICATED_CTE}
SELECT message_key, max(seq) AS arrival_seq, last(size ORDER BY seq) AS arrival_size,
       last(seq ORDER BY happened, seq) AS time_seq, last(size ORDER BY happened, seq) AS time_size,
       date_diff('second', last(happened ORDER BY seq), max(happened)) AS seconds_behind
FROM once WHERE message_key IS NOT NULL AND happened IS NOT NULL AND isfinite(size)
GROUP BY message_key HAVING arrival_size <> time_size
"""

AMBIGUOUS_HISTORY = f"""{_DEDUPLICATED_CTE}
SELECT message_key, message_created_at_utc, count(*) AS n_records, count(DISTINCT size) AS distinct_sizes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM once WHERE message_key IS NOT NULL AND happened IS NOT NULL GROUP BY ALL HAVING n_records > 1
"""

BURSTS = f"""{_DEDUPLICATED_CTE},
counts AS (SELECT product_id, date_trunc('minute', happened) AS minute_start, count(*) AS updates
           FROM timed WHERE message_type = 'l2update' GROUP BY ALL),
centred AS (SELECT *, median(updates) OVER (PARTITION BY product_id) AS median_updates FROM counts),
scaled AS (SELECT *, median(abs(updates - median_updates)) OVER (PARTITION BY product_id) AS deviation FROM centred)
SELECT *, (updates - median_updates) / greatest(deviation, 1) AS score FROM scaled WHERE score >= 5
"""

EXACT_DISTINCT_LEVELS = f"""{_DEDUPLICATED_CTE}
SELECT DISTINCT product_id, date_trunc('hour', happened) AS hour_start,
       count(DISTINCT message_key) OVER (PARTITION BY product_id, hour_start) AS hour_levels,
       count(DISTINCT message_key) OVER (PARTITION BY product_id) AS market_levels
FROM timed WHERE message_key IS NOT NULL
"""

SORTED_NOTIONALS = f"""{_DEDUPLICATED_CTE}
SELECT product_id, side, list_sort(list(price * size)) AS notionals
FROM once WHERE {IS_LIVE} AND side IN ('buy', 'sell') AND price > 0 AND size > 0 GROUP BY ALL
"""

BUSIEST_LEVELS = f"""{_DEDUPLICATED_CTE},
counts AS (SELECT product_id, message_key, count(*) AS estimated_changes
           FROM once WHERE product_id IS NOT NULL AND message_key IS NOT NULL GROUP BY ALL)
SELECT *, (sum(estimated_changes) OVER (PARTITION BY product_id))::BIGINT AS market_rows FROM counts
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY estimated_changes DESC, message_key) <= 20
"""

UPDATE_RATES = f"""{_DEDUPLICATED_CTE},
placed AS (SELECT *, date_trunc('minute', happened) - to_minutes(unnest(range(5))) AS window_start FROM timed)
SELECT product_id, window_start, count(*) AS changes, count(*) FILTER (side = 'buy') AS buy_changes,
       count(*) FILTER (side = 'sell') AS sell_changes, count(*) FILTER (size = 0) AS removals,
       count(*) FILTER (message_type = 'snapshot') AS snapshot_rows
FROM placed GROUP BY ALL
"""

SESSIONS = f"""{_DEDUPLICATED_CTE},
gaps AS (SELECT *, epoch(happened - lag(happened) OVER (PARTITION BY product_id ORDER BY happened, seq)) AS gap
         FROM timed),
numbered AS (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY product_id ORDER BY happened, seq) AS n FROM gaps)
SELECT product_id, min(happened) AS started_at, max(happened) AS ended_at, count(*) AS changes,
       count(*) FILTER (message_type = 'snapshot') > 0 AS has_snapshot
FROM numbered GROUP BY product_id, n
"""

PRICE_TICKS = f"""{_DEDUPLICATED_CTE},
applied AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY product_id, side, price ORDER BY seq) AS next_seq
    FROM once WHERE product_id IS NOT NULL AND side IN ('buy', 'sell')
                AND isfinite(price) AND isfinite(size) AND price > 0 AND size >= 0),
quotes AS (
    SELECT a.seq, a.product_id, a.message_created_at_utc, {BEST_PRICES}
    FROM (SELECT seq, product_id, message_created_at_utc FROM applied) a
    LEFT JOIN (FROM applied WHERE size > 0) l ON l.product_id = a.product_id AND l.seq <= a.seq AND a.seq < l.next_seq
    GROUP BY ALL)
SELECT seq, product_id, message_created_at_utc, bid AS nbb_price, ask AS nbo_price FROM quotes
WINDOW arrival AS (PARTITION BY product_id ORDER BY seq)
QUALIFY bid IS DISTINCT FROM lag(bid) OVER arrival OR ask IS DISTINCT FROM lag(ask) OVER arrival
"""

LATE_ROWS = f"""{_DEDUPLICATED_CTE}
SELECT seq, product_id, message_key, message_created_at_utc,
       max(happened) OVER (PARTITION BY product_id ORDER BY seq) AS newest_seen,
       date_diff('second', happened, newest_seen) AS seconds_late
FROM timed QUALIFY seconds_late > 5
"""

CHANGES_PER_REFRESH = f"""{_DEDUPLICATED_CTE},
asked AS (SELECT DISTINCT * FROM view_requests
          WHERE product_id IS NOT NULL AND requested_at IS NOT NULL AND refresh_seconds BETWEEN 1 AND 15)
SELECT request_id, r.product_id, count(seq) AS changes, count(*) FILTER (size = 0) AS removals,
       max(happened) AS last_change_at
FROM asked r LEFT JOIN timed c ON c.product_id = r.product_id
     AND happened > requested_at - to_seconds(refresh_seconds) AND happened <= requested_at
GROUP BY ALL
"""
