"""DuckDB SQL equivalents of the queries over the keyed topic."""

from depthline.plans.shared_sql import (
    BEST_PRICES,
    IS_LIVE,
    NBBO_OF_BEST,
    PRICE_SORT_KEY,
    format_dollars,
    parse_json_object,
    parse_finite_double,
)

_BOOK_CTE = rf"""
WITH texts AS (SELECT *, try(decode(record_value)) AS value_text FROM level_topic),
objects AS (SELECT *, {parse_json_object("value_text")} AS body FROM texts),
records AS (
    SELECT *, body->>'message_type' AS message_type, body->>'message_key' AS message_key,
           body->>'product_id' AS product_id, body->>'side' AS side,
           body->>'price' AS price_text, body->>'size' AS size_text, body->>'message_created_at_utc' AS time_text,
           {parse_finite_double("price_text")} AS price, {parse_finite_double("size_text")} AS size,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_cast(time_text AS TIMESTAMP) END AS message_created_at_utc
    FROM objects),
latest AS (FROM records WHERE record_key IS NOT NULL
           QUALIFY record_offset = max(record_offset) OVER (PARTITION BY record_key)),
book AS (FROM latest WHERE {IS_LIVE}),
best AS (FROM book WHERE side IN ('buy', 'sell')
         QUALIFY row_number() OVER (PARTITION BY product_id, side ORDER BY {PRICE_SORT_KEY}, record_key) = 1)
"""

CURRENT_RECORDS = f"{_BOOK_CTE} SELECT record_key, record_offset, record_value FROM latest WHERE record_value IS NOT NULL"

LEVEL_TEXTS = f"""{_BOOK_CTE}
SELECT record_offset, message_type, message_key, product_id, side, price_text AS price, size_text AS size,
       time_text AS message_created_at_utc
FROM records WHERE body IS NOT NULL
"""

LIVE_BOOK = f"""{_BOOK_CTE}
SELECT record_offset, message_type, message_key, product_id, side, price, size, price * size AS notional_size,
       message_created_at_utc
FROM book
"""

BEST_QUOTES = f"""{_BOOK_CTE}
SELECT product_id, side, price, size, price * size AS notional_size, message_created_at_utc FROM best
"""

NBBO = _BOOK_CTE + NBBO_OF_BEST

CUMULATIVE_SIZE = f"""{_BOOK_CTE},
bins AS (SELECT product_id, side, round(price) AS price, sum(size) AS size
         FROM book WHERE side IN ('buy', 'sell') GROUP BY 1, 2, 3)
SELECT product_id, side, price AS rounded_price,
       sum(size) OVER (PARTITION BY product_id, side ORDER BY {PRICE_SORT_KEY}) AS cumulative_size
FROM bins
"""

UNACCEPTED_MESSAGE_TYPES = f"""{_BOOK_CTE}
SELECT message_type, count(*) AS n_records FROM book WHERE message_type NOT IN ('snapshot', 'l2update') GROUP BY ALL
"""

DUPLICATE_MESSAGE_KEYS = f"""{_BOOK_CTE}
SELECT message_key, count(*) AS n_records FROM book WHERE message_key IS NOT NULL GROUP BY ALL HAVING n_records > 1
"""

BUILD_REPORT = f"""
SELECT 'source' AS relation, count(*) AS row_count, NULL::BOOLEAN AS passed FROM ({CURRENT_RECORDS})
UNION ALL SELECT 'book', count(*), NULL FROM ({LIVE_BOOK})
UNION ALL SELECT 'best_quotes', count(*), NULL FROM ({BEST_QUOTES})
UNION ALL SELECT 'nbbo', count(*), NULL FROM ({NBBO})
UNION ALL SELECT 'test_accepted_values', count(*), count(*) = 0 FROM ({UNACCEPTED_MESSAGE_TYPES})
UNION ALL SELECT 'test_unique', count(*), count(*) = 0 FROM ({DUPLICATE_MESSAGE_KEYS})
"""

LIVE_DEPTH_CHART = f"""{_BOOK_CTE}
SELECT record_offset, product_id, side, price, size,
       sum(size) OVER (PARTITION BY product_id, side ORDER BY {PRICE_SORT_KEY}, record_key) AS cumulative_size,
       bid AS nbb_price, ask AS nbo_price
FROM book JOIN (SELECT product_id, {BEST_PRICES} FROM book GROUP BY ALL) USING (product_id)
WHERE (side = 'buy' AND price < bid AND price >= bid * 0.99) OR (side = 'sell' AND price > ask AND price <= bid * 1.01)
"""

LEVEL_HISTORY = f"""{_BOOK_CTE}
SELECT record_offset, message_type, message_key, product_id, side, price, size, message_created_at_utc
FROM records WHERE body IS NOT NULL
"""

INVALID_RECORDS = f"""{_BOOK_CTE}
SELECT record_offset, record_key, record_value, CASE
    WHEN record_value IS NULL THEN NULL
    WHEN value_text IS NULL THEN 'bad_utf8'
    WHEN body IS NULL THEN 'bad_json'
    WHEN size_text IS NULL OR size = 0 THEN NULL
    WHEN size IS NULL THEN 'bad_size'
    WHEN price IS NULL THEN 'bad_price'
    WHEN product_id IS NULL OR side IS NULL THEN 'missing_field' END AS reason
FROM latest WHERE reason IS NOT NULL
UNION ALL SELECT record_offset, record_key, record_value, 'no_key' FROM level_topic WHERE record_key IS NULL
"""

INCONSISTENT_KEYS = f"""{_BOOK_CTE}
SELECT record_offset, product_id || '-' || side || '-' || price_text AS expected_key,
       coalesce(record_key = encode(expected_key), false) AS record_key_ok,
       coalesce(message_key = expected_key, false) AS message_key_ok
FROM records WHERE body IS NOT NULL AND NOT (record_key_ok AND message_key_ok)
"""

COMPACTED_TOPIC = f"""{_BOOK_CTE},
aged AS (
    SELECT *, coalesce(record_offset <= max(record_offset) FILTER (appended_at < '2024-03-05') OVER (), false) AS is_old
    FROM records)
SELECT record_offset, record_key, record_value, appended_at FROM aged
QUALIFY NOT is_old OR (record_offset = max(record_offset) OVER (PARTITION BY record_key, is_old)
                       AND record_key IS NOT NULL AND record_value IS NOT NULL AND size IS DISTINCT FROM 0)
"""

CONFLATED_RECORDS = """
WITH placed AS (SELECT *, time_bucket(INTERVAL 15 SECOND, appended_at) AS period_start FROM level_topic)
SELECT record_offset, record_key, period_start, record_value, count(*) OVER same_period AS records
FROM placed WHERE record_key IS NOT NULL
WINDOW same_period AS (PARTITION BY record_key, period_start)
QUALIFY record_offset = max(record_offset) OVER same_period
"""

LIVE_PANELS = f"""
WITH entries AS (
    SELECT product_id, if(side = 'buy', 'bid', 'ask') AS panel, 0 AS level_no, price, size FROM ({BEST_QUOTES})
    UNION ALL SELECT product_id, 'mid', 0, nbbo_midpoint, NULL FROM ({NBBO}) WHERE nbbo_midpoint IS NOT NULL
    UNION ALL SELECT product_id, if(side = 'buy', 'bids', 'asks'),
                     (row_number() OVER (PARTITION BY product_id, side ORDER BY {PRICE_SORT_KEY}, record_key))::INT AS place,
                     price, size
              FROM ({LIVE_DEPTH_CHART}) JOIN level_topic USING (record_offset) QUALIFY place <= 10)
SELECT entries.*, {format_dollars("price")} AS price_text FROM entries LEFT JOIN markets USING (product_id)
"""

BUILD_VERDICTS = f"""{_BOOK_CTE},
judged AS (SELECT *, count(message_key) OVER (PARTITION BY message_key) > 1 AS shares_key FROM book),
counted AS (
    SELECT product_id, count(*) AS levels,
           count(*) FILTER (message_type NOT IN ('snapshot', 'l2update')) AS bad_type_levels,
           count(*) FILTER (shares_key) AS duplicate_key_levels,
           bad_type_levels + duplicate_key_levels = 0 AS market_passed
    FROM judged GROUP BY product_id)
SELECT *, bool_and(market_passed) OVER () AS build_passed FROM counted
"""
