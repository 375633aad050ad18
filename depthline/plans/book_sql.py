"""DuckDB reference SQL for the stored order book queries."""

from depthline.plans.shared_sql import (
    BEST_PRICES,
    IS_LIVE,
    PRICE_SORT_KEY,
    format_dollars,
)


def _levels_cte(condition: str) -> str:
    return f"""
WITH RECURSIVE levels AS (
    SELECT *, {PRICE_SORT_KEY} AS outward FROM book_levels WHERE {IS_LIVE} AND side IN ('buy', 'sell') AND {condition}),
quotes AS (SELECT product_id, {BEST_PRICES} FROM levels GROUP BY ALL),
quoted AS (FROM levels JOIN quotes USING (product_id)),
merged AS (
    SELECT product_id, side, price, sum(size) AS size,
           row_number() OVER (PARTITION BY product_id, side ORDER BY outward) AS level_no
    FROM levels GROUP BY product_id, side, price, outward),
best_sizes AS (
    SELECT product_id, first(size ORDER BY outward, message_key) FILTER (side = 'buy') AS bid_size,
           first(size ORDER BY outward, message_key) FILTER (side = 'sell') AS ask_size
    FROM levels GROUP BY ALL)
"""


def _in_band(bps: str) -> str:
    return f"""((side = 'buy' AND price < bid AND price >= bid * ((10000 - {bps}) / 10000))
             OR (side = 'sell' AND price > ask AND price <= bid * ((10000 + {bps}) / 10000)))"""


_QUOTABLE_CTE = _levels_cte("true")
_TRADABLE_CTE = _levels_cte("price > 0 AND size > 0")
_BEST_FIRST_WINDOW = "(PARTITION BY product_id, side ORDER BY outward, message_key)"

MERGED_BOOK = f"""
WITH candidates AS (FROM level_changes WHERE message_key IS NOT NULL UNION ALL BY NAME FROM book_levels),
latest AS (FROM candidates QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY seq DESC NULLS LAST) = 1)
SELECT message_type, message_key, product_id, side, price, size, price * size AS notional_size,
       message_created_at_utc, seq AS last_seq
FROM latest WHERE {IS_LIVE}
"""

SNAPSHOT_PAGES = f"""{_TRADABLE_CTE}
SELECT product_id, side, ((level_no - 1) // 1000)::INT AS page_no,
       list(price ORDER BY level_no) AS prices, list(size ORDER BY level_no) AS sizes
FROM merged GROUP BY ALL
"""

BEST_LEVELS = f"""{_QUOTABLE_CTE}
SELECT product_id, side, price, size, price * size AS notional_size, message_created_at_utc, message_key
FROM levels QUALIFY row_number() OVER {_BEST_FIRST_WINDOW} = 1
"""

MARKET_QUOTES = f"""{_QUOTABLE_CTE}
SELECT product_id, bid AS nbb_price, bid_size AS nbb_size, ask AS nbo_price, ask_size AS nbo_size,
       (bid + ask) / 2 AS nbbo_midpoint, ask - bid AS nbbo_spread
FROM quotes JOIN best_sizes USING (product_id)
"""

QUOTE_TILE_PRICES = f"""{_QUOTABLE_CTE}
SELECT product_id, {format_dollars("bid")} AS bid_text, {format_dollars("(bid + ask) / 2")} AS mid_text,
       {format_dollars("ask")} AS ask_text, bid_size, ask_size
FROM quotes JOIN best_sizes USING (product_id) JOIN markets USING (product_id) WHERE price_decimals IS NOT NULL
"""

WIDEST_BAND = f"{_QUOTABLE_CTE} SELECT message_key, product_id, side, price, size FROM quoted WHERE {_in_band('1000')}"

DEPTH_CHART = f"""{_QUOTABLE_CTE}
SELECT message_key, product_id, side, price, size, sum(size) OVER {_BEST_FIRST_WINDOW} AS cumulative_size
FROM quoted WHERE {_in_band("300")}
"""

LADDERS = f"""{_QUOTABLE_CTE}
SELECT product_id, side, (row_number() OVER {_BEST_FIRST_WINDOW})::INT AS level_no, price, size,
       {format_dollars("price")} AS price_text
FROM quoted LEFT JOIN markets USING (product_id) WHERE {_in_band("100")} QUALIFY level_no <= 10
"""

REQUEST_QUOTES = f"SELECT DISTINCT request_id, q.* FROM view_requests JOIN ({MARKET_QUOTES}) q USING (product_id)"

DEPTH_BY_OFFSET = f"""{_QUOTABLE_CTE},
tried AS (SELECT *, unnest(range(10, 1001, 10))::INT AS bps_offset FROM quoted WHERE bid IS NOT NULL),
judged AS (SELECT *, {_in_band("bps_offset")} AS shown FROM tried)
SELECT product_id, bps_offset,
       count(*) FILTER (shown AND side = 'buy') AS bid_levels,
       coalesce(sum(size) FILTER (shown AND side = 'buy'), 0) AS bid_size,
       count(*) FILTER (shown AND side = 'sell') AS ask_levels,
       coalesce(sum(size) FILTER (shown AND side = 'sell'), 0) AS ask_size
FROM judged GROUP BY ALL
"""

REQUEST_DEPTH = f"""
SELECT DISTINCT request_id,
       CASE WHEN NOT coalesce(bps_offset BETWEEN 10 AND 1000 AND bps_offset % 10 = 0, false) THEN 'bad_offset'
            WHEN bid_levels IS NULL THEN 'no_bid' ELSE 'ok' END AS status,
       bid_levels, bid_size, ask_levels, ask_size
FROM view_requests LEFT JOIN ({DEPTH_BY_OFFSET}) USING (product_id, bps_offset)
"""

CROSSED_MARKETS = f"""{_QUOTABLE_CTE}
SELECT product_id, CASE WHEN bid = ask THEN 'locked' ELSE 'crossed' END AS state, bid, ask,
       count(*) FILTER (side = 'buy') AS buy_levels, count(*) FILTER (side = 'sell') AS sell_levels,
       sum(size) FILTER (side = 'buy') AS buy_size, sum(size) FILTER (side = 'sell') AS sell_size,
       min(message_created_at_utc) AS oldest_update
FROM quoted WHERE (side = 'buy' AND price >= ask) OR (side = 'sell' AND price <= bid) GROUP BY ALL
"""

DISPROVED_LEVELS = f"""{_QUOTABLE_CTE}
SELECT l.message_key, l.product_id, l.side, l.price, l.size, l.message_created_at_utc,
       max(other.message_created_at_utc) AS disproved_at
FROM levels l JOIN levels other ON other.product_id = l.product_id AND other.outward <= -l.outward
WHERE other.side <> l.side AND other.message_created_at_utc > coalesce(l.message_created_at_utc, '-infinity')
GROUP BY ALL
"""

PRICE_BINS = f"""{_QUOTABLE_CTE}
SELECT product_id, side, round(price) AS rounded_price, sum(size) AS bin_size FROM levels GROUP BY ALL
"""

CUMULATIVE_SIZE = f"""
SELECT product_id, side, rounded_price,
       sum(bin_size) OVER (PARTITION BY product_id, side ORDER BY if(side = 'buy', -rounded_price, rounded_price))
           AS cumulative_size
FROM ({PRICE_BINS})
"""

CUMULATIVE_SIZE_BY_TICK = f"""{_TRADABLE_CTE},
bins AS (
    SELECT product_id, side, price_decimals, round(round(price * pow(10, price_decimals)) / 100) AS bin,
           sum(size) AS bin_size
    FROM levels JOIN markets USING (product_id) WHERE price_decimals IS NOT NULL GROUP BY ALL)
SELECT product_id, side, bin, bin * 100 / pow(10, price_decimals) AS rounded_price, bin_size,
       sum(bin_size) OVER (PARTITION BY product_id, side ORDER BY if(side = 'buy', -bin, bin)) AS cumulative_size
FROM bins
"""

SYMMETRIC_BAND = f"""{_TRADABLE_CTE}
SELECT message_key, product_id, side, price, size, sum(size) OVER {_BEST_FIRST_WINDOW} AS cumulative_size,
       sum(price * size) OVER {_BEST_FIRST_WINDOW} AS cumulative_notional
FROM quoted WHERE (side = 'buy' AND price >= bid * 0.99) OR (side = 'sell' AND price <= ask * 1.01)
"""

DEPTH_CURVE = f"""{_TRADABLE_CTE}
SELECT product_id, side, price, size, level_no, sum(size) OVER so_far AS cumulative_size,
       sum(price * size) OVER so_far AS cumulative_notional,
       cumulative_size / sum(size) OVER (PARTITION BY product_id, side) AS share_of_side,
       abs(price - lag(price) OVER so_far) AS price_gap
FROM merged WINDOW so_far AS (PARTITION BY product_id, side ORDER BY level_no)
"""

IMBALANCE = f"""{_TRADABLE_CTE},
shares AS (
    SELECT product_id, sum(size) FILTER (side = 'buy' AND level_no = 1) AS b,
           sum(size) FILTER (side = 'sell' AND level_no = 1) AS a,
           sum(size) FILTER (side = 'buy' AND level_no <= 10) / sum(size) FILTER (level_no <= 10) AS bid_share_10,
           sum(size) FILTER (side = 'buy') / sum(size) AS bid_share_all
    FROM merged GROUP BY ALL)
SELECT product_id, bid, ask, (bid * a + ask * b) / (a + b) AS microprice,
       10000 * (ask - bid) / ((bid + ask) / 2) AS spread_bps, b / (a + b) AS bid_share_1, bid_share_10, bid_share_all
FROM quotes JOIN shares USING (product_id) WHERE bid IS NOT NULL AND ask IS NOT NULL
"""

SWEEP_COST = f"""{_TRADABLE_CTE},
queued AS (
    SELECT *, coalesce(sum(price * size) OVER (PARTITION BY product_id, side ORDER BY level_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM merged),
orders AS (SELECT *, unnest([1000, 100000, 10000000])::BIGINT AS budget FROM queued),
fills AS (SELECT *, least(price * size, greatest(budget - ahead, 0)) AS worth FROM orders)
SELECT product_id, side, budget, arg_min(price, level_no) AS best_price, sum(worth) AS filled_notional,
       sum(worth / price) AS filled_size, sum(worth) / sum(worth / price) AS average_price
FROM fills GROUP BY ALL
"""

WALLS = f"""{_TRADABLE_CTE}
SELECT message_key, product_id, side, price, size, median(size) OVER (PARTITION BY product_id, side) AS median_size,
       coalesce(sum(size) OVER (PARTITION BY product_id, side ORDER BY outward
                                GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS size_ahead
FROM levels QUALIFY size >= 20 * median_size
"""

LIQUIDITY_ROLLUP = f"""{_TRADABLE_CTE},
aged AS (
    SELECT *, coalesce(epoch(max(message_created_at_utc) OVER () - message_created_at_utc) > 3600, true) AS stale
    FROM levels LEFT JOIN markets USING (product_id)),
counted AS (SELECT *, unnest(['side', 'market', 'currency']) AS grain FROM aged)
SELECT grain, coalesce(quote_currency, '?') AS quote_currency, if(grain = 'currency', '*', product_id) AS product_id,
       if(grain = 'side', side, '*') AS side, count(*) AS levels, sum(price * size) AS notional,
       count(*) FILTER (stale) AS stale_levels, coalesce(sum(price * size) FILTER (stale), 0) AS stale_notional
FROM counted GROUP BY 1, 2, 3, 4
"""

_TRADES_CTE = f"""{_TRADABLE_CTE},
proper AS (FROM quotes JOIN markets USING (product_id) WHERE bid < ask),
links AS (
    SELECT product_id, base_currency AS give, quote_currency AS take, bid AS rate, (bid + ask) / 2 AS mid FROM proper
    UNION ALL SELECT product_id, quote_currency, base_currency, 1 / ask, 2 / (bid + ask) FROM proper),
trades AS (SELECT give, take, max(rate) AS rate FROM links GROUP BY ALL)
"""

TRIANGULAR_RETURNS = f"""{_TRADES_CTE}
SELECT x.give AS currency_a, y.give AS currency_b, z.give AS currency_c, x.rate * y.rate * z.rate AS gross_return
FROM trades x JOIN trades y ON y.give = x.take JOIN trades z ON z.give = y.take AND z.take = x.give
WHERE x.give < y.give AND x.give < z.give
"""

USD_VALUES = f"""{_TRADES_CTE},
valued(currency, hops, via_product_id, usd_value) USING KEY (currency) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT give, min(hops) + 1, min(product_id), arg_min(usd_value * mid, product_id)
    FROM links JOIN valued ON currency = take WHERE give NOT IN (SELECT currency FROM recurring.valued) GROUP BY give)
FROM (SELECT DISTINCT give AS currency FROM links) LEFT JOIN valued USING (currency)
"""

USD_DEPTH = f"""{_TRADABLE_CTE}
SELECT product_id, quote_currency,
       coalesce(sum(price * size) FILTER (side = 'buy' AND price >= bid * 0.99), 0) AS bid_notional,
       coalesce(sum(price * size) FILTER (side = 'sell' AND price <= ask * 1.01), 0) AS ask_notional,
       bid_notional * usd_value AS bid_worth, ask_notional * usd_value AS ask_worth
FROM quoted LEFT JOIN markets USING (product_id) LEFT JOIN ({USD_VALUES}) ON currency = quote_currency
GROUP BY product_id, quote_currency, usd_value
"""

CONVERSION_RATES = f"""{_TRADES_CTE},
routes(currency, legs, rate) AS (
    SELECT give, 1, rate FROM trades WHERE take = 'USD'
    UNION ALL
    SELECT give, legs + 1, max(t.rate * r.rate) FROM trades t JOIN routes r ON currency = take
    WHERE legs < 8 AND give <> 'USD' GROUP BY give, legs)
SELECT currency, max(rate) AS best_rate, max(rate) FILTER (legs = 1) AS direct_rate
FROM (SELECT DISTINCT give AS currency FROM trades WHERE give <> 'USD') LEFT JOIN routes USING (currency) GROUP BY ALL
"""

BOOK_SHAPES = f"""{_TRADABLE_CTE},
placed AS (SELECT *, if(side = 'buy', bid, ask) AS best, abs(price - best) / best AS distance FROM quoted)
SELECT product_id, sum(size) FILTER (distance <= 0.001) / sum(size) AS share_10,
       sum(size) FILTER (distance <= 0.01) / sum(size) AS share_100,
       sum(size) FILTER (distance <= 0.03) / sum(size) AS share_300,
       sum(size) FILTER (distance <= 0.1) / sum(size) AS share_1000
FROM placed GROUP BY ALL HAVING count(*) >= 20
"""
