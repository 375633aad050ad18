"""DuckDB SQL equivalents of the replay queries. They rebuild full books at every timestamp, so suit small data only."""

from depthline.plans.shared_sql import BEST_PRICES, PRICE_SORT_KEY

_REPLAY_CTE = """
WITH RECURSIVE used AS (
    SELECT DISTINCT seq, message_type, product_id, side, price, size, message_created_at_utc AS happened
    FROM level_changes
    WHERE product_id IS NOT NULL AND message_created_at_utc IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(price) AND isfinite(size) AND price > 0 AND size >= 0),
replayed AS (
    SELECT *, lag(size, 1, 0) OVER same_level AS size_before,
           lead(happened, 1, 'infinity'::TIMESTAMP) OVER same_level AS replaced,
           count(*) FILTER (size = 0) OVER (same_level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS removals_before
    FROM used WINDOW same_level AS (PARTITION BY product_id, side, price ORDER BY happened, seq)),
spells AS (
    SELECT product_id, side, price, first(seq ORDER BY happened, seq) AS opened_seq, min(happened) AS opened_at,
           max(happened) FILTER (size = 0) AS closed_at, date_diff('second', opened_at, closed_at) AS lifetime_seconds,
           count(*) FILTER (size > 0) AS updates, max(size) AS peak_size,
           first(size ORDER BY happened, seq) AS opening_size,
           first(message_type ORDER BY happened, seq) AS opening_type
    FROM replayed GROUP BY product_id, side, price, removals_before HAVING updates > 0)
"""


def _books_as_of_cte(timestamps_query: str) -> str:
    """Build the `books` and `quotes` CTEs as of each `(product_id, t)` row of `timestamps_query`."""
    return f"""{_REPLAY_CTE},
instants(product_id, t) AS ({timestamps_query}),
books AS (
    SELECT i.product_id, t, side, price, size FROM instants i
    LEFT JOIN (FROM replayed WHERE size > 0) r ON r.product_id = i.product_id AND happened <= t AND t < replaced),
quotes AS (
    SELECT product_id, t, {BEST_PRICES}, arg_max(size, price) FILTER (side = 'buy') AS bid_size,
           arg_min(size, price) FILTER (side = 'sell') AS ask_size, CASE WHEN bid < ask THEN (bid + ask) / 2 END AS mid
    FROM books GROUP BY product_id, t)
"""


_MINUTE_END = "date_trunc('minute', happened) + INTERVAL 59 SECOND"
_BOOKS_BY_SECOND_CTE = _books_as_of_cte(
    "SELECT DISTINCT product_id, happened FROM used"
)
_BOOKS_BY_MINUTE_CTE = _books_as_of_cte(
    f"SELECT DISTINCT product_id, {_MINUTE_END} FROM used"
)
_BOOKS_BY_SHARED_MINUTE_CTE = _books_as_of_cte(
    f"SELECT product_id, unnest((SELECT list(DISTINCT {_MINUTE_END}) FROM used))"
    " FROM (SELECT DISTINCT product_id FROM used)"
)


def _size_at(timestamp: str) -> str:
    return f"coalesce(max(size) FILTER (happened <= '{timestamp}' AND replaced > '{timestamp}'), 0)"


BOOK_AS_OF = f"""{_REPLAY_CTE}
SELECT product_id, side, price, size, price * size AS notional_size, seq, happened AS updated_at
FROM replayed WHERE size > 0 AND happened <= '2024-03-05' AND replaced > '2024-03-05'
"""

BOOK_DIFF = f"""{_REPLAY_CTE}
SELECT product_id, side, price,
       {_size_at("2024-03-04 23:30:00")} AS old_size, {_size_at("2024-03-05 00:30:00")} AS new_size,
       CASE WHEN old_size = 0 THEN 'added' WHEN new_size = 0 THEN 'removed' ELSE 'resized' END AS change
FROM replayed GROUP BY product_id, side, price HAVING old_size <> new_size
"""

LEVEL_VERSIONS = f"""{_REPLAY_CTE},
steps AS (FROM replayed WHERE replaced > happened
          QUALIFY size <> lag(size, 1, 0) OVER (PARTITION BY product_id, side, price ORDER BY happened))
SELECT product_id, side, price, happened AS valid_from,
       lead(happened) OVER (PARTITION BY product_id, side, price ORDER BY happened) AS valid_to, size
FROM steps QUALIFY size > 0
"""

LEVEL_FLOW = f"""{_REPLAY_CTE}
SELECT product_id, side, date_trunc('minute', happened) AS minute_start, count(*) AS updates,
       sum(greatest(size - size_before, 0)) AS added_size, sum(greatest(size_before - size, 0)) AS removed_size,
       count(*) FILTER (size_before = 0 AND size > 0) AS levels_opened,
       count(*) FILTER (size_before > 0 AND size = 0) AS levels_closed
FROM replayed WHERE message_type = 'l2update' GROUP BY ALL
"""

LEVEL_LIFETIMES = f"""{_REPLAY_CTE}
SELECT opened_seq, product_id, side, price, opened_at, closed_at, lifetime_seconds, updates, peak_size FROM spells
"""

FLEETING_LEVELS = f"""{_REPLAY_CTE}
SELECT opened_seq, product_id, side, price, opened_at, lifetime_seconds, peak_size,
       median(opening_size) OVER (PARTITION BY product_id) AS median_size
FROM spells QUALIFY lifetime_seconds <= 10 AND peak_size >= 10 * median_size
"""

LADDER_HISTORY = f"""{_BOOKS_BY_MINUTE_CTE}
SELECT product_id, date_trunc('minute', t) AS minute_start, side,
       (row_number() OVER (PARTITION BY product_id, t, side ORDER BY {PRICE_SORT_KEY}))::INT AS level_no, price, size
FROM books WHERE side IS NOT NULL QUALIFY level_no <= 10
"""

BAND_HISTORY = f"""{_BOOKS_BY_MINUTE_CTE},
judged AS (
    SELECT product_id, t, bid, ask, size, side = 'buy' AND price >= bid * 0.99 AND price < bid AS is_bid,
           side = 'sell' AND price > ask AND price <= bid * 1.01 AS is_ask
    FROM books JOIN quotes USING (product_id, t))
SELECT product_id, date_trunc('minute', t) AS minute_start, bid, ask,
       count(*) FILTER (is_bid) AS bid_levels, coalesce(sum(size) FILTER (is_bid), 0) AS bid_size,
       count(*) FILTER (is_ask) AS ask_levels, coalesce(sum(size) FILTER (is_ask), 0) AS ask_size
FROM judged GROUP BY ALL
"""

HEATMAP = f"""{_REPLAY_CTE},
quarters AS (SELECT DISTINCT product_id, time_bucket(INTERVAL 15 MINUTE, happened) AS period_start FROM used),
rests AS (
    SELECT *, date_diff('second', greatest(happened, period_start),
                        least(replaced, period_start + INTERVAL 15 MINUTE)) AS seconds
    FROM replayed JOIN quarters USING (product_id) WHERE size > 0)
SELECT product_id, side, round(price) AS rounded_price, period_start, sum(size * seconds) / 900 AS mean_size
FROM rests WHERE seconds > 0 GROUP BY ALL
"""

QUOTE_HISTORY = f"""{_BOOKS_BY_SECOND_CTE}
SELECT product_id, t AS quoted_at, bid AS nbb_price, bid_size AS nbb_size, ask AS nbo_price, ask_size AS nbo_size,
       (bid + ask) / 2 AS nbbo_midpoint, ask - bid AS nbbo_spread
FROM quotes WINDOW w AS (PARTITION BY product_id ORDER BY t)
QUALIFY bid IS DISTINCT FROM lag(bid) OVER w OR bid_size IS DISTINCT FROM lag(bid_size) OVER w
     OR ask IS DISTINCT FROM lag(ask) OVER w OR ask_size IS DISTINCT FROM lag(ask_size) OVER w
"""

MIDPOINT_BARS = f"""{_BOOKS_BY_SECOND_CTE}
SELECT product_id, date_trunc('minute', t) AS minute_start, arg_min(mid, t) AS open_mid, max(mid) AS high_mid,
       min(mid) AS low_mid, arg_max(mid, t) AS close_mid, count(*) AS samples
FROM quotes WHERE mid IS NOT NULL GROUP BY ALL
"""

TIME_WEIGHTED_SPREAD = f"""{_BOOKS_BY_SECOND_CTE},
hours AS (SELECT DISTINCT product_id, date_trunc('hour', happened) AS hour_start FROM used),
every_second AS (SELECT *, hour_start + to_seconds(unnest(range(3600))) AS t FROM hours)
SELECT product_id, hour_start, count(*) FILTER (bid < ask) AS quoted_seconds,
       count(*) FILTER (bid >= ask) AS crossed_seconds,
       count(*) FILTER (bid IS NULL OR ask IS NULL) AS unquoted_seconds,
       avg(20000 * (ask - bid) / (ask + bid)) FILTER (bid < ask) AS mean_spread_bps,
       max(20000 * (ask - bid) / (ask + bid)) FILTER (bid < ask) AS max_spread_bps
FROM every_second ASOF LEFT JOIN quotes USING (product_id, t) GROUP BY ALL
"""

CROSSED_EPISODES = f"""{_BOOKS_BY_SECOND_CTE},
ended AS (
    SELECT *, min(t) FILTER (NOT coalesce(bid >= ask, false)) OVER (PARTITION BY product_id ORDER BY t DESC) AS ended_at
    FROM quotes)
SELECT product_id, min(t) AS started_at, ended_at, date_diff('second', min(t), ended_at) AS duration_seconds,
       max(bid - ask) AS max_overlap
FROM ended WHERE bid >= ask GROUP BY product_id, ended_at
"""

QUOTES_AT_REQUESTS = f"""{_books_as_of_cte("SELECT DISTINCT product_id, requested_at FROM view_requests")}
SELECT DISTINCT request_id, r.product_id, requested_at, bid AS nbb_price, bid_size AS nbb_size,
       ask AS nbo_price, ask_size AS nbo_size, (bid + ask) / 2 AS nbbo_midpoint
FROM view_requests r LEFT JOIN quotes q ON q.product_id = r.product_id AND t = requested_at
"""

_FLOWS_CTE = f"""{_BOOKS_BY_SECOND_CTE},
flows AS (
    SELECT product_id, t, (bid + ask) / 2 - lag((bid + ask) / 2) OVER w AS mid_change,
           if(bid >= lag(bid) OVER w, bid_size, 0) - if(bid <= lag(bid) OVER w, lag(bid_size) OVER w, 0) AS bid_flow,
           if(ask <= lag(ask) OVER w, ask_size, 0) - if(ask >= lag(ask) OVER w, lag(ask_size) OVER w, 0) AS ask_flow
    FROM quotes WHERE bid IS NOT NULL AND ask IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY t) QUALIFY mid_change IS NOT NULL)
"""

ORDER_FLOW_IMBALANCE = f"""{_FLOWS_CTE}
SELECT product_id, date_trunc('minute', t) AS minute_start, count(*) AS comparisons,
       sum(greatest(bid_flow, 0) + greatest(-ask_flow, 0)) AS buy_pressure,
       sum(greatest(-bid_flow, 0) + greatest(ask_flow, 0)) AS sell_pressure
FROM flows GROUP BY ALL
"""

PRICE_IMPACT = f"""{_FLOWS_CTE}
SELECT product_id, count(*) AS samples, regr_slope(mid_change, bid_flow - ask_flow) AS slope,
       regr_r2(mid_change, bid_flow - ask_flow) AS r_squared
FROM flows GROUP BY ALL
HAVING samples >= 30 AND count(DISTINCT mid_change) > 1 AND count(DISTINCT bid_flow - ask_flow) > 1
"""


def _returns_cte(minutes: int) -> str:
    return f"""{_BOOKS_BY_SHARED_MINUTE_CTE},
moves AS (
    SELECT now.product_id, now.t, ln(now.mid / earlier.mid) AS move
    FROM quotes now JOIN quotes earlier
      ON earlier.product_id = now.product_id AND earlier.t = now.t - INTERVAL {minutes} MINUTE
    WHERE move IS NOT NULL)
"""


REALIZED_VOLATILITY = f"""{_returns_cte(1)}
SELECT product_id, date_trunc('hour', t) AS hour_start, count(*) AS return_count,
       sqrt(sum(move * move)) AS volatility, max(abs(move)) AS max_abs_return
FROM moves GROUP BY ALL
"""

_CORRELATIONS_CTE = f"""{_returns_cte(5)},
pairs AS (
    SELECT a.product_id, b.product_id AS peer_id, corr(a.move, b.move) AS correlation, count(*) AS common_minutes
    FROM moves a JOIN moves b ON a.t = b.t AND a.product_id <> b.product_id GROUP BY ALL
    HAVING common_minutes >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
"""

CLOSEST_PEERS = f"""{_CORRELATIONS_CTE}
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(correlation, 6) DESC, peer_id))::INT AS peer_rank,
       peer_id, correlation, common_minutes
FROM pairs QUALIFY peer_rank <= 5
"""

COMOVING_GROUPS = f"""{_CORRELATIONS_CTE},
reach(product_id, member) AS (
    SELECT DISTINCT product_id, product_id FROM moves
    UNION SELECT r.product_id, peer_id FROM reach r JOIN pairs p ON p.product_id = member WHERE correlation >= 0.6),
labelled AS (SELECT product_id, min(member) AS group_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
"""

_BOOKS_WITH_NEXT_MINUTE_CTE = _books_as_of_cte(
    f"SELECT DISTINCT product_id, {_MINUTE_END} + to_minutes(unnest([0, 1])) FROM used"
)

MID_DIRECTIONS = f"""{_BOOKS_WITH_NEXT_MINUTE_CTE}
SELECT now.product_id, date_trunc('minute', now.t) AS minute_start, later.mid > now.mid AS went_up
FROM (SELECT DISTINCT product_id, {_MINUTE_END} AS t FROM used) JOIN quotes now USING (product_id, t)
JOIN quotes later ON later.product_id = now.product_id AND later.t = now.t + INTERVAL 1 MINUTE
WHERE later.mid <> now.mid AND now.t >= '2024-03-05'
"""

SHORT_LIVED_LEVELS = f"""{_REPLAY_CTE}
SELECT opened_seq AS seq, product_id, coalesce(lifetime_seconds <= 60, false) AS short_lived
FROM spells WHERE opening_type = 'l2update' AND opened_at >= '2024-03-05'
"""

_FILLS_CTE = f"""{_REPLAY_CTE},
fills AS (
    SELECT t.*, opened_seq, date_trunc('second', traded_at) = closed_at AS hit_at_end
    FROM (SELECT DISTINCT * FROM trades WHERE isfinite(size) AND size > 0) t JOIN spells s
      ON s.product_id = t.product_id AND s.price = t.price
     AND s.side = CASE taker_side WHEN 'buy' THEN 'sell' WHEN 'sell' THEN 'buy' END
     AND date_trunc('second', traded_at) BETWEEN opened_at AND coalesce(closed_at, 'infinity'::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY opened_at DESC, opened_seq DESC) = 1)
"""

FILL_OUTCOMES = f"""{_FILLS_CTE}
SELECT opened_seq, s.product_id, side, s.price,
       CASE WHEN closed_at IS NULL THEN 'open' WHEN bool_or(hit_at_end) THEN 'filled' ELSE 'cancelled' END AS outcome,
       count(trade_id) AS fills, coalesce(sum(size), 0) AS filled_size, min(traded_at) AS first_fill_at
FROM spells s LEFT JOIN fills USING (opened_seq) GROUP BY opened_seq, s.product_id, side, s.price, closed_at
"""

UNMATCHED_TRADE_IDS = (
    f"{_FILLS_CTE} SELECT trade_id FROM trades EXCEPT SELECT trade_id FROM fills"
)

_VALID_TRADES = """
SELECT DISTINCT *, date_trunc('second', traded_at) - INTERVAL 1 SECOND AS earlier,
       date_trunc('second', traded_at) + INTERVAL 60 SECOND AS later, if(taker_side = 'buy', 20000, -20000) AS scale
FROM trades WHERE product_id IS NOT NULL AND traded_at IS NOT NULL AND taker_side IN ('buy', 'sell')
              AND isfinite(price) AND isfinite(size) AND price > 0 AND size > 0
"""
_BOOKS_AROUND_TRADES_CTE = _books_as_of_cte(
    f"SELECT DISTINCT product_id, unnest([earlier, later]) FROM ({_VALID_TRADES})"
)

EXECUTION_COSTS = f"""{_BOOKS_AROUND_TRADES_CTE}
SELECT trade_id, x.product_id, taker_side, price * size AS notional, b.mid AS mid_before, a.mid AS mid_after,
       scale * (price - b.mid) / b.mid AS effective_spread_bps, scale * (price - a.mid) / b.mid AS realized_spread_bps
FROM ({_VALID_TRADES}) x
JOIN quotes b ON b.product_id = x.product_id AND b.t = earlier
JOIN quotes a ON a.product_id = x.product_id AND a.t = later
"""
