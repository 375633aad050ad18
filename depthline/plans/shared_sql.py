"""SQL fragments shared by the DuckDB queries."""


def parse_finite_double(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a finite double, or yields NULL if invalid."""
    number_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_json_object(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a JSON object, or yields NULL if it is not one."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def format_dollars(price_expr: str) -> str:
    return f"'$' || format('{{:,.' || price_decimals || 'f}}', {price_expr})"


PRICE_SORT_KEY = "CASE side WHEN 'buy' THEN -price ELSE price END"

BEST_PRICES = (
    "max(price) FILTER (side = 'buy') AS bid, min(price) FILTER (side = 'sell') AS ask"
)

IS_LIVE = "product_id IS NOT NULL AND side IS NOT NULL AND isfinite(price) AND isfinite(size) AND size <> 0"

# Joins each market's best buy and sell rows. Requires a preceding `best` CTE.
NBBO_OF_BEST = """
SELECT product_id,
       b.price AS nbb_price, b.size AS nbb_size, b.price * b.size AS nbb_notional_size,
       b.message_created_at_utc AS nbb_last_updated_at_utc,
       s.price AS nbo_price, s.size AS nbo_size, s.price * s.size AS nbo_notional_size,
       s.message_created_at_utc AS nbo_last_updated_at_utc,
       (b.price + s.price) / 2 AS nbbo_midpoint, s.price - b.price AS nbbo_spread
FROM (FROM best WHERE side = 'buy') b FULL JOIN (FROM best WHERE side = 'sell') s USING (product_id)
"""
