"""DuckDB SQL equivalents of the trading jobs and reports. Monetary amounts are 128-bit integers in units of 1e-12."""

from closebell.plans.common_sql import BROKER_BARS, select_finite
from closebell.plans.file_imports_sql import TRADE_PREP_JOB


def _to_micros(value: str) -> str:
    return f"CAST(round({value} * 1000000) AS HUGEINT)"


_MARKET = f"""
    forecasts AS (
        SELECT lower(team) AS team, symbol, model_name, bar_date, {select_finite("prediction")}, predicted_action,
            count(DISTINCT model_name) OVER (PARTITION BY lower(team), symbol) AS models
        FROM prediction_log WHERE symbol != 'UNKNOWN'
        QUALIFY row_number() OVER (
            PARTITION BY lower(team), symbol ORDER BY bar_date DESC, model_name DESC, entry_id DESC) = 1),
    recent AS (
        SELECT symbol, bar_ts, {select_finite("close_px")} FROM broker_bars
        QUALIFY dense_rank() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) <= 5
            AND row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY received_at DESC) = 1),
    prices AS (
        SELECT symbol, last(close_px ORDER BY bar_ts) AS price, {_to_micros("price")} * 1000000 AS share_cost
        FROM recent WHERE close_px IS NOT NULL GROUP BY symbol HAVING price > 0),
    signals AS (
        SELECT team, symbol, prediction, price, share_cost, (prediction - price) / price AS r
        FROM forecasts JOIN prices USING (symbol) WHERE prediction IS NOT NULL),
    highest AS (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY team ORDER BY r DESC, symbol) = 1),
    lowest AS (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY team ORDER BY r, symbol) = 1),
    accounts AS (
        SELECT account_id, lower(team) AS team, prediction_type,
            CASE WHEN isfinite(cash) THEN {_to_micros("cash")} * 1000000 ELSE 0 END AS money
        FROM broker_accounts),
    holdings AS (
        SELECT account_id, team, prediction_type, symbol, qty, prices.price, r,
            coalesce({_to_micros("qty")} * {_to_micros("prices.price")}, 0) AS brings
        FROM accounts JOIN broker_positions USING (account_id)
            LEFT JOIN prices USING (symbol) LEFT JOIN signals USING (team, symbol)
        WHERE qty > 0 AND isfinite(qty))"""

_NUMBERED = """
    account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY turn, symbol) AS INT) AS seq,
    symbol, side, qty"""

_CLASS_STEPS = """
    steps AS (
        SELECT a.account_id, money, f.symbol, predicted_action AS side, h.qty, brings, share_cost,
            row_number() OVER (PARTITION BY a.account_id ORDER BY f.symbol) AS turn
        FROM accounts a JOIN forecasts f USING (team) LEFT JOIN prices p ON p.symbol = f.symbol
            LEFT JOIN holdings h ON h.account_id = a.account_id AND h.symbol = f.symbol
        WHERE a.prediction_type = 'classification'
            AND (side = 'buy' AND h.qty IS NULL AND share_cost > 0 OR side = 'sell' AND h.qty IS NOT NULL))"""


def _build_swap_query(budget_expr: str) -> str:
    return f"""
WITH {_MARKET},
    sales AS (
        SELECT * FROM holdings SEMI JOIN lowest USING (team, symbol) WHERE r <= 0 AND prediction_type = 'regression'),
    orders AS (
        SELECT account_id, 1 AS turn, symbol, 'sell' AS side, qty FROM sales
        UNION ALL
        SELECT a.account_id, 2, best.symbol, 'buy', CAST(({budget_expr}) // nullif(share_cost, 0) AS DOUBLE)
        FROM accounts a JOIN highest best USING (team) LEFT JOIN sales USING (account_id)
        WHERE a.prediction_type = 'regression' AND best.r > 0 AND (sales.qty IS NOT NULL OR NOT EXISTS (
            FROM holdings h WHERE h.account_id = a.account_id AND h.symbol = best.symbol)))
SELECT {_NUMBERED} FROM orders WHERE qty > 0
"""


TRADE_SWAP_WORST = _build_swap_query("money + coalesce(brings, 0)")

TRADE_SWAP_WORST_OPENING_CASH = _build_swap_query("money")

TRADE_JOB_REGRESSION = f"""
WITH {_MARKET},
    first_sales AS (
        SELECT account_id, 1 AS turn, symbol, qty, brings FROM holdings
        WHERE prediction_type = 'regression' AND r < -0.005
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY symbol) = 1),
    buyers AS (
        SELECT account_id, money, symbol AS best_symbol, r AS best_r, share_cost
        FROM accounts a JOIN highest best USING (team)
        WHERE prediction_type = 'regression' AND r >= 0.005 AND (
            account_id IN (SELECT account_id FROM first_sales)
            OR NOT EXISTS (FROM holdings h WHERE h.account_id = a.account_id AND h.symbol = best.symbol))),
    sales AS (
        SELECT * FROM first_sales
        UNION ALL
        SELECT account_id, 2, symbol, qty, brings
        FROM holdings JOIN buyers USING (account_id) ANTI JOIN first_sales USING (account_id, symbol) WHERE r < best_r),
    raised AS (SELECT account_id, sum(brings) AS total FROM sales GROUP BY account_id),
    orders AS (
        SELECT account_id, turn, symbol, 'sell' AS side, qty FROM sales
        UNION ALL
        SELECT account_id, 3, best_symbol, 'buy', CAST((money + coalesce(total, 0)) // nullif(share_cost, 0) AS DOUBLE)
        FROM buyers LEFT JOIN raised USING (account_id))
SELECT {_NUMBERED} FROM orders WHERE qty > 0
"""

TRADE_JOB_CLASSIFICATION = f"""
WITH RECURSIVE {_MARKET}, {_CLASS_STEPS},
    orders AS (
        SELECT account_id, CAST(0 AS BIGINT) AS turn, '' AS symbol, '' AS side, CAST(0 AS DOUBLE) AS qty, money
        FROM accounts
        UNION ALL
        SELECT s.account_id, s.turn, s.symbol, s.side, coalesce(s.qty, o.money // share_cost),
            o.money + coalesce(brings, -greatest(o.money // share_cost, 0) * share_cost)
        FROM orders o JOIN steps s ON s.account_id = o.account_id AND s.turn = o.turn + 1)
SELECT {_NUMBERED} FROM orders WHERE qty > 0
"""

TRADE_JOB = f"SELECT * FROM ({TRADE_JOB_REGRESSION}) UNION ALL SELECT * FROM ({TRADE_JOB_CLASSIFICATION})"

FILE_BASED_TRADE_JOB = f"""
WITH prediction_log AS (SELECT *, object_key AS model_name, 0 AS bar_date, 0 AS entry_id FROM ({TRADE_PREP_JOB}))
{TRADE_JOB}
"""

TRADE_CLASSIFICATION_OPENING_CASH = f"""
WITH {_MARKET}, {_CLASS_STEPS},
    orders AS (
        SELECT * REPLACE (coalesce(qty, money // share_cost) AS qty),
            CASE side WHEN 'buy' THEN money // share_cost * share_cost ELSE 0 END AS cost
        FROM steps)
SELECT {_NUMBERED}, side = 'buy' AND sum(cost) OVER (PARTITION BY account_id ORDER BY turn) > money AS overspent
FROM orders WHERE qty > 0
"""

EXPORT_PREDICTION_MAPS = f"WITH {_MARKET} SELECT * FROM forecasts"

EXPECTED_RETURN_SIGNALS = f"""
WITH {_MARKET}
SELECT team, symbol, prediction, price, r AS expected_return,
    CASE WHEN r >= 0.005 THEN 'gain' WHEN r < -0.005 THEN 'loss' ELSE 'neutral' END AS threshold_signal,
    CASE WHEN r > 0 THEN 'gain' ELSE 'loss' END AS sign_signal
FROM signals
"""

BEST_AND_WORST_SYMBOLS = f"""
WITH {_MARKET}
SELECT *
FROM (SELECT team, count(*) FILTER (WHERE r >= 0.005) AS gains, count(*) FILTER (WHERE r < -0.005) AS losses
      FROM signals GROUP BY team)
    LEFT JOIN (SELECT team, symbol AS best_symbol, r AS best_return FROM highest WHERE r >= 0.005) USING (team)
    LEFT JOIN (SELECT team, symbol AS worst_symbol, r AS worst_return FROM lowest WHERE r < -0.005) USING (team)
"""

CLOSE_AS_OF_LOG_DATES = f"""
WITH {BROKER_BARS},
    recent AS (
        SELECT entry_id, b.bar_date, b.close_px
        FROM prediction_log l JOIN broker b ON b.symbol = l.symbol AND b.bar_date <= l.bar_date
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY b.bar_date DESC) <= 5),
    quotes AS (
        SELECT entry_id, max(bar_date) AS price_date, arg_max(close_px, bar_date) AS price
        FROM recent WHERE close_px IS NOT NULL GROUP BY entry_id)
SELECT entry_id, symbol, bar_date, price_date, price, CAST(bar_date - price_date AS INT) AS age_days
FROM prediction_log LEFT JOIN quotes USING (entry_id)
"""

SELL_ALL_LOSERS = f"""
WITH {_MARKET}
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY symbol) AS INT) AS seq, symbol, qty,
    r AS expected_return, qty * price AS proceeds
FROM holdings WHERE r < -0.005
"""

UNHELD_BUY_CANDIDATES = f"""
WITH {_MARKET}
SELECT account_id, symbol, CAST(row_number() OVER (PARTITION BY account_id ORDER BY r DESC, symbol) AS INT) AS place,
    r AS expected_return, price, CAST(greatest(money // nullif(share_cost, 0), 0) AS BIGINT) AS shares
FROM accounts JOIN signals USING (team) ANTI JOIN holdings USING (account_id, symbol) WHERE r >= 0.005
"""

DOMINATED_HOLDINGS = f"""
WITH {_MARKET}
SELECT account_id, h.symbol, qty, h.r AS expected_return, best.symbol AS best_symbol, best.r AS best_return
FROM holdings h JOIN highest best USING (team) WHERE best.r >= 0.005 AND h.r < best.r
"""

POSITION_LOOKUP = f"""
WITH {_MARKET},
    found AS (
        SELECT account_id, symbol, CASE WHEN isfinite(qty) THEN qty ELSE 0 END AS qty
        FROM accounts JOIN forecasts USING (team) LEFT JOIN broker_positions USING (account_id, symbol))
SELECT *, qty > 0 AS held FROM found
"""

ACCOUNT_VALUATION = f"""
WITH {_MARKET},
    balances AS (SELECT account_id, {select_finite("cash", "buying_power", "equity", "last_equity")} FROM broker_accounts)
SELECT balances.*, count(qty) AS holdings, count(qty) - count(price) AS unpriced,
    coalesce(sum(qty * price), 0) AS holdings_value, cash + holdings_value AS cash_if_sold,
    equity - last_equity AS day_change
FROM balances LEFT JOIN holdings USING (account_id)
GROUP BY balances.account_id, cash, buying_power, equity, last_equity
"""
