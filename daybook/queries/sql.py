"""DuckDB SQL fragments shared by the predefined queries."""


def day(timestamp_col: str = "dt") -> str:
    """Return SQL for a timestamp's UTC date, independent of the connection's time zone."""
    return f"CAST({utc_timestamp(timestamp_col)} AS DATE)"


def trunc_month(timestamp_col: str = "dt") -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"CAST(date_trunc('month', {day(timestamp_col)}) AS DATE)"


def utc_timestamp(timestamp_col: str = "dt") -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_col}))"


def divide_by_rate(amount: str) -> str:
    """Return SQL that divides an amount by ``base_rate``, rounded to six decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    cents = f"CAST(CAST({amount} AS DECIMAL(32,2)) * 100 AS HUGEINT)"
    rate = "CAST(CAST(nullif(base_rate, 0) AS DECIMAL(30,5)) * 100000 AS HUGEINT)"
    scaled_quotient = (
        f"(2 * abs({cents}) * 1000000000 + abs({rate})) // (2 * abs({rate}))"
    )
    return f"CAST(sign({cents}) * sign({rate}) * ({scaled_quotient}) AS DECIMAL(32,0)) * 0.000001"


def rate_as_of(date_expr: str, table: str) -> str:
    """Return a correlated subquery for each ``table`` row's exchange rate as of ``date_expr``."""
    return f"""(
    SELECT first(past.base_rate ORDER BY valid_from DESC, id_rate DESC) FROM currency_rates past
    WHERE past.id_currency = {table}.id_currency AND valid_from <= {date_expr})"""


def multiply_by_rate(amount: str) -> str:
    """Return SQL that multiplies an amount by ``base_rate``, rounded to six decimal places."""
    return f"CAST(round({amount} * base_rate, 6) AS DECIMAL(38,6))"


def _figures(agg_func: str) -> str:
    fee = "net * commission * 0.01"
    return f"""
    CAST(round({agg_func}(net + {fee}), 6) AS DECIMAL(38,6)) AS amount_rub,
    CAST(round({agg_func}({fee}), 6) AS DECIMAL(38,6)) AS amount_comiss_rub,
    CAST({agg_func}(net) AS DECIMAL(38,6)) AS amount_no_comiss_rub"""


FIGURES = _figures("")
FIGURE_TOTALS = _figures("sum")


def calendar(table: str) -> str:
    """Return a date spine subquery with one ``dt_date`` per day of the table's date range."""
    return f"""(
    SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS dt_date
    FROM (SELECT min({day()}) AS first_day, max({day()}) AS last_day FROM {table}))"""


def _payload_field(name: str, sql_type: str) -> str:
    # Extract the number with a regex, because DuckDB's JSON reader would round it to a double.
    number = rf"""regexp_extract(params, '"{name}"\s*:\s*([-+.0-9eE]+)', 1)"""
    return f"CASE WHEN (payload ->> '{name}') IS NOT NULL THEN TRY_CAST({number} AS {sql_type}) END"


PARSED_LOG = f"""(
    SELECT dt, iduser, idaction, params,
           payload ->> 'exec_state' AS exec_state,
           payload ->> 'error' AS error,
           {_payload_field("id_type_oper", "BIGINT")} AS id_type_oper,
           {_payload_field("amount_oper", "DECIMAL(19,2)")} AS amount_oper,
           {_payload_field("balance_before", "DECIMAL(19,2)")} AS balance_before,
           {_payload_field("balance_after", "DECIMAL(19,2)")} AS balance_after
    FROM (SELECT *, TRY_CAST(params AS JSON) AS payload FROM log_users))"""

MAX_BALANCE = "99999999999999999.99"


def outcomes(order: str) -> str:
    """Return the CTEs that compute the posting ``outcomes``, for use after WITH RECURSIVE."""
    return f"""
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY {order}) AS place
    FROM requests LEFT JOIN (SELECT id_type_oper, direction FROM type_opers) USING (id_type_oper)),
walk(id_user, place, balance) AS (
    SELECT id_user, CAST(1 AS BIGINT), CAST(user_balance AS DECIMAL(30,2)) FROM users
    UNION ALL
    SELECT id_user, place + 1,
           CASE WHEN (direction = 1 OR direction = -1 AND balance >= amount_oper)
                     AND abs(balance + amount_oper * direction) <= {MAX_BALANCE}
                THEN balance + amount_oper * direction ELSE balance END
    FROM walk JOIN queue USING (id_user, place)),
judged AS (
    SELECT *,
           CASE WHEN id_user IS NULL THEN 'constraint violation'
                WHEN direction IS NULL THEN 'invalid id_type_oper'
                WHEN direction NOT IN (1, -1) THEN 'constraint violation'
                WHEN balance IS NULL THEN 'invalid id_user'
                WHEN direction = -1 AND balance < amount_oper THEN 'not enough funds'
                WHEN amount_oper IS NULL
                     OR abs(balance + amount_oper * direction) > {MAX_BALANCE}
                THEN 'constraint violation' END AS error
    FROM queue LEFT JOIN walk USING (id_user, place)),
outcomes AS (
    SELECT request_id, dt, id_user, id_type_oper, amount_oper, direction, error,
           CASE WHEN error IS NULL THEN 'executed'
                WHEN error = 'not enough funds' THEN 'denied' ELSE 'error' END AS exec_state,
           CAST(CASE WHEN direction IS NOT NULL THEN balance END
                AS DECIMAL(19,2)) AS balance_before,
           CAST(CASE WHEN error IS NULL THEN balance + amount_oper * direction
                     WHEN error = 'not enough funds' THEN balance END
                AS DECIMAL(19,2)) AS balance_after
    FROM judged)"""


OUTCOMES = outcomes("dt, request_id")
