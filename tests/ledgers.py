"""Ledger test data and builders. All accounts, amounts and payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from daybook import Ledger
from daybook.functions.days import utc
from daybook.sources import schemas
from daybook.sources.schemas import TableSpec

MAX_AMOUNT = Decimal("99999999999999999.99")

SPECS = {
    spec.name: spec
    for spec in (
        *schemas.LEDGER_TABLES,
        schemas.REQUESTS,
        schemas.RATE_HISTORY,
        schemas.REPORT_PERIODS,
        schemas.USER_REPORT_CALLS,
    )
}

_CALL_TIME = "2024-01-01 10:00:00"

SMALL_LEDGER = {
    "countries": [(1, "Norland"), (2, "Sudmark"), (3, None), (4, "Sudmark")],
    "currencies": [
        (1, "base", "1"),
        (2, "strong", "0.01"),
        (3, "third", "3"),
        (4, "zero", "0"),
    ],
    "currency_rates": [
        (1, 1, "2023-01-01", "1"),
        (2, 2, "2023-12-01", "0.02"),
        (3, 2, "2024-01-02", "0.04"),
        (4, 3, "2024-01-03", "4"),
        (5, 2, "2024-01-02", "0.05"),
    ],
    "type_opers": [
        (1, "Top-up", "1.50", 1),
        (2, "Cash-out", "2.00", -1),
        (3, "Bonus", "0.00", 1),
        (4, "Adjustment", None, 1),
        (5, "Broken", "0.00", 0),
    ],
    "users": [
        (1, "100.00", 1, 1),
        (2, "50.00", 2, 2),
        (3, None, 1, 1),
        (4, "0.00", 3, 3),
        (5, "10.00", 4, 4),
        (6, MAX_AMOUNT, 1, 1),
        (7, "0.00", 9, 1),
    ],
    "requests": [
        (1, _CALL_TIME, 1, 1, "50.00"),
        (2, _CALL_TIME, 1, 2, "200.00"),
        (3, _CALL_TIME, 1, 2, "150.00"),
        (4, _CALL_TIME, 1, 2, "0.01"),
        (5, _CALL_TIME, 1, 2, "-5.00"),
        (6, _CALL_TIME, 1, 1, "-20.00"),
        (7, _CALL_TIME, 1, 2, "0.00"),
        (8, _CALL_TIME, 2, 99, "10.00"),
        (9, _CALL_TIME, 404, 2, "10.00"),
        (10, _CALL_TIME, 404, 99, "10.00"),
        (11, _CALL_TIME, 3, 1, "10.00"),
        (12, _CALL_TIME, 2, 2, None),
        (13, _CALL_TIME, 2, 5, "10.00"),
        (14, _CALL_TIME, 6, 1, "0.01"),
        (15, _CALL_TIME, 2, 2, "50.00"),
        (16, _CALL_TIME, None, 1, "10.00"),
    ],
    "user_operations": [
        (1, "2024-01-01 08:00:00", 1, 1, 1, "100.00"),
        (2, "2024-01-01 12:00:00", 1, 1, 1, "200.00"),
        (3, "2024-01-01 23:59:59", 2, 2, -1, "10.00"),
        (4, "2024-01-02 00:00:00", 2, 1, 1, "20.00"),
        (5, "2024-01-02 09:00:00", 1, 2, -1, "50.00"),
        (6, "2024-01-02 10:00:00", 1, 3, 1, "30.00"),
        (7, "2024-01-02 11:00:00", 4, 1, 1, "100.00"),
        (8, "2024-01-02 12:00:00", 5, 1, 1, "70.00"),
        (9, "2024-01-02 13:00:00", 7, 1, 1, "40.00"),
        (10, "2024-01-03 06:00:00", 1, 4, 1, "10.00"),
        (11, "2024-01-03 12:00:00", 2, 2, -1, "5.00"),
        (12, "2024-01-03 12:00:01", 1, 1, 1, "999.00"),
    ],
    "operations_aggregates": [
        (1, 1, "2023-12-30", 1, "7.00"),
        (2, 1, "2023-12-30", 1, "7.00"),
        (3, 2, "2023-12-31", 2, "8.00"),
        (4, 9, "2024-01-02", 1, "9.00"),
    ],
    "log_users": [
        ("2024-01-01 00:00:00", 1, 1, '{"n":1}'),
        ("2024-01-02 23:59:59", 1, 2, '{"n":3}'),
        ("2024-01-02 23:59:59", 1, 2, '{"n":2}'),
        ("2024-01-02 23:59:59", 1, 1, None),
        ("2024-01-03 00:00:00", 2, 0, '{"n":4}'),
        ("2024-01-10 01:00:00", 2, 1, '{"n":5}'),
    ],
}


def table(spec: TableSpec, rows) -> pa.Table:
    """Build an Arrow table with the spec's schema. Timestamps, dates and decimals may be strings."""
    schema = to_arrow_schema(spec.schema)
    columns = [
        pa.array([_coerce_value(row[index], field.type) for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    return pa.table(columns, schema=schema)


def create_df(spark, spec: TableSpec, rows) -> DataFrame:
    return spark.createDataFrame(table(spec, rows))


def journal(spark, *postings: tuple) -> DataFrame:
    """Build an operations DataFrame from (time in January 2024, user ID, direction, amount) tuples.

    Operation IDs start at 1. Credits have type 1 and debits type 2.
    """
    rows = [
        (
            operation_id,
            f"2024-01-{time}",
            user_id,
            1 if direction > 0 else 2,
            direction,
            str(amount),
        )
        for operation_id, (time, user_id, direction, amount) in enumerate(postings, 1)
    ]
    return create_df(spark, schemas.OPERATIONS, rows)


def log(spark, *entries: tuple) -> DataFrame:
    """Build an audit log DataFrame from entries that each start with a time in January 2024."""
    return create_df(
        spark, schemas.USER_LOG, [(f"2024-01-{time}", *rest) for time, *rest in entries]
    )


def make_january_timestamp(time: str) -> datetime:
    return utc(f"2024-01-{time}")


def ledger(spark, tables: dict[str, list]) -> Ledger:
    """Build a ledger from in-memory rows. Omitted tables are empty."""
    return Ledger(spark, lambda spec: create_df(spark, spec, tables.get(spec.name, [])))


def write_ledger_tables(output_dir: Path, tables: dict[str, list]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in SPECS.items():
        pq.write_table(
            table(spec, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_audit_payload(state: str, **fields) -> str:
    """Build a JSON audit payload, serializing numbers without loss of precision."""
    numeric_fields = [
        f'"{name}": {"null" if value is None else value}'
        for name, value in fields.items()
    ]
    return (
        "{" + ", ".join([f'"exec_state": {json.dumps(state)}', *numeric_fields]) + "}"
    )


def generate_edge_case_ledger(seed: int = 7) -> dict[str, list]:
    """Generate ledger tables with ties, orphaned keys, extreme values and query boundary cases.

    The data is skewed: user 1 has over a third of the rows in every table that references users.
    """
    generator = _RandomRowGenerator(seed)
    operations = [generator.operation(3 * i) for i in range(1, 500)]
    tables = {
        "countries": [
            *SMALL_LEDGER["countries"],
            (5, "TOTAL"),
            (6, ""),
            (7, "norland"),
        ],
        "currencies": [
            *SMALL_LEDGER["currencies"],
            (5, None, None),
            (6, "tiny", "0.00021"),
            (7, "negative", "-7.00001"),
        ],
        "type_opers": [
            *SMALL_LEDGER["type_opers"],
            (6, None, "-0.33", -1),
            (7, "Bonus", "999.99", 2),
        ],
        "users": [
            (1, "150.00", 3, 1),
            *SMALL_LEDGER["users"][1:],
            (8, "-30.00", 6, 5),
            (9, -MAX_AMOUNT, 7, 6),
            (10, "5.00", 5, 7),
            (11, "5.00", 1, 99),
            (0, "20.00", 1, 2),
            (50, "12.00", 1, 1),
        ],
        "user_operations": operations,
        "log_users": generator.log(operations),
        "requests": [generator.request(2 * i) for i in range(1, 400)],
        "operations_aggregates": [
            (
                aggregate_id,
                generator.choice([1, 2, 99]),
                generator.moment().date(),
                generator.kind(),
                generator.amount(),
            )
            for aggregate_id in range(80)
        ],
        "report_periods": [
            *((period_id, *generator.bounds()) for period_id in range(30)),
            (30, "1000-01-01 00:00:00", "9999-12-31 23:59:59"),
        ],
        "user_report_calls": [
            (call_id, generator.or_null(generator.user()), *generator.bounds())
            for call_id in range(90)
        ],
        "currency_rates": [
            *SMALL_LEDGER["currency_rates"],
            *(generator.rate(rate_id) for rate_id in range(10, 70)),
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomRowGenerator(random.Random):
    """Generates random rows from low-cardinality values so that ties and duplicates are common."""

    INSTANTS = (
        "2026-01-05 12:00:00",
        "2026-02-28 23:59:59",
        "2026-03-16 00:00:00",
        "2026-03-20 12:00:00",
        "2026-03-20 14:00:00",
        "2026-03-24 00:00:00",
        "2026-03-30 12:00:00",
        "2026-04-01 03:00:00",
    )
    REQUEST_INSTANTS = ("2026-04-15 23:59:59", "2026-04-23 00:00:00")
    OFFSETS = (0, 0, 0, -1, 1, 60, 61, 300, 1800, 3601, -86400, -86399)
    AMOUNTS = (
        "10.00",
        "10.00",
        "10.00",
        "25.50",
        "0.01",
        "0.00",
        "-10.00",
        "99.99",
        "4000.00",
    )

    # Payloads from other producers, some deliberately malformed.
    ODD_PAYLOADS = (
        None,
        "",
        "null",
        '["executed"]',
        '{"case": {"exec_state": "denied"}}',
        '{"EXEC_STATE": "denied"}',
        '{"exec_state": "denied", "amount_oper',
        '{"exec_state": "\\u0064enied", "amount_oper": 1e30}',
        '{"exec_state": "executed ", "error": "caf\\u00e9"}',
    )

    def moment(self, base_timestamps=INSTANTS) -> datetime:
        return utc(self.choice(base_timestamps)) + timedelta(
            seconds=self.choice(self.OFFSETS)
        )

    def bounds(self) -> tuple:
        return self.or_null(self.moment()), self.or_null(self.moment())

    def user(self) -> int:
        return 1 if self.random() < 0.4 else self.randrange(14)

    def kind(self) -> int:
        return self.choice([1, 1, 1, 2, 2, 2, 2, 3, 4, 5, 6, 7, 99])

    def amount(self) -> Decimal:
        if self.random() < 0.03:
            return self.choice([MAX_AMOUNT, -MAX_AMOUNT, MAX_AMOUNT - 1])
        return Decimal(self.choice(self.AMOUNTS))

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def operation(self, operation_id: int) -> tuple:
        direction = self.choice([1, 1, 1, -1, -1, -1, 0, 2])
        return (
            operation_id,
            self.moment(),
            self.user(),
            self.kind(),
            direction,
            self.amount(),
        )

    def rate(self, rate_id: int) -> tuple:
        value = self.or_null(
            self.choice(["0", "0.00021", "3", "3", "-7.00001", "91.5"])
        )
        return rate_id, self.randrange(1, 10), self.moment().date(), value

    def request(self, request_id: int) -> tuple:
        arguments = [
            self.or_null(value) for value in (self.user(), self.kind(), self.amount())
        ]
        return request_id, self.moment(self.REQUEST_INSTANTS), *arguments

    def log(self, operations: list[tuple]) -> list[tuple]:
        rows = []
        for _, executed_at, user_id, type_id, _, amount in operations:
            before, after = (
                self.or_null(Decimal(self.randrange(28, 40) * 5)) for _ in range(2)
            )
            posting = {"amount_oper": amount, "id_type_oper": type_id}
            executed_payload = make_audit_payload(
                "executed", **posting, balance_before=before, balance_after=after
            )
            rows += [(executed_at, user_id, 1, executed_payload)] * self.choice(
                [0, 1, 1, 1, 2]
            )
            denied_at = executed_at - timedelta(
                seconds=self.choice([0, 1, 61, 86400, 86401])
            )
            rows += [
                (denied_at, user_id, 2, make_audit_payload("denied", **posting))
            ] * self.choice([0, 0, 1, 2])
        return rows + [
            (self.moment(), self.user(), 3, payload)
            for payload in self.ODD_PAYLOADS * 4
        ]


def _coerce_value(value, data_type: pa.DataType):
    if not isinstance(value, str):
        return value
    if pa.types.is_timestamp(data_type):
        return utc(value)
    if pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return Decimal(value) if pa.types.is_decimal(data_type) else value
