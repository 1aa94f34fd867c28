"""Sequential reference implementation of request posting, used to verify the distributed one."""

from itertools import count

from tests import ledgers
from tests.support import sort_rows, collect_sorted_rows


class ReferenceLedger:
    """In-memory ledger that tracks user balances in a dictionary."""

    def __init__(self, tables: dict[str, list]):
        typed_tables = {
            name: collect_sorted_rows(ledgers.table(ledgers.SPECS[name], tables[name]))
            for name in tables
        }
        self.balances = {
            user_id: balance for user_id, balance, *_ in typed_tables["users"]
        }
        self.directions = {
            type_id: direction for type_id, *_, direction in typed_tables["type_opers"]
        }
        self.requests = sorted(
            typed_tables["requests"], key=lambda request: (request[1], request[0])
        )

    def post(self, request: tuple) -> tuple:
        """Post a request and return its ID, state, error, and the balances before and after."""
        request_id, _, user_id, type_id, amount = request
        direction = self.directions.get(type_id)
        balance = None if direction is None else self.balances.get(user_id)
        if user_id is None or direction not in (None, 1, -1):
            return request_id, "error", "constraint violation", balance, None
        if direction is None:
            return request_id, "error", "invalid id_type_oper", None, None
        if balance is None:
            return request_id, "error", "invalid id_user", None, None
        if amount is not None and direction == -1 and balance < amount:
            return request_id, "denied", "not enough funds", balance, balance
        if amount is None or abs(balance + amount * direction) > ledgers.MAX_AMOUNT:
            return request_id, "error", "constraint violation", balance, None
        self.balances[user_id] = balance + amount * direction
        return request_id, "executed", None, balance, self.balances[user_id]

    def post_all(self) -> list[tuple]:
        return sort_rows([self.post(request) for request in self.requests])

    def retry_denied(self) -> list[tuple]:
        pending = [
            request for request in self.requests if self.post(request)[1] == "denied"
        ]
        results = {
            request[0]: (request[0], request[2], None, None) for request in pending
        }
        for round_no in count(2):
            attempts = [(request, self.post(request)) for request in pending]
            executed = [
                (request, result)
                for request, result in attempts
                if result[1] == "executed"
            ]
            if not executed:
                return sort_rows(results.values())
            for request, result in executed:
                results[request[0]] = (request[0], request[2], round_no, result[4])
            pending = [request for request, result in attempts if result[1] == "denied"]
