"""Reference implementation of the service that applies requests serially to plain Python rows."""

from collections import Counter
from copy import deepcopy
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from guildbook.catalog import BADGES, GIFT_PRICES, SECURITY_LEVELS, STATUSES

BALANCE_LIMIT = Decimal("999999.99")
ENUM_VALUES = {"badge": BADGES, "status": STATUSES, "security_level": SECURITY_LEVELS}
MAX_LENGTHS = {
    **dict.fromkeys(("username", "display_name", "server_name"), 24),
    **dict.fromkeys(("pfp", "banner", "icon", "attachment"), 255),
    **{"bio": 500, "description": 500, "password_hash": 512, "message": 2000},
}
DEFAULTS = {
    "badge": "Vanilla Latte",
    "pfp": "xyz.jpg",
    "status": "Active",
    "banner": "server_banner.jpg",
    "icon": "server_icon.jpg",
    "security_level": "Level 1",
    "role_id": 2,
}
PROFILE_COLUMNS = (
    "password_hash",
    "display_name",
    "badge",
    "pfp",
    "bio",
    "status",
    "verified",
)
SERVER_DETAIL_COLUMNS = (
    "display_name",
    "banner",
    "icon",
    "description",
    "security_level",
)
WRITE_KINDS = (
    *("signup", "new_server", "edit_user", "edit_server"),
    *("join", "post", "dm", "edit_message"),
)
LEDGER_KINDS = ("open", "transfer", "gift")
CALL_KINDS = ("delete", "friend", *LEDGER_KINDS)
STAGES = (*((kind,) for kind in (*WRITE_KINDS, "delete", "friend")), LEDGER_KINDS)


class RequestRejected(Exception):
    """Raised with (outcome, reason) when a request is rejected or skipped."""


def reject_if(condition, reason, outcome="rejected"):
    if condition:
        raise RequestRejected(outcome, reason)


class SerialService:
    def __init__(self, tables):
        self.tables = deepcopy(tables)
        self.outcomes = []
        self.n_debits = Counter()
        self.n_credits = Counter()

    def apply(self, kinds=WRITE_KINDS + CALL_KINDS):
        """Deduplicate requests of the given kinds by seq and apply them in seq order."""
        kinds_by_log = {"row_writes": WRITE_KINDS, "procedure_calls": CALL_KINDS}
        requests = {
            row["seq"]: row
            for log, log_kinds in kinds_by_log.items()
            for row in self.tables[log]
            if row["kind"] in log_kinds and row["kind"] in kinds
        }
        for seq, row in sorted(requests.items()):
            result = {"seq": seq, "kind": row["kind"], "user_id": row["user_id"]}
            try:
                result |= {
                    "outcome": "accepted",
                    **(getattr(self, row["kind"])(row) or {}),
                }
            except RequestRejected as exc:
                result |= dict(zip(("outcome", "reason"), exc.args))
            self.outcomes.append(result)
        return self

    def find(self, table, **wanted):
        if None in wanted.values():
            return []
        return [
            row
            for row in self.tables[table]
            if all(row[c] == v for c, v in wanted.items())
        ]

    def value(self, table, column, **wanted):
        return next((row[column] for row in self.find(table, **wanted)), None)

    def must_exist(self, table, *ids):
        reject_if(
            any(n is not None and not self.find(table, id=n) for n in ids),
            "foreign_key",
        )

    def insert(self, table, **row):
        new_id = max((row["id"] for row in self.tables[table]), default=0) + 1
        self.tables[table].append({"id": new_id, **row})
        return {"new_id": new_id}

    @staticmethod
    def checked(request, columns, required):
        defaults = {
            c: v for c, v in DEFAULTS.items() if c not in request["column_list"]
        }
        row = {column: defaults.get(column, request[column]) for column in columns}
        text_columns = [
            column
            for column in row
            if column in MAX_LENGTHS and row[column] is not None
        ]
        reject_if(
            any(row.get(c) not in (None, *ENUM_VALUES[c]) for c in ENUM_VALUES),
            "invalid_enum",
        )
        reject_if(
            any(len(row[c].rstrip(" ")) > MAX_LENGTHS[c] for c in text_columns),
            "too_long",
        )
        reject_if(
            any(row.get(column, "unset") is None for column in required), "not_null"
        )
        return row | {
            column: row[column][: MAX_LENGTHS[column]] for column in text_columns
        }

    def signup(self, request):
        required = ("username", "password_hash", "verified")
        row = self.checked(request, ("username", *PROFILE_COLUMNS), required)
        reject_if(self.find("users", username=row["username"]), "duplicate_key")
        return self.insert("users", **row)

    def new_server(self, request):
        required = ("server_name", "display_name")
        row = self.checked(request, ("server_name", *SERVER_DETAIL_COLUMNS), required)
        reject_if(self.find("servers", server_name=row["server_name"]), "duplicate_key")
        return self.insert("servers", **row)

    def join(self, request):
        user = self.value("users", "id", username=request["username"])
        server = self.value("servers", "id", server_name=request["server_name"])
        membership_key = {"user_id": user, "server_id": server}
        role = self.checked(request, ["role_id"], [])
        verified_only = self.value("servers", "security_level", id=server) == "Level 2"
        reject_if(
            verified_only and self.find("users", id=user, verified=False),
            "unverified",
            "skipped",
        )
        reject_if(None in membership_key.values(), "not_null")
        reject_if(self.find("users_in_servers", **membership_key), "duplicate_key")
        reject_if(role["role_id"] not in (None, 1, 2, 3), "foreign_key")
        self.tables["users_in_servers"].append(membership_key | role)

    def post(self, request):
        row = self.checked(
            request, ("user_id", "server_id", "message", "attachment"), ["message"]
        )
        self.must_exist("users", row["user_id"])
        self.must_exist("servers", row["server_id"])
        sent_at = request[
            "sent_at" if "sent_at" in request["column_list"] else "received_at"
        ]
        sent_at = sent_at and (sent_at + timedelta(milliseconds=500)).replace(
            microsecond=0
        )
        return self.insert(
            "messages_in_servers", **row, sent_at=sent_at, is_deleted=False
        )

    def dm(self, request):
        row = self.checked(
            request, ("receiver_id", "message", "attachment"), ["message"]
        )
        self.must_exist("users", request["user_id"], row["receiver_id"])
        return self.insert("messages_in_dms", author_id=request["user_id"], **row)

    def edit(self, request, table, key, editable, required):
        matched_rows = self.find(table, id=request[key])
        reject_if(not matched_rows, "no_such_row", "skipped")
        update_columns = [
            column for column in editable if column in request["column_list"]
        ]
        matched_rows[0].update(self.checked(request, update_columns, required))

    def edit_user(self, request):
        self.edit(
            request, "users", "user_id", PROFILE_COLUMNS, ("password_hash", "verified")
        )

    def edit_server(self, request):
        self.edit(
            request, "servers", "server_id", SERVER_DETAIL_COLUMNS, ["display_name"]
        )

    def edit_message(self, request):
        editable = ("message", "attachment")
        self.edit(request, "messages_in_servers", "message_id", editable, ["message"])

    def friend(self, call):
        a, b = call["user_id"], call["other_id"]
        reject_if(a is not None and a == b, "self_friend")
        reject_if(a is None or b is None, "not_null")
        reject_if(self.find("friends", user_1_id=a, user_2_id=b), "duplicate_key")
        reject_if(self.find("friends", user_1_id=b, user_2_id=a), "duplicate_key")
        self.must_exist("users", a, b)
        forward_result = self.insert("friends", user_1_id=a, user_2_id=b)
        self.insert("friends", user_1_id=b, user_2_id=a)
        return forward_result

    def delete(self, call):
        deleter = call["user_id"]
        message = call["message_id"]
        server = call["server_id"]
        role = self.value(
            "users_in_servers", "role_id", user_id=deleter, server_id=server
        )
        author = self.value("messages_in_servers", "user_id", id=message)
        reject_if(role == 1, "muted")
        reject_if(role == 2 and author not in (None, deleter), "not_author")
        self.must_exist("messages_in_servers", message)
        self.must_exist("servers", server)
        self.must_exist("users", deleter, author)
        for row in self.find("messages_in_servers", id=message):
            row["is_deleted"] = True
        user_ids = {"deleted_of_id": author, "deleted_by_id": deleter}
        return self.insert(
            "audit_logs", message_id=message, server_id=server, **user_ids
        )

    @staticmethod
    def rounded(amount):
        amount = (
            None if amount is None else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        reject_if(
            amount is not None and abs(amount) > BALANCE_LIMIT, "numeric_overflow"
        )
        return amount

    def funded_account(self, sender, cost):
        rows = self.find("points_balance", user_id=sender)
        reject_if(not rows, "no_account")
        reject_if(len(rows) > 1, "ambiguous_account")
        reject_if(
            rows[0]["balance"] <= 0 or rows[0]["balance"] < cost, "insufficient_balance"
        )
        return rows[0]

    def pay(self, account, cost, receiver_accounts=()):
        account["balance"] -= cost
        self.n_debits[account["id"]] += 1
        for row in receiver_accounts:
            row["balance"] += cost
            self.n_credits[row["id"]] += 1
        return {"balance_after": account["balance"], "cost": cost}

    def open(self, call):
        owner = call["user_id"]
        amount = self.rounded(call["amount"])
        reject_if(self.find("users", id=owner, verified=False), "unverified")
        reject_if(amount is None, "not_null")
        self.must_exist("users", owner)
        result = self.insert(
            "points_balance", user_id=owner, balance=amount, opened_with=amount
        )
        return result | {"balance_after": amount}

    def transfer(self, call):
        user_ids = {"sender_id": call["user_id"], "receiver_id": call["other_id"]}
        amount = self.rounded(call["amount"])
        reject_if(amount is not None and amount <= 0, "non_positive_amount")
        account = self.funded_account(call["user_id"], amount or 0)
        reject_if(amount is None, "not_null")
        receiver_accounts = self.find("points_balance", user_id=call["other_id"])
        overflows = (
            row is not account and row["balance"] + amount > BALANCE_LIMIT
            for row in receiver_accounts
        )
        reject_if(any(overflows), "numeric_overflow")
        self.must_exist("users", *user_ids.values())
        result = self.insert("points_transactions", **user_ids, amount_sent=amount)
        return result | self.pay(account, amount, receiver_accounts)

    def gift(self, call):
        user_ids = {"sender_id": call["user_id"], "receiver_id": call["other_id"]}
        reject_if(call["gift_type"] is None, "no_such_gift")
        reject_if(call["gift_type"] not in GIFT_PRICES, "invalid_enum")
        price = GIFT_PRICES[call["gift_type"]]
        account = self.funded_account(call["user_id"], price)
        self.must_exist("users", *user_ids.values())
        result = self.insert(
            "gifts_transactions", **user_ids, gift_type=call["gift_type"]
        )
        return result | self.pay(account, price)
