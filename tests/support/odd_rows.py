"""Random edge-case tables that satisfy only the export's minimal guarantees.

All names, texts and password hashes are synthetic test data.
"""

import random
from datetime import UTC, datetime

from guildbook.catalog import BADGES, GIFT_PRICES, SECURITY_LEVELS, STATUSES
from tests.support.tables import at

EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "  padded  ",
        "plain",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "'",
        "#note",
        "null",
        "NULL",
    ),
    *(
        "\\",
        "\\\\",
        "\\N",
        "\\n",
        "\\b",
        '\\"',
        "end\\",
        "tab\there",
        "\n",
        "a\r\nb",
        "\r",
        "\0",
    ),
    *("\ufeffmark", "e\u0301", "🙂" * 30, "\u2028", "x" * 2000),
)
AMOUNTS = (
    None,
    0,
    -5,
    "0.004",
    "0.005",
    10,
    30,
    30,
    50,
    80,
    120,
    "999999.99",
    "999999.995",
    10**7,
)
BALANCES = (0, -20, 40, 100, 100, 300, 700, "999950.00", "999999.99")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseRowGenerator(seed).tables()


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.user_ids = [-3, 0, *range(1, 18), 2**40]
        self.server_ids = [-1, *range(1, 7)]
        self.message_ids = list(range(-4, 600, 2))

    def pick(self, *choices):
        return self.random.choice(choices)

    def reference(self, ids, nullable=True):
        """Return a random foreign key, usually an existing id, skewed toward one hot key.

        Occasionally return an unknown id, an id that a later insert may create, or null.
        """
        unmatched_ids = [777, ids[-1] + 1, ids[-1] + 2, *([None] if nullable else [])]
        return self.pick(*self.pick(ids, ids, ids, ids, ids, ids[2:3], unmatched_ids))

    def user(self, nullable=True):
        return self.reference(self.user_ids, nullable)

    def server(self, nullable=True):
        return self.reference(self.server_ids, nullable)

    def label(self, enum_values):
        return self.pick(*enum_values, *enum_values, None, enum_values[0].upper())

    def text(self, limit):
        edge_cases = (
            "é" * limit,
            "é" * (limit + 1),
            "é" * (limit - 1) + "   ",
            "é" * limit + "\t",
        )
        return self.pick(*EDGE_CASE_TEXTS[:-3], *edge_cases, None)

    def name(self, prefix, ids):
        new_names = (
            "new",
            "New",
            "new ",
            "other",
            "n" * 24,
            "n" * 24 + "  ",
            "n" * 25,
            "",
            None,
        )
        return self.pick(*self.pick([f"{prefix}{n}" for n in ids], new_names))

    def time(self):
        day_offset = 86_400 * self.pick(-61, -30, -28, -7, -1, 0, 0, 0, 0, 0, 1)
        seconds = self.pick(
            -0.5, 0, 0, 1.499999, 1.5, 5, 10, 10.000001, 1810, 3610, 5410.5, 50_000
        )
        pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
        return self.pick(*[at(day_offset + seconds)] * 18, None, pre_epoch)

    def path(self):
        return self.pick(
            None, None, "", "a.jpg", "A.jpg", "xyz.jpg", f"{self.user()}.png"
        )

    def pairs(self, pick_other_id, n):
        return sorted({(self.user(False), pick_other_id(False)) for _ in range(n)})

    def tables(self):
        pick = self.pick
        user = self.user
        server = self.server
        path = self.path
        pairs = self.pairs
        seqs = iter(self.random.sample(range(-50, 5000), 1100))
        return {
            "users": [
                {"id": n, "username": f"u{n}", "password_hash": "x", "pfp": path()}
                | {
                    "verified": pick(True, True, True, False),
                    "badge": self.label(BADGES[:2]),
                }
                for n in self.user_ids
            ],
            "servers": [
                {"id": n, "server_name": f"s{n}", "display_name": pick("Hall", "Den")}
                | {
                    "banner": path(),
                    "icon": path(),
                    "security_level": self.label(SECURITY_LEVELS),
                }
                for n in self.server_ids
            ],
            "users_in_servers": [
                {"user_id": u, "server_id": s, "role_id": pick(1, 2, 2, 2, 3, 9, None)}
                for u, s in pairs(server, 70)
            ],
            "messages_in_servers": [
                {
                    "id": n,
                    "user_id": user(),
                    "server_id": server(),
                    "attachment": path(),
                }
                | {"message": pick(*EDGE_CASE_TEXTS), "sent_at": self.time()}
                | {"is_deleted": pick(False, False, False, True)}
                for n in self.message_ids
            ],
            "audit_logs": [
                {
                    "id": n,
                    "message_id": self.reference(self.message_ids),
                    "server_id": server(),
                }
                | {"deleted_of_id": user(), "deleted_by_id": user()}
                for n in range(80)
            ],
            "messages_in_dms": [
                {
                    "id": -n,
                    "author_id": user(),
                    "receiver_id": user(),
                    "attachment": path(),
                }
                | {"message": pick(*EDGE_CASE_TEXTS)}
                for n in range(5, 90)
            ],
            "friends": [
                {"id": pick(1, 2, 3), "user_1_id": a, "user_2_id": b}
                for a, b in pairs(user, 60)
            ],
            "points_balance": [
                {"id": n, "user_id": owner, "balance": pick(*BALANCES)}
                | {"opened_with": pick(None, 50)}
                for n, owner in enumerate([*self.user_ids[:-5], None, None, 777, 5, 6])
            ],
            "points_transactions": [
                {"id": n, "sender_id": user(), "receiver_id": user()}
                | {"amount_sent": pick(*BALANCES)}
                for n in range(-10, 130)
            ],
            "gifts_transactions": [
                {
                    "id": n,
                    "sender_id": user(),
                    "receiver_id": user(),
                    "gift_type": self.gift(),
                }
                for n in range(80)
            ],
            "procedure_calls": self.log(self.call(next(seqs)) for _ in range(550)),
            "row_writes": self.log(self.write(next(seqs)) for _ in range(550)),
        }

    def gift(self):
        return self.label(list(GIFT_PRICES))

    def log(self, requests):
        rows = [
            {
                "received_at": at(
                    row["seq"] // 40 + self.pick(0, 0, 0, 0, 0.5, 259_200)
                ),
                **row,
            }
            for row in requests
        ]
        return rows + self.random.sample(rows, 30)

    def call(self, seq):
        kinds = (
            *["transfer"] * 14,
            *["gift", "friend", "delete"] * 4,
            "open",
            "Transfer",
            "post",
        )
        return {
            "seq": seq,
            "kind": self.pick(*kinds),
            "user_id": self.user(),
            "other_id": self.user(),
            "amount": self.pick(*AMOUNTS),
            "gift_type": self.gift(),
            "message_id": self.reference(self.message_ids),
            "server_id": self.server(),
        }

    def write(self, seq):
        insert_kinds = (
            "signup",
            "signup",
            "new_server",
            "new_server",
            "join",
            "join",
            "post",
            "dm",
        )
        row = {
            "user_id": self.user(),
            "receiver_id": self.user(),
            "server_id": self.server(),
            "message_id": self.reference(self.message_ids),
            "role_id": self.pick(1, 2, 3, 9, None),
            "username": self.name("u", self.user_ids),
            "server_name": self.name("s", self.server_ids),
            "verified": self.pick(True, True, True, False, False, None),
            "badge": self.label(BADGES),
            "status": self.label(STATUSES),
            "security_level": self.label(SECURITY_LEVELS),
            "sent_at": self.time(),
            "password_hash": self.text(512),
            "display_name": self.text(24),
            "message": self.text(2000),
            **{column: self.text(500) for column in ("bio", "description")},
            **{
                column: self.text(255)
                for column in ("pfp", "banner", "icon", "attachment")
            },
        }
        kind = self.pick(
            *insert_kinds, "edit_user", "edit_server", "edit_message", "open"
        )
        column_list = [column for column in row if self.random.random() < 0.6]
        return {"seq": seq, "kind": kind, "column_list": column_list, **row}
