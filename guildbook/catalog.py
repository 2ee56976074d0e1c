"""Table schemas, column constraints and static lookup values for the service."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values for enum columns. Matching is case- and whitespace-sensitive.
BADGES = (
    "The Architect",
    "Side Quest Hero",
    "All or Nothing",
    "Vanilla Latte",
    "Overthinker",
    "Pixel Perfect",
    "Void Cat",
    "Invisible",
    "Eclipse",
)
STATUSES = ("Active", "Moon Walking", "Sensory Overload", "Electric")
SECURITY_LEVELS = ("Level 1", "Level 2")
VERIFIED_ONLY_LEVEL = "Level 2"

# Role IDs, mapped to each role's name and ordered permissions.
MUTED, MEMBER, ADMIN = 1, 2, 3
ROLES = {
    MUTED: ("Muted", ("Read",)),
    MEMBER: ("Member", ("Read", "Write", "Delete")),
    ADMIN: (
        "Admin",
        ("Read", "Write", "Delete", "Ban_Users", "Update_Server_Settings"),
    ),
}

# Available gifts and their prices in points.
GIFT_PRICES = {
    "earplugs": 30,
    "headphones": 150,
    "dim lights": 30,
    "fidget spinners": 50,
    "weighted blanket": 250,
    "fragrance": 300,
}

# Sensitive columns, stored in their own table and never copied into outcome records.
SECRET_COLUMNS = ("password_hash",)

# Maximum value of a decimal(8,2) balance, in cents.
MAX_BALANCE_CENTS = 99_999_999


def roles_with(permission: str) -> tuple[int, ...]:
    """Return the IDs of the roles that have the given permission."""
    return tuple(
        role_id
        for role_id, (_, permissions) in ROLES.items()
        if permission in permissions
    )


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is a SQL expression evaluated on the request when an insert omits the column.
    ``references`` names the parent table if the column is a foreign key.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    default: str | None = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: schema, keys and clustering columns.

    ``serial`` marks ``id`` as auto-incrementing. ``unique`` is the natural key, which must be
    unique across rows. ``check`` is a SQL constraint that must not evaluate to false for any row,
    and ``editable`` lists the columns that an update may set.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    serial: bool = True
    unique: tuple[str, ...] = ()
    check: str | None = None
    editable: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.references]


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


def _user_fk_field(name: str, required: bool = False) -> Field:
    return Field(name, "bigint", required, references="users")


_ID_FIELD = Field("id", "bigint", required=True)
_MESSAGE_FIELD = Field("message", required=True, max_length=2000)
_ATTACHMENT_FIELD = Field("attachment", max_length=255)
_ENVELOPE_FIELDS = (
    Field("seq", "bigint", required=True),
    Field("received_at", "timestamp", required=True),
    Field("kind", required=True),
)

STORED_TABLES = _index_by_name(
    Table(
        "users",
        (
            _ID_FIELD,
            Field("username", required=True, max_length=24),
            Field("password_hash", required=True, max_length=512),
            Field("display_name", max_length=24),
            Field("badge", labels=BADGES, default="'Vanilla Latte'"),
            Field("pfp", max_length=255, default="'xyz.jpg'"),
            Field("bio", max_length=500),
            Field("status", labels=STATUSES, default="'Active'"),
            Field("verified", "boolean", required=True),
        ),
        unique=("username",),
        editable=(
            "password_hash",
            "display_name",
            "badge",
            "pfp",
            "bio",
            "status",
            "verified",
        ),
        cluster_by=("username",),
    ),
    Table(
        "servers",
        (
            _ID_FIELD,
            Field("server_name", required=True, max_length=24),
            Field("display_name", required=True, max_length=24),
            Field("banner", max_length=255, default="'server_banner.jpg'"),
            Field("icon", max_length=255, default="'server_icon.jpg'"),
            Field("description", max_length=500),
            Field("security_level", labels=SECURITY_LEVELS, default="'Level 1'"),
        ),
        unique=("server_name",),
        editable=("display_name", "banner", "icon", "description", "security_level"),
        cluster_by=("server_name",),
    ),
    Table(
        "users_in_servers",
        (
            _user_fk_field("user_id", required=True),
            Field("server_id", "bigint", required=True, references="servers"),
            Field("role_id", "int", default=str(MEMBER), references="roles"),
        ),
        key=("user_id", "server_id"),
        serial=False,
        unique=("user_id", "server_id"),
        cluster_by=("server_id", "user_id"),
    ),
    Table(
        "messages_in_servers",
        (
            _ID_FIELD,
            _user_fk_field("user_id"),
            Field("server_id", "bigint", references="servers"),
            _MESSAGE_FIELD,
            _ATTACHMENT_FIELD,
            Field("sent_at", "timestamp", default="received_at"),
            Field("is_deleted", "boolean", required=True, default="false"),
        ),
        editable=("message", "attachment"),
        cluster_by=("server_id", "sent_at"),
    ),
    Table(
        "audit_logs",
        (
            _ID_FIELD,
            Field("message_id", "bigint", references="messages_in_servers"),
            _user_fk_field("deleted_of_id"),
            _user_fk_field("deleted_by_id"),
            Field("server_id", "bigint", references="servers"),
        ),
        cluster_by=("message_id",),
    ),
    Table(
        "messages_in_dms",
        (
            _ID_FIELD,
            _user_fk_field("author_id"),
            _user_fk_field("receiver_id"),
            _MESSAGE_FIELD,
            _ATTACHMENT_FIELD,
        ),
    ),
    Table(
        "friends",
        (
            _ID_FIELD,
            _user_fk_field("user_1_id", required=True),
            _user_fk_field("user_2_id", required=True),
        ),
        key=("user_1_id", "user_2_id"),
        unique=("user_1_id", "user_2_id"),
        check="user_1_id <> user_2_id",
    ),
    Table(
        "points_balance",
        (
            _ID_FIELD,
            _user_fk_field("user_id"),
            Field("balance", "decimal(8,2)", required=True, default="0.00"),
            Field("opened_with", "decimal(8,2)"),
        ),
        cluster_by=("user_id",),
    ),
    Table(
        "points_transactions",
        (
            _ID_FIELD,
            _user_fk_field("sender_id"),
            _user_fk_field("receiver_id"),
            Field("amount_sent", "decimal(8,2)", required=True),
        ),
        check="amount_sent > 0",
        cluster_by=("sender_id", "receiver_id"),
    ),
    Table(
        "gifts_transactions",
        (
            _ID_FIELD,
            _user_fk_field("sender_id"),
            _user_fk_field("receiver_id"),
            Field("gift_type", labels=tuple(GIFT_PRICES), references="gift_inventory"),
        ),
        cluster_by=("sender_id", "receiver_id"),
    ),
)

LOOKUP_TABLES = _index_by_name(
    Table(
        "roles",
        (
            Field("id", "int", required=True),
            Field("name"),
            Field("permissions", "array<string>"),
        ),
        serial=False,
    ),
    Table(
        "gift_inventory",
        (Field("type", required=True), Field("price", "decimal(7,2)", required=True)),
        key=("type",),
        serial=False,
    ),
)
LOOKUP_KEYS = {"roles": tuple(ROLES), "gift_inventory": tuple(GIFT_PRICES)}

REQUEST_LOGS = _index_by_name(
    Table(
        "procedure_calls",
        (
            *_ENVELOPE_FIELDS,
            Field("user_id", "bigint"),
            Field("other_id", "bigint"),
            Field("amount", "decimal(14,3)"),
            Field("gift_type"),
            Field("message_id", "bigint"),
            Field("server_id", "bigint"),
        ),
        key=("seq",),
        serial=False,
    ),
    Table(
        "row_writes",
        (
            *_ENVELOPE_FIELDS,
            Field("column_list", "array<string>", required=True),
            Field("user_id", "bigint"),
            Field("server_id", "bigint"),
            Field("message_id", "bigint"),
            Field("receiver_id", "bigint"),
            Field("role_id", "int"),
            *map(Field, ("username", "password_hash", "display_name")),
            *map(Field, ("badge", "pfp", "bio", "status")),
            Field("verified", "boolean"),
            *map(
                Field,
                ("server_name", "banner", "icon", "description", "security_level"),
            ),
            *map(Field, ("message", "attachment")),
            Field("sent_at", "timestamp"),
        ),
        key=("seq",),
        serial=False,
    ),
)

TABLES = STORED_TABLES | LOOKUP_TABLES | REQUEST_LOGS
