"""The service's row-level validation rules, shared by jobs, audits and streams.

A rule returns null when it cannot be evaluated, and a null result never rejects a row.
"""

from guildbook.catalog import MEMBER, MUTED, VERIFIED_ONLY_LEVEL, Field, roles_with
from guildbook.functions.expressions import literal, is_in


def listed(column: str) -> str:
    """Check whether a request explicitly sets the column, even to null."""
    return f"array_contains(column_list, {literal(column)})"


def too_long(field: Field) -> str:
    """Check whether text exceeds its maximum length, ignoring trailing spaces."""
    return f"length(rtrim({field.name})) > {field.max_length}"


def trim_excess_spaces(field: Field) -> str:
    """Trim trailing spaces beyond the maximum length. Text that would still be too long is unchanged."""
    return (
        f"if({too_long(field)}, {field.name}, left({field.name}, {field.max_length}))"
    )


def is_invalid_enum(field: Field) -> str:
    """Check whether an enum column holds a value outside its allowed labels."""
    return f"NOT {is_in(field.name, field.labels)}"


def has_permission(permission: str) -> str:
    """Check whether ``role_id`` has the given permission."""
    return is_in("role_id", roles_with(permission))


def fails_verification() -> str:
    """Check whether a server's ``security_level`` blocks a user who is not ``verified``."""
    return f"(NOT verified AND security_level = {literal(VERIFIED_ONLY_LEVEL)})"


def deletion_denial_reason(role: str, deleter: str, author: str) -> str:
    """Return the reason the deleter's role forbids a deletion, or null if it is allowed.

    Only Muted users and Members are ever denied. The service lets a user who has no role in the
    specified server delete anything, so this is not safe as access control on its own.
    """
    return f"""CASE WHEN {role} = {MUTED} THEN 'muted'
                    WHEN {role} = {MEMBER} AND {deleter} <> {author} THEN 'not_author' END"""
