"""Expressions for device identifiers, formatted as ``<type>: <logged value>``, e.g. ``MC: 02:00``."""

from adweave.functions.text import add_prefix

# The log's identifier columns mapped to their type codes, in priority order.
RAW_ID_TYPES = {
    "imei": "IM",
    "mac": "MC",
    "openudid": "OD",
    "androidid": "AD",
    "idfa": "ID",
}
# Hashed variants append the digest name to the column name and a letter to the type code.
DIGEST_SUFFIXES = {"md5": "M", "sha1": "S"}

ID_TYPES = RAW_ID_TYPES | {
    column + digest: id_type + suffix
    for digest, suffix in DIGEST_SUFFIXES.items()
    for column, id_type in RAW_ID_TYPES.items()
}

_IDENTIFIER_EXPRS = ", ".join(
    add_prefix(f"{id_type}: ", column) for column, id_type in ID_TYPES.items()
)

FIRST_IDENTIFIER = f"coalesce({_IDENTIFIER_EXPRS})"
"""A log row's user key: its highest-priority identifier, or null if it has none."""

ALL_IDENTIFIERS = f"array_compact(array({_IDENTIFIER_EXPRS}))"
"""All identifiers in a log row, in priority order."""


def extract_id_type(identifier: str) -> str:
    """Extract the type code before the colon, e.g. ``IMM``."""
    return f"substring_index({identifier}, ':', 1)"


def extract_id_value(identifier: str) -> str:
    """Extract the original logged value, without the type prefix."""
    return f"substring({identifier}, instr({identifier}, ':') + 2)"
