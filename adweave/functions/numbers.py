"""Expressions for parsing numbers from potentially malformed strings.

A failed ``try_cast`` incurs an exception per row, so a regex filters out most invalid values first.
"""


def read_int(text: str) -> str:
    """Parse a signed 32-bit integer, or return null. Surrounding whitespace and decimals are rejected."""
    return rf"CASE WHEN {text} RLIKE r'^[+-]?[0-9]+\z' THEN try_cast({text} AS INT) END"


def read_double(text: str) -> str:
    """Parse a finite double, or return null.

    Surrounding whitespace, exponents and a trailing ``d`` are accepted.
    """
    return finite_or_null(
        f"CASE WHEN {text} RLIKE '[0-9]' THEN try_cast({text} AS DOUBLE) END"
    )


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and turns infinite ones into NaN, so
    ``number`` is evaluated only once.
    """
    return f"nanvl(({number}) % double('inf'), NULL)"


def null_to_zero(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def floor_div(number: str, divisor: int) -> str:
    """Perform integer division, rounding toward negative infinity."""
    return f"(({number} - pmod({number}, {divisor})) DIV {divisor})"
