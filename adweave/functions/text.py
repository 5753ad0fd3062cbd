"""String expressions for handling blank values and keyword lists."""

MIN_KEYWORD_LENGTH = 3
MAX_KEYWORD_LENGTH = 8


def sql_literal(text: str) -> str:
    """Escape and quote an arbitrary Python string as a SQL literal."""
    escaped = text.replace("\\", r"\\").replace("'", r"\'")
    return f"'{escaped}'"


def has_text(value: str) -> str:
    """Check whether ``value`` contains a non-whitespace character. Null input yields null.

    ``trim`` would miss tabs and the ideographic space. Most missing values are empty strings, so
    the cheap comparison runs before the regex.
    """
    return rf"({value} != '' AND {value} RLIKE r'\P{{javaWhitespace}}')"


def blank_to_null(value: str) -> str:
    """Replace blank strings with null, leaving other values unchanged."""
    return f"CASE WHEN {has_text(value)} THEN {value} END"


def add_prefix(prefix: str, value: str) -> str:
    """Prepend a literal prefix to ``value``, or return null if ``value`` is blank."""
    return (
        f"CASE WHEN {has_text(value)} THEN concat({sql_literal(prefix)}, {value}) END"
    )


def null_to_empty(value: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({value}, '')"


def split_keywords(keywords: str) -> str:
    """Split on ``|`` and keep the keywords within the length limits."""
    return (
        rf"filter(split({keywords}, r'\|'), "
        f"word -> length(word) BETWEEN {MIN_KEYWORD_LENGTH} AND {MAX_KEYWORD_LENGTH})"
    )
