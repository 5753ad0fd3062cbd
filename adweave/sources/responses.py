"""Read and parse stored responses from the reverse-geocoding service.

The bodies have no stable schema: the service returns ``[]`` for a missing value, and arrays mix
objects with other types. They are therefore parsed one level at a time, with every value read as a
string. To distinguish JSON strings from other JSON values, each string is prefixed with a marker
before parsing. Unlike the VARIANT type, this does not depend on the session configuration or the
JVM's charset. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adweave.operators.columns import with_computed_columns
from adweave.sources.lines import read_lines

RESPONSES_SCHEMA = "response_id bigint, req_long string, req_lat string, body string"

# Paths to the two arrays, relative to a response's regeocode object.
POIS_PATH = "pois"
AREAS_PATH = "addressComponent.businessAreas"

_STRING_MARKER = "_"
_REST_OF_STRING = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored responses with their request coordinates."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read only the ``body`` of each response from JSON Lines input."""
    return read_lines(spark, path, "body", numbered=False).select("body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``verdict``: malformed, failed, empty or ok."""
    marked_body = (
        f"""regexp_replace(body, r'"{_REST_OF_STRING}', '"{_STRING_MARKER}$1')"""
    )
    # The parser stops after the first value and would accept trailing text. To require exactly one
    # object, wrap the body in an array followed by a sentinel whose unmarked key it cannot contain.
    schema = f"array<struct<{_build_string_schema(['status', 'regeocode'])}, seal int>>"
    parse_expr = f"""from_json(concat('[', {marked_body}, ',{{"seal":1}}]'), '{schema}', {_STRICT_JSON_OPTIONS})"""
    wrapped = with_computed_columns(responses, sealed=parse_expr)
    parsed = wrapped.selectExpr(
        "*", "IF(get(sealed, 1).seal = 1, sealed[0], NULL) AS document"
    )
    status = f"document.{_STRING_MARKER}status"
    verdict_expr = rf"""
        CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN CASE
                WHEN {status} RLIKE '^[-0-9]' THEN nullif(double({status}), 0) % 1 = 0
                ELSE {status} RLIKE r'^{_STRING_MARKER}[+-]?0*[1-9][0-9]*\z'
            END IS NOT TRUE THEN 'failed'
            WHEN startswith(document.{_STRING_MARKER}regeocode, '{{"') THEN 'ok'
            ELSE 'empty'
        END
    """
    return with_computed_columns(parsed.drop("sealed"), verdict=verdict_expr)


def count_objects(path: str) -> str:
    """Return SQL that counts the top-level objects in a parsed response's array at ``path``."""
    return f"size({_extract_marked_objects(path)})"


def extract_objects(path: str, *fields: str, strings_only: bool = False) -> str:
    """Return SQL that extracts the top-level objects in the array at ``path`` as structs.

    Each struct holds ``fields`` as strings, and non-object elements are skipped. Non-string values
    are returned as compact JSON. With ``strings_only`` they become null, as do the strings that
    represent a missing value.
    """

    def field_expr(field: str) -> str:
        raw_value = f"item.{_STRING_MARKER}{field}"
        string_value = f"substring({raw_value}, 2)"
        if strings_only:
            return f"IF(startswith({raw_value}, '{_STRING_MARKER}') AND {string_value} NOT IN ('', '[]'), {string_value}, NULL)"
        unmarked_json = f"""regexp_replace({raw_value}, r'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1')"""
        return f"IF(startswith({raw_value}, '{_STRING_MARKER}'), {string_value}, {unmarked_json})"

    items = f"transform({_extract_marked_objects(path)}, item -> from_json(item, '{_build_string_schema(fields)}'))"
    struct_fields = ", ".join(f"{field_expr(field)} AS {field}" for field in fields)
    return f"transform({items}, item -> struct({struct_fields}))"


def _build_string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{_STRING_MARKER}{field} string" for field in fields)


def _extract_marked_objects(path: str) -> str:
    """Return SQL for the JSON text of each object in the array at ``path``, with markers intact."""
    keys = [_STRING_MARKER + key for key in path.split(".")]
    schema = "array<string>"
    for key in reversed(keys):
        schema = f"struct<{key} {schema}>"
    items = (
        f"from_json(document.{_STRING_MARKER}regeocode, '{schema}').{'.'.join(keys)}"
    )
    return f"coalesce(filter({items}, item -> startswith(item, '{{')), array())"
