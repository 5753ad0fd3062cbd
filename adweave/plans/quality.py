"""Data quality checks for data silently dropped or replaced on load, and for dictionary gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.identifiers import DIGEST_SUFFIXES, RAW_ID_TYPES
from adweave.functions.numbers import null_to_zero
from adweave.functions.text import has_text, blank_to_null
from adweave.functions.times import parse_epoch_seconds
from adweave.operators.joins import lookup_join
from adweave.sources.ad_log import (
    LOG_COLUMNS,
    LOG_TYPES,
    NUMBER_READERS,
    split_valid_lines,
    field_count_expr,
    raw_field_expr,
)

_N_FIELDS = field_count_expr(
    "octet_length(line) - octet_length(replace(line, ',')) + 1"
)
_IS_ACCEPTED = f"n_fields >= {len(LOG_COLUMNS)}"

IS_TOO_SHORT = f"{_N_FIELDS} < {len(LOG_COLUMNS)}"
"""SQL predicate that is true when a ``line`` has too few fields to load."""


def with_field_count(lines: DataFrame) -> DataFrame:
    """Add the field count, ``n_fields``, to numbered lines."""
    return lines.selectExpr("file_name", "line_no", "line", f"{_N_FIELDS} AS n_fields")


def validate_files(lines: DataFrame) -> DataFrame:
    """Count accepted, rejected, extra-field, invalid-timestamp and duplicate lines per file."""
    time_position = LOG_COLUMNS.index("requestdate") + 1
    time_field = (
        f"substring_index(substring_index(line, ',', {time_position}), ',', -1)"
    )
    # Detect duplicates by digest to shuffle 32 bytes instead of the full line.
    line_counts = (
        lines.selectExpr(
            "file_name",
            "unhex(sha2(line, 256)) AS digest",
            f"{_N_FIELDS} AS n_fields",
            f"{parse_epoch_seconds(time_field)} IS NULL AS bad_time",
        )
        .groupBy("file_name", "digest", "n_fields", "bad_time")
        .agg(F.count("*").alias("copies"))
    )
    conditions = {
        "n_lines": "true",
        "n_accepted": _IS_ACCEPTED,
        "n_rejected": f"NOT {_IS_ACCEPTED}",
        "n_surplus": f"n_fields > {len(LOG_COLUMNS)}",
        "n_bad_time": f"{_IS_ACCEPTED} AND bad_time",
    }
    return line_counts.groupBy("file_name").agg(
        *(
            F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
        F.expr("sum(copies - 1) AS n_repeated"),
    )


def count_numeric_fallbacks(lines: DataFrame) -> DataFrame:
    """Count parsed, empty and unparseable values per numeric column. The latter two load as 0."""
    parsers = {
        name: NUMBER_READERS[data_type]
        for name, data_type in LOG_TYPES.items()
        if data_type != "string"
    }
    count_exprs = [F.expr("count(*) AS n_lines")]
    for name, parse in parsers.items():
        count_exprs.append(
            F.expr(f"count({parse(raw_field_expr(name))}) AS read_{name}")
        )
        count_exprs.append(
            F.expr(f"count_if({raw_field_expr(name)} = '') AS empty_{name}")
        )
    stack_args = ", ".join(f"'{name}', read_{name}, empty_{name}" for name in parsers)
    return (
        split_valid_lines(lines)
        .agg(*count_exprs)
        .selectExpr(
            "n_lines",
            f"stack({len(parsers)}, {stack_args}) AS (column_name, n_read, n_empty)",
        )
        .selectExpr("*", "n_lines - n_read - n_empty AS n_unreadable")
        .drop("n_lines")
    )


def compute_identifier_coverage(log: DataFrame) -> DataFrame:
    """Count each exchange's rows with a raw, MD5 or SHA-1 identifier, and rows with none."""
    suffixes = {"plain": ""} | {algorithm: algorithm for algorithm in DIGEST_SUFFIXES}
    presence_flags = [
        f"({' OR '.join(has_text(column + suffix) for column in RAW_ID_TYPES)}) IS TRUE AS {id_format}"
        for id_format, suffix in suffixes.items()
    ]
    return (
        log.selectExpr(
            f"{null_to_zero('adplatformproviderid')} AS adplatformproviderid",
            *presence_flags,
        )
        .groupBy("adplatformproviderid")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(id_format).alias(f"n_{id_format}") for id_format in suffixes),
            F.expr(f"count_if(NOT ({' OR '.join(suffixes)})) AS n_without"),
        )
    )


def find_unmapped_apps(log: DataFrame, app_names: DataFrame) -> DataFrame:
    """Return apps missing from the dictionary, each with its most frequently logged name."""
    app_counts = (
        log.groupBy("appid", "appname")
        .agg(F.count("*").alias("n"))
        .filter(has_text("appid"))
        .withColumn("name", F.expr(blank_to_null("appname")))
    )
    return (
        lookup_join(app_counts, app_names.select("appid"), ["appid"], "left_anti")
        .groupBy("appid")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("name").alias("n_names"),
            F.expr("min_by(name, struct(name IS NULL, -n, name)) AS proposed_name"),
        )
    )
