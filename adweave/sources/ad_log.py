"""Read the ad log from Parquet or raw text. Each row is one request, impression or click."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adweave.functions.identifiers import FIRST_IDENTIFIER
from adweave.functions.numbers import null_to_zero, read_double, read_int
from adweave.functions.times import parse_epoch_seconds
from adweave.operators.columns import with_computed_columns, with_required_columns
from adweave.sources.lines import read_lines

# The 85 fields of a log line, in order.
LOG_SCHEMA = """
    sessionid string, advertisersid int, adorderid int, adcreativeid int, adplatformproviderid int,
    sdkversion string, adplatformkey string, putinmodeltype int, requestmode int, adprice double,
    adppprice double, requestdate string, ip string, appid string, appname string, uuid string,
    device string, client int, osversion string, density string, pw int, ph int, long string,
    lat string, provincename string, cityname string, ispid int, ispname string,
    networkmannerid int, networkmannername string, iseffective int, isbilling int, adspacetype int,
    adspacetypename string, devicetype int, processnode int, apptype int, district string,
    paymode int, isbid int, bidprice double, winprice double, iswin int, cur string, rate double,
    cnywinprice double, imei string, mac string, idfa string, openudid string, androidid string,
    rtbprovince string, rtbcity string, rtbdistrict string, rtbstreet string, storeurl string,
    realip string, isqualityapp int, bidfloor double, aw int, ah int, imeimd5 string,
    macmd5 string, idfamd5 string, openudidmd5 string, androididmd5 string, imeisha1 string,
    macsha1 string, idfasha1 string, openudidsha1 string, androididsha1 string, uuidunknow string,
    userid string, iptype int, initbidprice double, adpayment double, agentrate double,
    lomarkrate double, adxrate double, title string, keywords string, tagid string,
    callbackdate string, channelid string, mediatype int
"""
LOG_TYPES = dict(field.split() for field in LOG_SCHEMA.split(","))
LOG_COLUMNS = list(LOG_TYPES)

NUMBER_READERS = {"int": read_int, "double": read_double}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log from Parquet using ``LOG_SCHEMA``."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log lines and parse them into typed columns."""
    return parse_log(read_lines(spark, path, numbered=False))


def field_count_expr(n_tokens: str) -> str:
    """Return a SQL expression for the field count of a ``line`` that splits into ``n_tokens``.

    A line containing only commas has one field per comma, one fewer than its token count.
    """
    return f"least({n_tokens}, greatest(octet_length(line), 1))"


def split_valid_lines(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array and keep the lines with at least 85 fields.

    The format has no quoting, so this uses a plain split rather than a CSV parser.
    """
    split_lines = with_computed_columns(lines, fields="split(line, ',', -1)")
    return split_lines.filter(
        f"{field_count_expr('size(fields)')} >= {len(LOG_COLUMNS)}"
    )


def raw_field_expr(name: str) -> str:
    """Return a SQL expression for the raw value of log column ``name`` in ``fields``."""
    return f"fields[{LOG_COLUMNS.index(name)}]"


def parse_log(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid lines into typed columns, preceded by the input columns named in ``keep``.

    Extra fields are ignored. Missing, unparseable and non-finite numbers default to 0.
    """

    def typed_field_expr(name: str, data_type: str) -> str:
        parser = NUMBER_READERS.get(data_type)
        return (
            null_to_zero(parser(raw_field_expr(name)))
            if parser
            else raw_field_expr(name)
        )

    columns = [
        f"{typed_field_expr(name, data_type)} AS `{name}`"
        for name, data_type in LOG_TYPES.items()
    ]
    return split_valid_lines(lines).selectExpr(*keep, *columns)


def filter_identified_rows(log: DataFrame) -> DataFrame:
    """Keep rows that have an identifier and add the first one as ``user_id``."""
    return with_required_columns(log, user_id=FIRST_IDENTIFIER)


def filter_timestamped_rows(log: DataFrame) -> DataFrame:
    """Keep rows that have a valid timestamp and add its Unix time as ``seconds``."""
    return with_required_columns(log, seconds=parse_epoch_seconds("requestdate"))
