"""Landing CSV batches: catalog, header-matched parsing, validation and quarantine.

Input is the inbox as a table of physical lines ``(file_name, line_no, line)``.
A file ``.../<anything>_<table>.csv`` holds rows of ``<table>``; line 1 is its
header and fields are matched by header name, since column orders differ
between exports. Fields follow CSV quoting (``"`` around a field, ``""`` for a
quote inside). Every data line ends up either as a typed row or in the
quarantine with the first check it failed, never both and never neither.

Splitting and checking are column expressions (regular expressions and casts),
so parsing runs inside Spark's generated code; a file's header reaches its
lines through a join on ``file_name`` that Spark may broadcast when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptscope.functions.times import parse_time_text

# One CSV field: a quoted field with "" escapes, or plain text without commas or quotes.
# Possessive quantifiers keep the matcher's stack flat, however long a field is.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# A line prefixed with ',' is a sequence of ',<field>' items (the prefix keeps empty fields countable).
_LINE = rf'\A(?:,(?:{_FIELD}))++\z'
_ITEM = rf',({_FIELD})'
_INTEGER = r'\A-?[0-9]+\z'

USERS_COLUMNS = ("user_id", "creation_time", "name", "email", "creation_source",
                 "last_session_creation_time", "opted_in_to_mailing_list",
                 "enabled_for_marketing_drip", "org_id", "invited_by_user_id")
ENGAGEMENT_COLUMNS = ("time_stamp", "user_id", "visited")
TABLE_COLUMNS = {"users": USERS_COLUMNS, "engagement": ENGAGEMENT_COLUMNS}


def base_name(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r'([^/]*)\z', 1)


def is_csv_file(file_name: Column) -> Column:
    return base_name(file_name).endswith(".csv")


def table_name(file_name: Column) -> Column:
    """Text of the base name after its last '_' and before '.csv'."""
    stem = F.regexp_replace(base_name(file_name), r'\.csv\z', '')
    return F.regexp_extract(stem, r'([^_]*)\z', 1)


def clean_line(line: Column) -> Column:
    """The line less one trailing carriage return."""
    return F.regexp_replace(line, r'\r\z', '')


def is_well_quoted(text: Column) -> Column:
    return F.concat(F.lit(","), text).rlike(_LINE)


def csv_fields(text: Column) -> Column:
    """The line's fields, unquoted; empty fields become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_ITEM), 1)

    def unquote(x: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(x, r'(?s)\A"(.*)"\z', 1), '""', '"')
        value = F.when(x.startswith('"'), inner).otherwise(x)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
    return F.transform(raw, unquote)


def data_lines(landing: DataFrame) -> DataFrame:
    """Every data line of every CSV file: after the header and not empty once cleaned."""
    text = clean_line(F.col("line"))
    return (landing.where(is_csv_file(F.col("file_name")) & (F.col("line_no") > 1) & (text != ""))
            .select("file_name", "line_no", "line", table_name(F.col("file_name")).alias("table_name"),
                    text.alias("_text")))


def csv_catalog(landing: DataFrame) -> DataFrame:
    """One row per CSV file: its table name and number of data lines."""
    text = clean_line(F.col("line"))
    is_data = (F.col("line_no") > 1) & (text != "")
    return (landing.where(is_csv_file(F.col("file_name")))
            .groupBy("file_name")
            .agg(F.count(F.when(is_data, F.lit(1))).cast("long").alias("data_lines"))
            .select("file_name", table_name(F.col("file_name")).alias("table_name"), "data_lines"))


def _headers(landing: DataFrame) -> DataFrame:
    return (landing.where(is_csv_file(F.col("file_name")) & (F.col("line_no") == 1))
            .select("file_name", csv_fields(clean_line(F.col("line"))).alias("_header")))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))


def _checks(table: str) -> list[tuple[str, Column]]:
    """(reason, failing condition) per column, in order; values read by header name."""
    def int_ok(name: str, required: bool, cast: str = "long") -> Column:
        v = _field(name)
        ok = v.rlike(_INTEGER) & v.try_cast(cast).isNotNull()
        return ok if required else (v.isNull() | ok)

    def time_ok(name: str, required: bool) -> Column:
        v = _field(name)
        ok = parse_time_text(v).isNotNull()
        return F.coalesce(ok, F.lit(False)) if required else (v.isNull() | ok)

    def flag_ok(name: str) -> Column:
        return F.coalesce(_field(name).isin("0", "1"), F.lit(False))

    if table == "users":
        rules = [("user_id", int_ok("user_id", True)),
                 ("creation_time", time_ok("creation_time", False)),
                 ("last_session_creation_time", int_ok("last_session_creation_time", False)),
                 ("opted_in_to_mailing_list", flag_ok("opted_in_to_mailing_list")),
                 ("enabled_for_marketing_drip", flag_ok("enabled_for_marketing_drip")),
                 ("org_id", int_ok("org_id", False)),
                 ("invited_by_user_id", int_ok("invited_by_user_id", False))]
    else:
        rules = [("time_stamp", time_ok("time_stamp", True)),
                 ("user_id", int_ok("user_id", True)),
                 ("visited", int_ok("visited", True, "int"))]
    return [(f"bad value in {c}", ~F.coalesce(ok, F.lit(False))) for c, ok in rules]


def _validated(landing: DataFrame, table: str) -> DataFrame:
    """Data lines of ``table`` files with their header, fields and first failed check."""
    columns = TABLE_COLUMNS[table]
    lines = data_lines(landing).where(F.col("table_name") == table)
    # Users lines follow their own header; a visit line always has exactly its three fields.
    expected = F.size(F.col("_header")) if table == "users" else F.lit(len(columns))
    joined = lines.join(_headers(landing), "file_name", "left").withColumn(
        "_fields", csv_fields(F.col("_text")))
    missing = F.filter(F.array(*[F.lit(c) for c in columns]),
                       lambda c: ~F.coalesce(F.array_contains(F.col("_header"), c), F.lit(False)))
    reason = (F.when(~is_well_quoted(F.col("_text")), F.lit("malformed quoting"))
              .when(F.size(missing) > 0,
                    F.concat(F.lit("header lacks "), F.array_join(missing, ", ")))
              .when(F.size(F.col("_fields")) != expected,
                    F.format_string("expected %d fields, found %d", expected, F.size(F.col("_fields")))))
    for text, failed in _checks(table):
        reason = reason.when(failed, F.lit(text))
    return joined.withColumn("reason", reason)


def landing_users_rows(landing: DataFrame) -> DataFrame:
    """Valid lines of users files as typed account rows."""
    v = _validated(landing, "users").where(F.col("reason").isNull())
    return v.select(
        "file_name", "line_no",
        _field("user_id").cast("long").alias("user_id"),
        parse_time_text(_field("creation_time")).alias("creation_time"),
        _field("name").alias("name"), _field("email").alias("email"),
        _field("creation_source").alias("creation_source"),
        _field("last_session_creation_time").cast("long").alias("last_session_creation_time"),
        _field("opted_in_to_mailing_list").cast("int").alias("opted_in_to_mailing_list"),
        _field("enabled_for_marketing_drip").cast("int").alias("enabled_for_marketing_drip"),
        _field("org_id").cast("long").alias("org_id"),
        _field("invited_by_user_id").cast("long").alias("invited_by_user_id"))


def landing_engagement_rows(landing: DataFrame) -> DataFrame:
    """Valid lines of engagement files as typed visit rows."""
    v = _validated(landing, "engagement").where(F.col("reason").isNull())
    return v.select(
        "file_name", "line_no",
        parse_time_text(_field("time_stamp")).alias("time_stamp"),
        _field("user_id").cast("long").alias("user_id"),
        _field("visited").cast("int").alias("visited"))


def quarantine_bad_lines(landing: DataFrame) -> DataFrame:
    """Every data line that fails validation, with the first failed check."""
    cols = ["file_name", "line_no", "table_name", "line", "reason"]
    bad = [_validated(landing, t).where(F.col("reason").isNotNull()).select(*cols)
           for t in TABLE_COLUMNS]
    other = (data_lines(landing).where(~F.col("table_name").isin(*TABLE_COLUMNS))
             .select("file_name", "line_no", "table_name", "line",
                     F.concat(F.lit("unknown table "), F.col("table_name")).alias("reason")))
    out = bad[0]
    for b in bad[1:] + [other]:
        out = out.unionByName(b)
    return out


def ingest_summary(landing: DataFrame) -> DataFrame:
    """Per CSV file: data lines, valid lines and bad lines."""
    valid = (landing_users_rows(landing).select("file_name")
             .unionByName(landing_engagement_rows(landing).select("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("valid_lines")))
    return (csv_catalog(landing).join(valid, "file_name", "left")
            .select("file_name", "table_name", "data_lines",
                    F.coalesce(F.col("valid_lines"), F.lit(0)).cast("long").alias("valid_lines"))
            .withColumn("bad_lines", F.col("data_lines") - F.col("valid_lines")))
