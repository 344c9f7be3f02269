"""Staging CSV files: parse their lines, set bad lines aside, write new files.

Staging files hold ``date,temp_max,temp_mean,precipitation,city``.  The lines
arrive as a table of text, so they are split with a regular expression that
knows double-quote quoting (a doubled quote inside quotes is one quote); each
field is then checked and typed with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe import schemas
from wxframe.functions.columns import format_iso, iso_date

HEADER = "date,temp_max,temp_mean,precipitation,city"
CSV_COLUMNS = ("date", "temp_max", "temp_mean", "precipitation", "city")
# The staging file's columns in file order; the raw table orders them
# differently, so files are read in this order and then selected by name.
CSV_SCHEMA = schemas.STAGING_CSV

# One CSV field after its comma: a quoted field with doubled quotes inside, or
# unquoted text.  The possessive loops keep long fields off the regex stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
# A decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _unquote(f):
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def _is_number_field(f):
    return (f == "") | (F.lower(f) == "nan") | f.rlike(_DECIMAL)


def _number(f):
    """Empty and ``nan`` (any case) give NULL; otherwise the decimal value."""
    missing = (f == "") | (F.lower(f) == "nan")
    return F.when(missing, F.lit(None).cast("double")).otherwise(f.try_cast("double"))


def parse_staging_lines(staging_lines: DataFrame) -> DataFrame:
    """Adds ``status`` ('skip', 'good' or a reject reason) and the typed
    fields to every line."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    df = staging_lines.withColumn("_line", line)
    df = df.withColumn("_f", F.regexp_extract_all(
        F.concat(F.lit(","), F.col("_line")), F.lit(_FIELD), 1))
    f = [_unquote(F.get(F.col("_f"), i)) for i in range(5)]
    nums_ok = _is_number_field(f[1]) & _is_number_field(f[2]) & _is_number_field(f[3])
    status = (F.when((F.col("_line") == "") | (F.col("_line") == HEADER), F.lit("skip"))
              .when(F.size("_f") != 5, F.lit("field_count"))
              .when(iso_date(f[0]).isNull(), F.lit("bad_date"))
              .when(~nums_ok, F.lit("bad_number"))
              .otherwise(F.lit("good")))
    return df.withColumn("status", status).select(
        "file_name", "line_no", "line", "status",
        iso_date(f[0]).alias("date"),
        _number(f[1]).alias("temp_max"), _number(f[2]).alias("temp_mean"),
        _number(f[3]).alias("precipitation"),
        F.when(f[4] != "", f[4]).alias("city"))


def _keep(df: DataFrame, cond, cols) -> DataFrame:
    """Rows where ``cond`` holds, selected with a generator instead of a
    filter: a filter would be pushed below the projection that splits each
    line once and split it again for every field it reads."""
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.when(cond, F.array(row)))).select(*cols)


def read_staging_csv(staging_lines: DataFrame) -> DataFrame:
    """One typed row per good line; headers and blank lines are skipped."""
    return _keep(parse_staging_lines(staging_lines), F.col("status") == "good",
                 ["file_name", "line_no", *CSV_COLUMNS])


def staging_rejects(staging_lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor good, with the reason."""
    p = parse_staging_lines(staging_lines).withColumn("reason", F.col("status"))
    return _keep(p, ~F.col("status").isin("good", "skip"),
                 ["file_name", "line_no", "line", "reason"])


# CSV options for reading staging files: quotes are escaped by doubling,
# white space is kept and an empty field is NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Writing: each line is formatted with Spark expressions and written as the
# one column of a CSV whose name is the header line; the separator is a
# control character that never occurs, so the writer adds no quoting of its own.
WRITE_OPTIONS = {"header": "true", "sep": "\u0001", "quote": "", "escapeQuotes": "false",
                 "nullValue": ""}


def _plain_number(c):
    """A number as plain decimal text (no exponent), as the staging reader
    accepts it: at least one digit after the point."""
    text = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    text = F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(text, c.cast("string")))


def _csv_text(c):
    """A text field, quoted (inner quotes doubled) when it holds a comma, a
    quote or a line break, or starts or ends with white space; an empty text
    is written as an empty field."""
    needs = c.rlike('[,"\r\n]') | c.rlike(r"^\s|\s$")
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c == "", F.lit(None)).when(needs, quoted).otherwise(c)


def write_staging_csv(rows: DataFrame, path: str) -> None:
    """Write daily rows as a staging CSV folder with a header, replacing any
    earlier folder at ``path``."""
    fields = [format_iso("date"),
              *[_plain_number(F.col(c)) for c in ("temp_max", "temp_mean", "precipitation")],
              _csv_text(F.col("city"))]
    line = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    rows.select(line.alias(HEADER)).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_staging_folder(spark, path: str) -> DataFrame:
    """Read a staging CSV folder back by its header, failing on bad rows."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("enforceSchema", "false").option("mode", "FAILFAST")
            .schema(CSV_SCHEMA)
            .csv(path))

