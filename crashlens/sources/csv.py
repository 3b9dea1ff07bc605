"""Headered CSV in and out, without losing NULLs, empty text or outer spaces.

Spark's CSV defaults are lossy for crash answers: the writer trims outer spaces, and
with the default NULL text an empty value reads back as NULL and a one-column row
holding NULL becomes a blank line, which readers skip.  This dialect therefore
quotes every value, escapes quotes by doubling them, keeps outer spaces and writes
NULL as the text ``\\N``, so an empty value (written ``""``) stays apart from NULL.  In
text a backslash is written ``\\s``, a line feed ``\\n`` and a carriage return ``\\r``, so
no value looks like NULL and files stay one line per row, which Spark can split.  Readers
undo this only where ``escaped`` says that this library wrote the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import TABLE_COLUMNS, conform
from crashlens.sources.csv_ranges import cut_large_files

# The text that stands for NULL in every CSV this library writes or reads.
CSV_NULL_TEXT = "\\N"

_COMMON = {
    "header": "true",
    "nullValue": CSV_NULL_TEXT,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE = {**_COMMON, "quoteAll": "true", "emptyValue": '""'}
_READ = {**_COMMON, "mode": "FAILFAST"}


# In the order of writing; reading undoes them from the last to the first.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _escape(text):
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(df: DataFrame) -> DataFrame:
    def undo(text):
        for plain, written in reversed(_ESCAPES):
            text = F.replace(text, F.lit(written), F.lit(plain))
        return text

    return df.select(*[undo(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def _reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(**_READ).option("multiLine", str(multi_line).lower())


def read_csv_strings(spark: SparkSession, path: str, *, multi_line: bool = False,
                     escaped: bool = False) -> DataFrame:
    """Read headered CSV with every column as text, one string column per header.

    Values come back exactly as written: no trimming, no case change, leading zeros
    kept; NULL stays NULL and ``NA`` stays two letters of text.  Set ``multi_line``
    only when values may hold line breaks, since large files are then copied in smaller
    ones first (see :func:`cut_large_files`).
    """
    path = cut_large_files(spark, path) if multi_line else path
    read = _reader(spark, multi_line).option("inferSchema", "false").csv(path)
    return _unescaped(read) if escaped else read


def read_csv_inferred(spark: SparkSession, path: str, *, multi_line: bool = False,
                     escaped: bool = False) -> DataFrame:
    """Read headered CSV letting Spark infer each column's type from the data.

    Convenient for exploration, but inference costs an extra pass over the files and
    can damage data: ZIP text ``01234`` becomes the number 1234, and a column's type can
    change between deliveries.  Jobs should use :func:`read_csv_table`, which types
    columns by name.
    """
    path = cut_large_files(spark, path) if multi_line else path
    read = _reader(spark, multi_line).option("inferSchema", "true").csv(path)
    return _unescaped(read) if escaped else read


def read_csv_table(spark: SparkSession, path: str, table: str, *, multi_line: bool = False,
                   escaped: bool = False) -> DataFrame:
    """Read a crash table delivered as headered CSV and type its columns by name.

    Columns bind by header name ignoring case, never by position; extra columns are
    dropped and a missing required column fails with an error naming it.  Numeric and
    time text that does not convert becomes NULL.
    """
    raw = read_csv_strings(spark, path, multi_line=multi_line, escaped=escaped)
    return conform(raw, table, columns=[name for name, _ in TABLE_COLUMNS[table]])


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as headered CSV in this library's dialect, replacing ``path``.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss.SSSSSS UTC`` whatever the session
    time zone, so a reader in any zone gets the same instants back.
    """
    out = df.select(*[
        _utc_text(F.col(f"`{name}`")).alias(name) if t == "timestamp"
        else _escape(F.col(f"`{name}`")).alias(name) if t == "string" else F.col(f"`{name}`")
        for name, t in df.dtypes
    ])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_WRITE).csv(path)


_MICROS_PER_DAY = 86_400_000_000


def _two(col):
    return F.lpad(col.cast("string"), 2, "0")


def _utc_text(ts):
    # Render the instant's UTC wall-clock time with integer arithmetic on epoch
    # microseconds, so neither the session time zone nor DST can shift it.
    micros = F.unix_micros(ts)
    days = F.floor(micros / _MICROS_PER_DAY)
    rest = micros - days * _MICROS_PER_DAY
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        _two(F.floor(rest / 3_600_000_000)),
        F.lit(":"),
        _two(F.floor(rest / 60_000_000) % 60),
        F.lit(":"),
        _two(F.floor(rest / 1_000_000) % 60),
        F.lit("."),
        F.lpad((rest % 1_000_000).cast("string"), 6, "0"),
        F.lit(" UTC"),
    )


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small answer as exactly one headered CSV data file in folder ``path``.

    Overwrite replaces everything the folder held.  The answer is funnelled into one
    task, so use this only for answers of bounded size (reports are at most a few
    dozen rows).
    """
    write_csv(df, path, single_file=True)


def read_csv_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a report written by :func:`write_csv_report`, every column as text.

    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return _unescaped(_reader(spark, multi_line=False).schema(schema).csv(path))
