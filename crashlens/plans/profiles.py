"""Data-quality profiles of the crash extract.

The answers count rows as delivered: exact re-sent copies count every time, ``NA``
and other sentinels are ordinary text, and rows naming a unit missing from ``units``
vanish in inner joins.  These profiles measure each of those effects per table, in
one pass over each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import one_spelling
from crashlens.schema import NOT_AVAILABLE, TABLE_COLUMNS, UNIT_KEY

_PROFILE_TABLES = ["units", "primary_person", "charges", "damages", "endorsements", "restrictions"]
_LABEL_TABLES = ["units", "primary_person", "endorsements", "restrictions"]
_REFERRING_TABLES = ["primary_person", "charges", "endorsements", "restrictions"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and repeated rows.

    Groups each table by all its columns (a map-side partial aggregation collapses
    copies before the shuffle), then sums group sizes and counts groups.
    """
    frames = []
    for name in _PROFILE_TABLES:
        df = tables[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return _union(frames).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def _text_profile(df: DataFrame, table: str) -> DataFrame | None:
    text_cols = [c for c, t in df.dtypes if t == "string"]
    if not text_cols:
        return None
    aggs = []
    for c in text_cols:
        v = F.col(f"`{c}`")
        blank = F.rtrim(v) == ""  # rtrim strips only U+0020 spaces
        padded = ~blank & (v.startswith(" ") | v.endswith(" "))
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v == NOT_AVAILABLE).alias(f"{c}__na_text"),
            F.count_if(blank).alias(f"{c}__blank_text"),
            F.count_if(padded).alias(f"{c}__padded_text"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__na_text`, `{c}__blank_text`, `{c}__padded_text`" for c in text_cols
    )
    return wide.selectExpr(
        f"stack({len(text_cols)}, {rows}) AS (column_name, nulls, na_text, blank_text, padded_text)"
    ).select(F.lit(table).alias("table_name"), "column_name",
             *[F.col(m).cast("bigint").alias(m) for m in ("nulls", "na_text", "blank_text", "padded_text")])


def sentinel_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column of every table: true NULLs, exact ``NA`` text, blank text (empty
    or only spaces) and other text with a leading or trailing space.

    Each table is scanned once; all counters are computed in one global aggregation
    and then turned into one row per column.
    """
    frames = [p for name in _PROFILE_TABLES if (p := _text_profile(tables[name], name)) is not None]
    return _union(frames)


def label_spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Labels found in several spellings in one column (case and spaces apart they are equal):
    each spelling, its rows, and the label's commonest spelling.

    Each table is scanned once and its labels are counted before the shuffle; spellings are
    then compared among the distinct values of a column only.
    """
    frames = []
    for name in _LABEL_TABLES:
        labels = [c for c, kind in tables[name].dtypes if kind == "string" and c.endswith(("_ID", "_FL"))]
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in labels)))
        frames.append(tables[name].select(values.alias("v")).where("v.spelling IS NOT NULL")
                      .groupBy(F.lit(name).alias("table_name"), "v.column_name", "v.spelling")
                      .agg(F.count(F.lit(1)).alias("spelling_rows")))
    label = Window.partitionBy("table_name", "column_name", one_spelling("spelling"))
    commonest = F.min_by("spelling", F.struct(-F.col("spelling_rows"), "spelling")).over(label)
    counted = _union(frames).withColumns({"_spellings": F.count(F.lit(1)).over(label), "common_spelling": commonest})
    return counted.where("_spellings > 1").drop("_spellings")


def unmatched_unit_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table that names a unit: rows, and rows whose (CRASH_ID, UNIT_NBR) has no
    ``units`` row; repeated rows count each time."""
    unit_keys = tables["units"].select(*UNIT_KEY).distinct().withColumn("_known", F.lit(True))
    frames = []
    for name in _REFERRING_TABLES:
        marked = tables[name].select(*UNIT_KEY).join(unit_keys, UNIT_KEY, "left")
        frames.append(marked.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_known").isNull()).alias("unmatched"),
        ))
    return _union(frames)


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows FROM {t}"
    for t in _PROFILE_TABLES
)

UNMATCHED_UNIT_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID "
    f"AND u.UNIT_NBR = x.UNIT_NBR)) AS unmatched FROM {t} x"
    for t in _REFERRING_TABLES
)

SENTINEL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = 'NA') AS na_text, "
    f"count(*) FILTER (WHERE rtrim({c}, ' ') = '') AS blank_text, "
    f"count(*) FILTER (WHERE rtrim({c}, ' ') <> '' AND (starts_with({c}, ' ') OR ends_with({c}, ' '))) AS padded_text "
    f"FROM {t}"
    for t in _PROFILE_TABLES
    for c, kind in TABLE_COLUMNS[t]
    if kind == "string"
)

LABEL_SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, spelling, spelling_rows, common_spelling FROM (
  SELECT *, count(*) OVER w AS spellings,
         first_value(spelling) OVER (w ORDER BY spelling_rows DESC, spelling) AS common_spelling
  FROM (SELECT column_name, spelling, count(*) AS spelling_rows,
               upper(regexp_replace(trim(spelling, ' '), ' +', ' ', 'g')) AS label
        FROM (UNPIVOT {t} ON COLUMNS(lambda c: c <> 'CRASH_ID' AND regexp_matches(c, '_(ID|FL)$'))
              INTO NAME column_name VALUE spelling) v
        GROUP BY column_name, spelling) c
  WINDOW w AS (PARTITION BY column_name, label)) s
WHERE spellings > 1"""
    for t in _LABEL_TABLES
)
