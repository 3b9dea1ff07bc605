"""The crash tables: columns, declared types and the label lists the questions use.

Columns are bound by name, never by position, and ignoring case (the extract writes
them in upper case, but a re-export may not).  Labels are compared exactly: the
questions treat sentinel text such as ``NA`` as an ordinary value, so nothing here
turns sentinels into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join keys.
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
CRASH_KEY = ["CRASH_ID"]

# Declared types of every column of the six tables, in the extract's column order.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "units": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("UNIT_DESC_ID", "string"),
        ("VEH_PARKED_FL", "string"),
        ("VEH_HNR_FL", "string"),
        ("VEH_LIC_STATE_ID", "string"),
        ("VIN", "string"),
        ("VEH_MOD_YEAR", "int"),
        ("VEH_COLOR_ID", "string"),
        ("VEH_MAKE_ID", "string"),
        ("VEH_BODY_STYL_ID", "string"),
        ("FIN_RESP_TYPE_ID", "string"),
        ("VEH_DMAG_SCL_1_ID", "string"),
        ("VEH_DMAG_SCL_2_ID", "string"),
        ("CONTRIB_FACTR_1_ID", "string"),
        ("CONTRIB_FACTR_2_ID", "string"),
        ("TOT_INJRY_CNT", "int"),
        ("DEATH_CNT", "int"),
        ("RPT_TS", "timestamp"),
    ],
    "primary_person": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("PRSN_TYPE_ID", "string"),
        ("PRSN_OCCPNT_POS_ID", "string"),
        ("PRSN_REST_ID", "string"),
        ("PRSN_INJRY_SEV_ID", "string"),
        ("PRSN_AGE", "int"),
        ("PRSN_ETHNICITY_ID", "string"),
        ("PRSN_GNDR_ID", "string"),
        ("PRSN_AIRBAG_ID", "string"),
        ("DEATH_CNT", "int"),
        ("TOT_INJRY_CNT", "int"),
        ("DRVR_LIC_TYPE_ID", "string"),
        ("DRVR_LIC_CLS_ID", "string"),
        ("DRVR_LIC_STATE_ID", "string"),
        ("DRVR_ZIP", "string"),
        ("RPT_TS", "timestamp"),
    ],
    "charges": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("CHARGE", "string"),
        ("CITATION_NBR", "string"),
        ("RPT_TS", "timestamp"),
    ],
    "damages": [
        ("CRASH_ID", "bigint"),
        ("DAMAGED_PROPERTY", "string"),
    ],
    "endorsements": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_ENDORS_ID", "string"),
    ],
    "restrictions": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_RESTRIC_ID", "string"),
    ],
}

CRASH_TABLES = list(TABLE_COLUMNS)

# Columns each question needs, per table; the batch job checks these before any work.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "units": [
        "CRASH_ID", "UNIT_NBR", "VIN", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID", "VEH_HNR_FL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
        "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ],
    "primary_person": [
        "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        "PRSN_AIRBAG_ID", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ],
    "charges": ["CRASH_ID", "UNIT_NBR", "CHARGE"],
    "damages": ["CRASH_ID", "DAMAGED_PROPERTY"],
    "endorsements": ["CRASH_ID", "UNIT_NBR"],
    "restrictions": ["CRASH_ID", "UNIT_NBR"],
}

# Label lists, written exactly as the extract spells them.
# Body-style sentinels dropped before ranking ethnicities per style (note the two
# spaces after OTHER; the one-space variant is a style of its own).
BODY_STYLE_SENTINELS = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]
# Licence types that do not count as a valid licence in the hit-and-run question.
INVALID_LICENCE_TYPES = ["UNLICENSED", "UNKNOWN", "NA"]
# Licence types that count as holding a licence in the speeding question.
LICENSED_TYPES = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

MALE = "MALE"
FEMALE = "FEMALE"
DRIVER = "DRIVER"
NOT_DEPLOYED = "NOT DEPLOYED"
MOTORCYCLE = "MOTORCYCLE"
ALCOHOL = "ALCOHOL"
SPEED = "SPEED"
HIT_AND_RUN = "Y"
NO_PROPERTY = "NONE"
NOT_AVAILABLE = "NA"


class MissingColumnsError(ValueError):
    """A table lacks columns a question needs."""


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def require_columns(df: DataFrame, table: str, columns: list[str] | None = None) -> None:
    """Fail, naming every missing column, unless ``df`` has ``columns`` (ignoring case)."""
    wanted = REQUIRED_COLUMNS[table] if columns is None else columns
    present = _by_lower_name(df)
    missing = [c for c in wanted if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"table {table} lacks required column(s): {', '.join(missing)}")


def _convert(col: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return col.cast("string")
    # Text that does not convert becomes NULL rather than failing the job.
    return col.try_cast(spark_type)


def conform(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Bind ``df``'s columns by name (ignoring case) and give each its declared type.

    Keeps the declared columns that are present, in declared order, after checking
    that the required ones exist; extra columns are dropped.  Values that do not
    convert to a numeric or time type become NULL; text is kept exactly.
    """
    require_columns(df, table, columns)
    present = _by_lower_name(df)
    out = []
    for name, spark_type in TABLE_COLUMNS[table]:
        source = present.get(name.lower())
        if source is None:
            continue
        out.append(_convert(F.col(f"`{source}`"), spark_type).alias(name))
    return df.select(*out)


def ddl(table: str) -> str:
    """The declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {t}" for name, t in TABLE_COLUMNS[table])
