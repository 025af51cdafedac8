"""Column expressions that conform raw customer values to the target schema.

All of these are built-in Spark expressions (regex tests plus ``try_cast``), so they run inside
whole-stage codegen and behave the same whether or not the session has ANSI mode on: a value that
does not fit its target type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve customer columns every source is conformed to, in target-table order.
TARGET_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "registration_date",
    "is_active",
    "amount",
]

# Target type of each column, as Spark DDL type names.
TARGET_TYPES = {
    "customer_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "country": "string",
    "registration_date": "date",
    "is_active": "boolean",
    "amount": "decimal(18,2)",
}

TARGET_DDL = ", ".join(f"{c} {TARGET_TYPES[c]}" for c in TARGET_COLUMNS)

# The standard cleaning rules: columns to trim and the column-to-type cast map.
DEFAULT_TRIM_COLUMNS = ["name", "description", "email"]
DEFAULT_CAST_MAP = {
    "customer_id": "BIGINT",
    "order_date": "DATE",
    "amount": "DECIMAL(18,2)",
    "customer_name": "STRING",
    "is_active": "BOOLEAN",
}

# Text accepted for each flag value, compared after lower-casing and removing outer white space.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
_ISO_DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"
_OUTER_SPACES = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay, NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" "))


def white_trim(c: Column | str) -> Column:
    """Remove outer white space (space, tab, line breaks), as the casts below ignore it."""
    return F.regexp_replace(_col(c), _OUTER_SPACES, "")


def text_to_bigint(c: Column | str) -> Column:
    """Integer text to bigint: optional sign and digits, optionally '.' and zeros, else NULL."""
    s = _col(c).cast("string")
    digits = F.regexp_extract(s, _INTEGER_TEXT, 1)
    return F.when(s.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def text_to_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Plain or exponent decimal text rounded half up; NULL for n/a, NaN, 1,234.50 or overflow."""
    s = _col(c).cast("string")
    return F.when(s.rlike(_DECIMAL_TEXT), white_trim(s).try_cast(f"decimal({precision},{scale})"))


def double_to_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Double to decimal rounded half up; NULL for NULL, NaN, infinities and overflow."""
    d = _col(c)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, d.try_cast(f"decimal({precision},{scale})"))


def text_to_flag(c: Column | str) -> Column:
    """Flag text to boolean: t/true/y/yes/1 and f/false/n/no/0, any case, outer white space ignored."""
    s = F.lower(white_trim(_col(c).cast("string")))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def text_to_date(c: Column | str) -> Column:
    """A valid yyyy-mm-dd calendar date, else NULL (2024-02-30 and 03/01/2024 become NULL)."""
    s = _col(c).cast("string")
    return F.when(s.rlike(_ISO_DATE_TEXT), white_trim(s).try_cast("date"))


def conform_text(c: Column | str, target: str) -> Column:
    """Conform one text column to a target type name by the rules above."""
    t = target.strip().lower().replace(" ", "")
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        v = text_to_bigint(c)
        return v if t in ("bigint", "long") else v.try_cast(t)
    if t.startswith("decimal"):
        p, s = (18, 2)
        if "(" in t:
            p, s = (int(x) for x in t[t.index("(") + 1 : t.index(")")].split(","))
        return text_to_amount(c, p, s)
    if t in ("boolean", "bool"):
        return text_to_flag(c)
    if t == "date":
        return text_to_date(c)
    if t in ("string", "varchar"):
        return _col(c).cast("string")
    return _col(c).try_cast(t)


def conform_customer_text(prefix: str = "") -> list[Column]:
    """The twelve target columns conformed from text columns, email space-trimmed."""
    cols = []
    for c in TARGET_COLUMNS:
        src = F.col(f"`{prefix}{c}`")
        if c == "email":
            v = space_trim(src)
        elif c in ("customer_id", "registration_date", "is_active", "amount"):
            v = conform_text(src, TARGET_TYPES[c])
        else:
            v = src.cast("string")
        cols.append(v.alias(c))
    return cols
