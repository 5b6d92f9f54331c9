"""Column expressions that clean CRM and ERP values.

Each function takes and returns a ``Column`` so that it runs inside
Spark's generated code over whole tables; nothing here needs a Python
UDF.  The rules are those of the silver load; the slightly different
rules of the quality-check script live in ``audit_*`` functions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NOT_AVAILABLE = "N/A"
UNKNOWN = "Unknown"

# Code labels used by the silver load (codes compared after trim + upper).
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings, compared after trim + upper.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# Country codes of the location extract (compared after trim, case-sensitive).
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Spellings the country audit of the check script reads as the United States
# (compared after trim + upper).
AUDIT_US_SPELLINGS = ["USA", "US", "UNITED STATUS"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def normalized_code(c: ColumnOrName) -> Column:
    """A code compared the way the loads compare it: trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str | None = NOT_AVAILABLE,
           normalize: bool = True) -> Column:
    """Label a code through ``mapping``; anything else, NULL too, is ``default``."""
    value = normalized_code(c) if normalize else _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(value == code, F.lit(label)) if expr is None else expr.when(value == code, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def decode_synonyms(c: ColumnOrName, groups: Mapping[str, Iterable[str]], default: str = NOT_AVAILABLE) -> Column:
    """Map several spellings to one label after trim and upper-case."""
    value = normalized_code(c)
    expr = None
    for label, spellings in groups.items():
        cond = value.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_country(c: ColumnOrName) -> Column:
    """Country as the silver load spells it.

    After trimming, codes are matched case-sensitively; blank or NULL is
    ``N/A``; anything else passes through trimmed.
    """
    trimmed = F.trim(_col(c))
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE))
    for code, name in COUNTRY_CODES.items():
        expr = expr.when(trimmed == code, F.lit(name))
    return expr.otherwise(trimmed)


def category_id(prd_key: ColumnOrName) -> Column:
    """Category id of a composite product key: characters 1-5, '-' made '_'."""
    return F.translate(F.substring(_col(prd_key), 1, 5), "-", "_")


def product_number(prd_key: ColumnOrName) -> Column:
    """Product number of a composite product key: from character 7 on."""
    return F.substring(_col(prd_key), 7, 2147483647)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    value = _col(c)
    return F.when(value.startswith(prefix), F.substring(value, len(prefix) + 1, 2147483647)).otherwise(value)


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_default(c: ColumnOrName, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def null_future_dates(c: ColumnOrName, as_of: dt.date | Column | None = None) -> Column:
    """NULL for dates after ``as_of`` (default: the run date)."""
    limit = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    value = _col(c)
    return F.when(value <= limit, value)


def int_to_date(c: ColumnOrName, strict: bool = True) -> Column:
    """Date from a ``yyyymmdd`` number.

    NULL when the value is NULL, at most 0 or not exactly eight digits.  An
    eight-digit value that is no calendar date raises (ANSI mode) when
    ``strict``; otherwise it becomes NULL.
    """
    value = _col(c)
    text = value.cast("decimal(8,0)").cast("string")
    parsed = F.to_date(text, "yyyyMMdd") if strict else F.try_to_date(text, "yyyyMMdd")
    return F.when((value >= 10000000) & (value <= 99999999), parsed).cast("date")


def is_impossible_date(c: ColumnOrName) -> Column:
    """Whether a number has eight digits that spell no calendar date; false for NULL."""
    value = _col(c)
    return F.coalesce(value.between(10000000, 99999999) & int_to_date(value, strict=False).isNull(), F.lit(False))


def int_to_date_sql(value: str) -> str:
    """``int_to_date`` as SQL text, for a function in the catalog; it raises in every session, ANSI mode or not."""
    error = f"raise_error(concat('no calendar date: ', {value}))"
    date = f"coalesce(try_to_date(CAST({value} AS STRING), 'yyyyMMdd'), CAST({error} AS DATE))"
    return f"CASE WHEN {value} BETWEEN 10000000 AND 99999999 THEN {date} END"


def repair_sales(s: ColumnOrName, q: ColumnOrName, p: ColumnOrName) -> Column:
    """Sales amount = quantity * |price| unless the raw amount is positive and agrees."""
    s, q, p = _col(s), _col(q), _col(p)
    expected = q * F.abs(p)
    return (
        F.when(s.isNull() | (s <= 0) | (s != expected), expected)
        .otherwise(s)
        .cast("int")
    )


def repair_price(s: ColumnOrName, q: ColumnOrName, p: ColumnOrName) -> Column:
    """Price = raw price when positive, else raw sales / quantity truncated toward zero."""
    s, q, p = _col(s), _col(q), _col(p)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0)))
    return F.when(p > 0, p).otherwise(derived).cast("int")


def repair_price_abs(s: ColumnOrName, q: ColumnOrName, p: ColumnOrName) -> Column:
    """The check script's price repair: |p| if negative, NULL if zero, s / q if NULL."""
    s, q, p = _col(s), _col(q), _col(p)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0)))
    return (
        F.when(p < 0, F.abs(p))
        .when(p == 0, F.lit(None))
        .when(p.isNull(), derived)
        .otherwise(p)
        .cast("int")
    )


def repair_sales_abs(s: ColumnOrName, q: ColumnOrName, p: ColumnOrName) -> Column:
    """The check script's sales repair; the first matching rule wins."""
    s, q, p = _col(s), _col(q), _col(p)
    rebuilt = F.abs(q) * F.coalesce(F.abs(p), F.lit(0))
    product = F.abs(q) * F.abs(p)
    return (
        F.when(s.isNull() | (s == 0), rebuilt)
        .when(s < 0, F.abs(s))
        .when(product != s, product)
        .otherwise(s)
        .cast("int")
    )


def prefer_source_sql(primary: str, fallback: str, missing: str = NOT_AVAILABLE) -> str:
    """``prefer_source`` as SQL text, for queries that are stored as views."""
    return f"coalesce(nullif({primary}, '{missing}'), {fallback}, '{missing}')"


def prefer_source(primary: str, fallback: str, missing: str = NOT_AVAILABLE) -> Column:
    """The primary column unless it is ``missing`` or NULL; then the fallback; then ``missing``."""
    return F.expr(prefer_source_sql(primary, fallback, missing))


def differs_from_trim(c: ColumnOrName) -> Column:
    """True when a value carries leading or trailing spaces (NULL for NULL)."""
    value = _col(c)
    return value != F.trim(value)


def number_text_length(c: ColumnOrName) -> Column:
    """Characters of a number written plainly ('-' counts, no leading zeros)."""
    return F.length(_col(c).cast("string"))


def zero_as_null(c: ColumnOrName) -> Column:
    """NULL in place of 0, as the date checks display zero dates."""
    return F.nullif(_col(c), F.lit(0))


# ---------------------------------------------------------------------------
# Rules of the quality-check script (they differ from the load on purpose).
# ---------------------------------------------------------------------------

def audit_gender_label(c: ColumnOrName) -> Column:
    """ERP gender as the audit reads it: 'Unknown' instead of 'N/A'."""
    return decode_synonyms(c, GENDER_SYNONYMS, default=UNKNOWN)


def audit_country_label(c: ColumnOrName) -> Column:
    """Country as the audit reads it.

    Trimmed and upper-cased US spellings are the United States; a trimmed
    'DE' is Germany; NULL or blank is 'Unknown'; others pass untrimmed.
    """
    value = _col(c)
    trimmed = F.trim(value)
    return (
        F.when(F.upper(trimmed).isin(AUDIT_US_SPELLINGS), F.lit("United States"))
        .when(trimmed == "DE", F.lit("Germany"))
        .when(value.isNull() | (trimmed == ""), F.lit(UNKNOWN))
        .otherwise(value)
    )


def preview_label(c: ColumnOrName, mapping: Mapping[str, str], level: str) -> Column:
    """Decode a code at one matching level: 'exact', 'upper' or 'trimmed'."""
    value = _col(c)
    if level == "upper":
        value = F.upper(value)
    elif level == "trimmed":
        value = F.upper(F.trim(value))
    elif level != "exact":
        raise ValueError(f"unknown level {level!r}")
    return decode(value, mapping, default=UNKNOWN, normalize=False)
