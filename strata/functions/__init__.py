"""Column-level functions: cleansing rules and value conversions."""

from strata.functions import cleanse
from strata.functions.cleanse import (
    GENDER_LABELS,
    GENDER_SYNONYMS,
    MARITAL_STATUS_LABELS,
    NOT_AVAILABLE,
    PRODUCT_LINE_LABELS,
    UNKNOWN,
    audit_country_label,
    audit_gender_label,
    category_id,
    decode,
    decode_synonyms,
    differs_from_trim,
    fill_default,
    int_to_date,
    normalize_country,
    null_future_dates,
    number_text_length,
    prefer_source,
    preview_label,
    product_number,
    remove_separator,
    repair_price,
    repair_price_abs,
    repair_sales,
    repair_sales_abs,
    strip_prefix,
    trim_text,
    zero_as_null,
)

__all__ = [
    "cleanse",
    "GENDER_LABELS",
    "GENDER_SYNONYMS",
    "MARITAL_STATUS_LABELS",
    "NOT_AVAILABLE",
    "PRODUCT_LINE_LABELS",
    "UNKNOWN",
    "audit_country_label",
    "audit_gender_label",
    "category_id",
    "decode",
    "decode_synonyms",
    "differs_from_trim",
    "fill_default",
    "int_to_date",
    "normalize_country",
    "null_future_dates",
    "number_text_length",
    "prefer_source",
    "preview_label",
    "product_number",
    "remove_separator",
    "repair_price",
    "repair_price_abs",
    "repair_sales",
    "repair_sales_abs",
    "strip_prefix",
    "trim_text",
    "zero_as_null",
]
