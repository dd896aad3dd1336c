"""Column expressions shared by the operators.  All are Spark built-ins, so they stay
inside whole-stage code generation."""

from strata.functions.codes import (
    COUNTRY_SYNONYMS,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    UNKNOWN,
    decode,
    standardize,
)
from strata.functions.dates import month_start, not_after, parse_iso_date, parse_yyyymmdd
from strata.functions.money import expected_amount, repaired_amount, repaired_price
from strata.functions.text import col_of, differs_from_stripped, match_key, strip_spaces, width

__all__ = [
    "COUNTRY_SYNONYMS",
    "CRM_GENDER_CODES",
    "ERP_GENDER_CODES",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "UNKNOWN",
    "col_of",
    "decode",
    "differs_from_stripped",
    "expected_amount",
    "match_key",
    "month_start",
    "not_after",
    "parse_iso_date",
    "parse_yyyymmdd",
    "repaired_amount",
    "repaired_price",
    "standardize",
    "strip_spaces",
    "width",
]
