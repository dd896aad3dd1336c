"""Code lists of the source systems and the labels the warehouse gives them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

# Label for a code that is missing or not in its list.
UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}

# CRM gender codes.
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}

# CRM product line codes.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender values, which may be codes or words.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country spellings that denote one country.
COUNTRY_SYNONYMS = {
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "DE": "Germany",
    "GERMANY": "Germany",
}


def _lookup(key: Column, mapping: dict[str, str]) -> Column | None:
    expr = None
    for label in dict.fromkeys(mapping.values()):
        codes = [code.upper() for code, lab in mapping.items() if lab == label]
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def decode(c: Column | str, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces.

    NULL, blank and unknown codes give ``default``.
    """
    key = F.upper(F.trim(col_of(c)))
    return _lookup(key, mapping).otherwise(F.lit(default))


def standardize(c: Column | str, synonyms: dict[str, str], blank: str = UNKNOWN) -> Column:
    """Map known spellings to one label; NULL or blank gives ``blank``.

    Any other value passes through exactly as it was, untrimmed and in its own case.
    """
    c = col_of(c)
    key = F.upper(F.trim(c))
    return _lookup(key, synonyms).when(c.isNull() | (F.trim(c) == ""), F.lit(blank)).otherwise(c)
