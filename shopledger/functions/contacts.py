"""Normalize contact details into match keys."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when


def normalize_email(email: Column) -> Column:
    """Trim the address and lowercase its ASCII letters. Return null if it has no ``@``."""
    return when(
        email.contains("@"),
        translate(trim(email), string.ascii_uppercase, string.ascii_lowercase),
    )


def normalize_telephone(telephone: Column) -> Column:
    """Strip non-digit characters. Return null for placeholders with no digits or only zeros."""
    return when(telephone.rlike("[1-9]"), regexp_replace(telephone, "[^0-9]", ""))
