"""Normalize spelling variants to their canonical values."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    trim,
    try_element_at,
)


def normalize_spelling(text: Column, allowed: Sequence[str]) -> Column:
    """Map ``text`` to an allowed value, ignoring case, surrounding spaces and Unicode form. Keep it if unmatched."""
    variants = {
        unicodedata.normalize(form, value.lower()): value
        for value in allowed
        for form in ("NFC", "NFD")
    }
    canonical_map = map_from_arrays(lit(list(variants)), lit(list(variants.values())))
    return coalesce(try_element_at(canonical_map, lower(trim(text))), text)
