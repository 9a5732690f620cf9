"""Text normalization that is consistent across machines and runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)

# Spark has no SQL function for Unicode normalization, but ships ICU for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)


def lower_case(text: Column) -> Column:
    """Lowercase text using the root locale, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfc(text: Column) -> Column:
    """Convert text to Unicode Normalization Form C (NFC)."""
    composed = java_method(lit(_ICU_NORMALIZER), lit("compose"), text, lit(False))
    return when(~_is_ascii(text), composed).otherwise(text)


def normalize_for_matching(text: Column) -> Column:
    """Normalize Unicode form, case and whitespace. Accents are preserved."""
    return trim(regexp_replace(lower_case(normalize_nfc(text)), r"[ \t\r\n]+", " "))
