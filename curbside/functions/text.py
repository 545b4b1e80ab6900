"""Normalization of names, contact details and SQL statements."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, without stripping accents or normalizing Unicode."""
    return F.lower(F.trim(name))


def mail_address(typed: Column | str) -> Column:
    """Trim and ASCII-lowercase an email address; return null if the result is empty."""
    return F.nullif(ascii_lower(F.trim(typed)), F.lit(""))


def phone_digits(typed: Column | str) -> Column:
    """Extract the digits of a phone number; return null if there are none."""
    return F.nullif(F.regexp_replace(typed, "[^0-9]+", ""), F.lit(""))


def statement_shape(statement: Column | str) -> Column:
    """Fingerprint a SQL statement: replace literals with ``?``, normalize case and whitespace."""
    without_strings = F.regexp_replace(statement, "'[^']*+'", "?")
    without_numbers = F.regexp_replace(without_strings, "[0-9?]+", "?")
    return F.trim(F.regexp_replace(ascii_lower(without_numbers), r"[ \t\r\n]+", " "))
