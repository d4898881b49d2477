"""Masking and hashing functions for PII. Masking is idempotent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Placeholder hashed in place of a null IP address, so that every row has a hash.
MISSING_ADDRESS = "None"


def mask_email(email: ColumnOrName) -> Column:
    """Mask an email address, keeping the first character and the domain. Other strings are left unchanged."""
    at_position = F.instr(email, "@")
    masked = F.concat(
        F.substring(email, 1, 1), F.lit("***"), F.substr(email, at_position)
    )
    return F.when(at_position > 1, masked).otherwise(as_column(email))


def mask_phone(phone: ColumnOrName) -> Column:
    """Mask a phone number, keeping the last four digits. Strings with fewer digits are left unchanged."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    masked = F.concat(F.lit("****"), F.substring(digits, -4, 4))
    return F.when(F.length(digits) >= 4, masked).otherwise(as_column(phone))


def hash_ip(address: ColumnOrName) -> Column:
    """Hash an IP address with unsalted SHA-256 to get a stable, pseudonymous join key. Not resistant to brute force."""
    return F.sha2(F.coalesce(address, F.lit(MISSING_ADDRESS)), 256)
