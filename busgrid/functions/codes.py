"""Service-code rules of the service register."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A registered service code: 'UZ', seven characters, ':' and at least one more
# character; or two letters, seven digits, ':' and one or more digits. Letters
# and digits are meant in the Unicode sense, in either case.
SERVICE_CODE_PATTERN = r"(?s)\A(?:UZ.{7}:.+|\p{L}{2}\p{N}{7}:\p{N}+)\z"


def is_valid_service_code(code: Column) -> Column:
    """True when ``code`` has the registered form; false for null codes."""
    return F.coalesce(code.rlike(SERVICE_CODE_PATTERN), F.lit(False))


def licence_of(code: Column) -> Column:
    """The licence part of a service code: the text before its first ':'."""
    return F.substring_index(code, ":", 1)
