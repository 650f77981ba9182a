"""String predicates and normalization for identifiers and names."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

_THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
_IDENTIFIER_PADDING = " \t-"


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` has at least one character. Returns false for null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only spaces. Returns null for null."""
    return F.trim(text) == ""


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def normalize_detail(text: Column) -> Column:
    """Trim a personal detail and lowercase its ASCII letters. Blank values become null."""
    return F.when(~is_blank(text), lower_ascii(F.trim(text)))


def normal_identifier(identifier: Column) -> Column:
    """Uppercase ASCII letters, convert Thai digits to ASCII, and remove spaces, tabs and hyphens."""
    return F.translate(
        identifier,
        ascii_lowercase + _THAI_DIGITS + _IDENTIFIER_PADDING,
        ascii_uppercase + digits,
    )
