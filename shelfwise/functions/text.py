"""String expressions: name matching keys, blank and quote stripping, strict
number parsing and SQL string literal escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number text, optionally with an exponent (no 'NaN', 'inf' or suffixes).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Matching key of a user name or ISBN, the way the account database compares
    them: Unicode lower case, trailing spaces removed, accents kept."""
    return F.rtrim(F.lower(_col(c)))


# White space stripped from the ends of dump and log fields.
BLANKS = " \t\n\r\f\v"


def strip_blanks(c) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.btrim(_col(c), F.lit(BLANKS))


def strip_unicode_blanks(c) -> Column:
    """Remove Unicode white space at both ends (for names typed by users)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_quotes(c) -> Column:
    """Remove double quotes at both ends."""
    return F.btrim(_col(c), F.lit('"'))


def strip_blanks_and_quotes(c) -> Column:
    """Remove any run of white space and double quotes at both ends."""
    return F.btrim(_col(c), F.lit(BLANKS + '"'))


def int32_or_null(c) -> Column:
    """The text as a 32-bit integer when it is exactly an integer in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def finite_or_null(c) -> Column:
    """The text as a finite double when it is a plain decimal number, else null.
    'NaN', 'inf', empty text and values that overflow are null."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & ~F.isnan(d) & (F.abs(d) < float("inf")), d)


def sql_unescape(c) -> Column:
    """Resolve backslash escapes of a SQL string literal body (\\' \\" \\\\)."""
    return F.regexp_replace(_col(c), r"(?s)\\(.)", "$1")


def sql_escape(c) -> Column:
    """Put a backslash before every backslash, single quote and double quote."""
    return F.regexp_replace(_col(c), r"([\\'\"])", r"\\$1")


def isbn_key(col) -> Column:
    """An ISBN without white space and hyphens, its letters A-Z in lower case."""
    bare = F.regexp_replace(col, r"(?U)[\s-]+", "")
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_blank(col) -> Column:
    """Whether text is empty or white space only."""
    return ~F.col(col).rlike(r"(?U)\S")
