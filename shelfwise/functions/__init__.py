"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from shelfwise.functions.text import (
    name_key, strip_blanks, strip_unicode_blanks, strip_quotes, strip_blanks_and_quotes,
    int32_or_null, finite_or_null, sql_unescape, sql_escape,
)
