"""Split individual CSV lines into fields and parse their values.

Spark's CSV reader requires one schema for all rows and tolerates unclosed quotes and loosely formatted numbers.
These expressions instead parse uploads that each have their own header and need strict validation.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shopperlens.functions.money import AMOUNT

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long lines.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER = r"\A-?[0-9]++\z"
_MONEY = r"\A-?[0-9]++(\.[0-9]{1,2})?\z"


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, even inside quotes."""
    return F.split(text, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on unquoted commas. Return null if the line has an unclosed quote."""
    quote_count = F.regexp_count(line, F.lit('"'))
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quote_count % 2 == 0, quoted_fields
    )


def field_text(field: Column) -> Column:
    """Strip a raw field's enclosing quotes, unescape the doubled quotes inside them, and trim spaces."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.trim(
        F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    )


def column_name(field: Column) -> Column:
    """Normalize a header field to a column name, lowercasing ASCII letters only."""
    return F.translate(
        field_text(field), string.ascii_uppercase, string.ascii_lowercase
    )


def is_missing(text: Column) -> Column:
    """Return whether a field is null or equals a null token."""
    return text.isNull() | text.isin(*NULL_TOKENS)


def parse_strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_strict_money(text: Column) -> Column:
    """Parse an amount: a strict integer part and up to two decimals. Return null on invalid input or overflow."""
    return F.when(text.rlike(_MONEY), text.try_cast(AMOUNT))
