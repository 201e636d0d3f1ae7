"""Column functions for raw text fields: RFC 4180 CSV lines, dates and plain numbers.

Everything here builds Spark Column expressions, so parsing runs inside the JVM
(whole-stage codegen) on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field, preceded by its separating comma: a quoted field (inner quotes
# doubled, commas allowed) or an unquoted run without commas. Matching against the line
# with a comma prefixed makes every match non-empty, so empty fields are kept in place.
# Possessive runs keep long fields from filling the matcher's stack.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def unquote_field(field: Column) -> Column:
    """One raw CSV field to its text: strip enclosing quotes, undouble inner quotes, '' -> NULL."""
    quoted = field.startswith('"') & field.rlike(r'^"(?s:.*)"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, r'^"((?s:.*))"$', 1), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def raw_fields(line: Column) -> Column:
    """array<string> of the line's fields as written (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields; an empty field is NULL, text is kept as sent."""
    return F.transform(raw_fields(line), unquote_field)


def strict_iso_date(text: Column) -> Column:
    """The date when text is exactly a valid yyyy-mm-dd date, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def leading_iso_date(text: Column) -> Column:
    """The date when text begins with a valid yyyy-mm-dd date (a time may follow), else NULL."""
    return F.when(
        text.rlike(ISO_DATE_PREFIX_PATTERN),
        F.substring(text, 1, 10).try_cast("date"),
    )


def plain_decimal(text: Column) -> Column:
    """The double value when text is a plain decimal number (sign, digits, optional fraction)."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def is_whole_int(text: Column) -> Column:
    return text.rlike(WHOLE_NUMBER_PATTERN) & text.try_cast("int").isNotNull()


def is_whole_bigint(text: Column) -> Column:
    return text.rlike(WHOLE_NUMBER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL_PATTERN) & text.try_cast("double").isNotNull()


def is_iso_date(text: Column) -> Column:
    return strict_iso_date(text).isNotNull()


def is_iso_timestamp(text: Column) -> Column:
    return text.rlike(ISO_TIMESTAMP_PATTERN) & text.try_cast("timestamp").isNotNull()
