"""String expressions for parsing and building area names, request ids and delimited lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def leading_words(text: Column | str, count: int, separator: str = " ") -> Column:
    """Return the text before the ``count``-th separator, or the whole text if it has fewer separators."""
    return substring_index(text, separator, count)


def request_id(store: Column | str, day: Column | str) -> Column:
    """Build the submission id for a store-day: ``<store>_<yyyy-MM-dd>``."""
    return concat(store, lit("_"), date_format(day, "yyyy-MM-dd"))


def split_at_last_underscore(text: Column) -> tuple[Column, Column]:
    """Return the text before and after the last underscore; both are null if there is none."""
    suffix = when(text.contains("_"), substring_index(text, "_", -1))
    return left(text, length(text) - length(suffix) - 1), suffix


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    Unlike ``from_csv``, this keeps extra fields, so callers can validate the field count.
    """
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted).otherwise(field)
