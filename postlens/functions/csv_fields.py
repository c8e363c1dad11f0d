"""Parse and format fields and records of the raw zone's ``*``-delimited CSV."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    rlike,
    split,
    transform,
    when,
)

from postlens.schema import MISSING_VALUE

DELIMITER = "*"

# Possessive quantifiers keep the match iterative, so long fields can't overflow the stack.
_FIELD_AND_DELIMITER = r'("[^"]*+(?:""[^"]*+)*+"|[^*]*+)\*'
_OPEN_FIELD_AT_END = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^*]*+\*)*+"(?:[^"]++|"")*+\z'
_TAG_LIST = r"^\['([^']*+(?:', '[^']*+)*+)'\]\z"


def split_record(record: Column) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    terminated_record = concat(record, lit(DELIMITER))
    unquoted_fields = transform(
        regexp_extract_all(terminated_record, lit(_FIELD_AND_DELIMITER), 1),
        _unquote_field,
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, r"\*"))


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check if the record continues on the next line. Only a leading quote opens a quoted field."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), prefixed_line.rlike(_OPEN_FIELD_AT_END)).otherwise(
        starts_in_quotes
    )


def join_record(fields: Iterable[Column]) -> Column:
    """Join string fields into a record with no line terminator. Nulls become empty fields."""
    return concat_ws(
        DELIMITER, *(coalesce(_quote_field(field), lit("")) for field in fields)
    )


def parse_id(field: Column | str) -> Column:
    """Parse plain digits as a bigint, else return null: ids like ``1.26e+18`` lost precision."""
    return regexp_substr(field, lit(r"^[0-9]+\z")).try_cast("bigint")


def parse_counter(field: Column | str) -> Column:
    """Parse like ``parse_id``, but accept ``120.0``: counters round-trip safely through floats."""
    return regexp_substr(field, lit(r"^[0-9]+(?=(?:\.0)?\z)")).try_cast("bigint")


def parse_hashtags(field: Column | str) -> Column:
    """Parse a string like ``['a', 'b']`` into an array. Return null for any other format."""
    tags = split(regexp_extract(field, _TAG_LIST, 1), "', '")
    return when(rlike(field, lit(_TAG_LIST)), tags)


def format_hashtags(tags: Column | str) -> Column:
    """Format the non-null tags as ``['a', 'b']``, or return ``N/A`` if there are none."""
    formatted_tags = concat(lit("['"), array_join(tags, "', '"), lit("']"))
    return when(array_max(tags).isNotNull(), formatted_tags).otherwise(MISSING_VALUE)


def has_line_break(text: Column) -> Column:
    """Return true if the text contains a line feed or carriage return."""
    return text.contains("\n") | text.contains("\r")


def _quote_field(field: Column) -> Column:
    needs_quotes = (
        field.contains(DELIMITER) | field.contains('"') | has_line_break(field)
    )
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
