"""SQL expressions for formatting, validating and normalising text."""

from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_WHITE_SPACE = r"\p{IsWhite_Space}"


def value_to_text(value: str, data_type: DataType) -> str:
    """Format a value for the change log. Timestamps get six fractional digits, omitted if zero.

    A cast is used because ``date_format`` converts through the session time zone and shifts
    wall-clock times that fall into a daylight-saving gap.
    """
    text = f"CAST({value} AS STRING)"
    if not isinstance(data_type, (TimestampType, TimestampNTZType)):
        return text
    return (
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )


def to_json_with_nulls(value: str) -> str:
    """Serialise a struct as single-line JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def is_non_blank(text: str) -> str:
    """Test whether text has a character other than whitespace and the separators U+001C-U+001F."""
    return rf"coalesce({text} RLIKE r'[^{_WHITE_SPACE}\x1c-\x1f]', false)"


def strip_white_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return rf"regexp_replace({text}, r'\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z', '')"


def normalize_name(text: str) -> str:
    """Lowercase a name and remove all whitespace."""
    return f"regexp_replace(lower({text}), r'{_WHITE_SPACE}+', '')"


def distinct_words(text: str) -> str:
    """Extract distinct tokens, defined as maximal runs of ASCII letters, digits and hyphens."""
    return f"array_distinct(regexp_extract_all({text}, '[A-Za-z0-9-]+', 0))"
