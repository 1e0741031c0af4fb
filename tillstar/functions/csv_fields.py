r"""Parsing and validation rules for CSV feed fields, as Spark SQL expressions.

- Fields are comma-delimited, and surrounding spaces are ignored.
- A field that starts with a double quote is quoted: commas and spaces inside are preserved, and a
  doubled quote is an escaped quote. A line is malformed if a quoted field is unclosed or has
  content after its closing quote.
- An empty field, an unquoted \N and a missing trailing field are null. A quoted empty field
  is an empty string in a text column and null in any other.
- Numbers are plain decimals, rounded half away from zero. Dates use ISO format with an optional
  time. Booleans use the literals below, case-insensitively.

Spark's built-in CSV parser repairs malformed quoting and turns invalid values into nulls, whereas
a load must reject such records. These functions take and return SQL strings, because a layout
needs hundreds of these operations and a string reaches the JVM in a single call.
"""

from collections.abc import Iterable

from tillstar.functions.money import MONEY

# Accepted boolean literals.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

NUMBER_PATTERN = r"[+-]?\d++(?:\.\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
TIMESTAMP_PATTERN = DATE_PATTERN + _TIME_PATTERN

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r' *+(?:"[^"]*+(?:""[^"]*+)*+" *+|(?!")[^,]*+)'

# Values a regex alone can validate: numbers too short to overflow and dates valid in every year.
_FAST_PATH_DATE_PATTERN = r"(?!0000)\d{4}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_FAST_PATH_FIELD_PATTERNS = {
    "text": _FIELD_PATTERN,
    "long": r"-?\d{1,18}+(?:\.\d{1,9}+)?",
    "money": r"-?\d{1,9}+(?:\.\d{1,9}+)?",
    "date": _FAST_PATH_DATE_PATTERN + _TIME_PATTERN,
    "timestamp": _FAST_PATH_DATE_PATTERN + _TIME_PATTERN,
    "boolean": "(?i)" + "|".join(TRUE_VALUES + FALSE_VALUES),
}


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def passes_fast_validation(line: str, field_types: Iterable[str]) -> str:
    """Validate a line with a single regex match. A line that fails may still be valid."""
    return matches(
        line,
        ",".join(
            f"(?:{_FAST_PATH_FIELD_PATTERNS[field_type]})?"
            for field_type in field_types
        ),
    )


def split_line(line: str) -> str:
    """Split a line into raw fields, keeping quotes and padding; null if the line is malformed."""
    terminated_line = f"concat({line}, ',')"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {matches(terminated_line, f"(?:{_FIELD_PATTERN},)*+")}
        THEN regexp_extract_all({terminated_line}, r'({_FIELD_PATTERN}),', 1)
    END"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line ends inside a quoted field. Malformed fields end at the next comma."""
    open_quote_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    return matches(
        line, rf'(?: *+(?:{open_quote_pattern}"|(?!"))[^,]*+,)*+ *+{open_quote_pattern}'
    )


def unquote_field(field: str) -> str:
    """Unquote and unescape a trimmed field; null for an unquoted empty field or null marker."""
    return rf"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, len({field}) - 2), '""', '"')
        WHEN {field} != '' AND {field} != r'\N' THEN {field}
    END"""


def cast_field(text: str, field_type: str) -> str:
    """Cast a field to the given type. For non-text types, empty or invalid input becomes null."""
    is_number = matches(text, NUMBER_PATTERN)
    is_timestamp = matches(text, TIMESTAMP_PATTERN)
    rounded_number = f"try_cast({text} AS decimal(19,0))"
    casts_by_type = {
        "text": text,
        "long": f"CASE WHEN {is_number} THEN try_cast({rounded_number} AS bigint) END",
        "money": f"CASE WHEN {is_number} THEN try_cast({text} AS {MONEY}) END",
        "date": f"CASE WHEN {is_timestamp} THEN try_cast({text} AS date) END",
        "timestamp": f"CASE WHEN {is_timestamp} THEN try_cast({text} AS timestamp_ntz) END",
        "boolean": f"""CASE
            WHEN {matches(text, _case_insensitive_pattern(TRUE_VALUES))} THEN true
            WHEN {matches(text, _case_insensitive_pattern(FALSE_VALUES))} THEN false
        END""",
    }
    return casts_by_type[field_type]


def is_invalid(text: str, parsed_value: str) -> str:
    """Check whether a non-empty field failed to parse."""
    return f"({text} IS NOT NULL AND {text} != '' AND {parsed_value} IS NULL)"


def is_invalid_as(text: str, type_expr: str) -> str:
    """Like `is_invalid`, but the field type is a SQL expression that can vary per row."""
    branches = [
        f"WHEN '{field_type}' THEN {is_invalid(text, cast_field(text, field_type))}"
        for field_type in ("long", "money", "date", "timestamp", "boolean")
    ]
    return f"CASE {type_expr} {' '.join(branches)} ELSE false END"


def _case_insensitive_pattern(literals: tuple[str, ...]) -> str:
    return "(?i)" + "|".join(literals)
