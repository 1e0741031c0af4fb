"""Text normalisation and comparison."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def differing_fields(before: Column, after: Column, names: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs."""
    return F.concat_ws(
        ",", *[F.when(~before[name].eqNullSafe(after[name]), name) for name in names]
    )
