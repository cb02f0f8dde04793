"""Parsers for raw string columns. Invalid values become null, whether or not the session runs in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"
_BARE_FRACTION = r"\A\s*[+-]?\.[0-9]+\s*\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text_to_int(text: Column) -> Column:
    """Parse a plain decimal string and truncate it to an integer: ``4.7`` gives 4 and ``.5`` gives 0.

    Surrounding ASCII whitespace is ignored. Exponents, thousands separators and 32-bit overflow give null.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_DECIMAL), integer_part).when(
        text.rlike(_BARE_FRACTION), 0
    )


def text_to_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Invalid dates and other formats, such as ``2024-3-4``, give null."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
