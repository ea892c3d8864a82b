"""Column expressions for names and labels."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with this literal name. Use this for names read from file headers."""
    return F.col(quote_name(name))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_label(label: Column | str) -> Column:
    """Lowercase and trim a label, and strip its accents: ``' Negócio'`` becomes ``'negocio'``."""
    lowered = F.lower(label)
    is_ascii = F.octet_length(label) == F.length(label)
    unaccented = F.regexp_replace(
        F.translate(lowered, *_build_accent_table()), r"\p{M}", ""
    )
    return F.trim(F.when(is_ascii, lowered).otherwise(unaccented))


def extract_place_type(place: Column | str) -> Column:
    """Extract the lowercase place type from a name in ``Type Name - Town`` format."""
    return F.lower(F.regexp_extract(place, r"[\p{L}\p{M}]+", 0))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from composed to base characters, since Spark SQL lacks Unicode normalisation."""
    base_by_char = {}
    for char in map(chr, range(0x80, 0xD800)):
        decomposed = unicodedata.normalize("NFD", char)
        if len(decomposed) > 1 and not char.isupper():
            if all(
                unicodedata.category(part).startswith("M") for part in decomposed[1:]
            ):
                base_by_char[char] = decomposed[0]
    return "".join(base_by_char), "".join(base_by_char.values())
