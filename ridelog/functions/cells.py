"""Column expressions for parsing semicolon-delimited lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a quoted or unquoted cell and its trailing semicolon. Quotes inside a quoted cell are escaped by doubling.
_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'


def cell_count(line: Column | str) -> Column:
    """Count the cells in a line, including empty ones. Only lines containing quotes need the regex."""
    delimiter = F.lit(";")
    quote_aware_count = F.regexp_count(F.concat(line, delimiter), F.lit(_CELL_PATTERN))
    simple_count = F.octet_length(line) - F.octet_length(F.replace(line, delimiter)) + 1
    return F.when(F.contains(line, F.lit('"')), quote_aware_count).otherwise(
        simple_count
    )


def parse_header_names(line: Column | str) -> Column:
    """Parse a header line into unquoted, lowercase column names."""
    cells = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_CELL_PATTERN), 1)
    return F.transform(cells, lambda cell: F.lower(_unquote(cell)))


def unique_index_of(names: Column, name: Column) -> Column:
    """Return the zero-based index of ``name`` in the array, or null if it is missing or duplicated."""
    occurrences = F.size(names) - F.size(F.array_remove(names, name))
    return F.when(occurrences == 1, (F.array_position(names, name) - 1).cast("int"))


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
