"""Expressions for parsing RFC 4180 CSV stored in a string column.

``from_csv`` parses a single record with a known schema, but every uploaded file has its own header. These
expressions split a file into records and a record into cells, so that columns can be mapped by name afterwards.
Each takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Cell values treated as null. These are the defaults of pandas' CSV reader, which upstream tools follow.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells or records.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_CELL = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\z)(?:{_UNQUOTED_LINE}|{_CELL}(?:,{_CELL})*+)"
# In a chunk of complete lines, the last quoted cell may continue past the end of the chunk.
_UNTERMINATED_CELL = r'"(?:[^"]++|"")*+\z'
_TERMINATED_CELL = rf"(?!{_UNTERMINATED_CELL}){_CELL}"
_FULL_OR_PARTIAL_RECORD = rf"(?!\r?\n|\z)(?:{_UNQUOTED_LINE}\r?\n|(?:{_TERMINATED_CELL},)*+(?:{_UNTERMINATED_CELL}|{_CELL}\r?\n))"
_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def records(content: str) -> Column:
    """Split a file into records, header first, dropping the byte-order mark, line terminators and empty lines."""
    return expr(f"regexp_extract_all({content}, r'{_RECORD}', 0)")


def extract_header(content: str) -> Column:
    """Extract the header without scanning the rest of the file. Return an empty string if there are no records."""
    return expr(f"regexp_extract({content}, r'{_RECORD}', 0)")


def summarize_records(lines: str) -> Column:
    """Summarize a chunk of newline-terminated lines that begins at a record boundary.

    Return a struct of ``n_records`` (the number of records that start in the chunk), ``first_length`` (the length
    of the first, including its line terminator) and ``open`` (whether the chunk ends inside a quoted cell).
    """
    is_open = f"nvl(try_element_at(started, -1) RLIKE r'\\A(?:{_TERMINATED_CELL},)*+{_UNTERMINATED_CELL}', false)"
    summary = f"struct(size(started) AS n_records, length(get(started, 0)) AS first_length, {is_open} AS open)"
    return expr(
        f"transform(array(regexp_extract_all({lines}, r'{_FULL_OR_PARTIAL_RECORD}', 0)), started -> {summary})[0]"
    )


def cells(record: str) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = f"regexp_extract_all({record} || ',', r'({_QUOTED}[^,]*+),', 1)"
    unquoted = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return expr(
        f"""IF(contains({record}, '"'), transform({raw_cells}, cell -> {unquoted}), split({record}, ','))"""
    )


def nullify_missing(cell: str) -> Column:
    """Return null if the cell is one of ``NULL_MARKERS``, otherwise the cell unchanged."""
    return expr(_nullify_missing_sql(cell))


def extract_cell_values(row: str, indices: str) -> Column:
    """Return the cells at the 0-based indices with ``nullify_missing`` applied. Out-of-range indices give null."""
    return expr(
        f"transform({indices}, place -> {_nullify_missing_sql(f'get({row}, place)')})"
    )


def _nullify_missing_sql(cell: str) -> str:
    return f"IF({cell} IN {NULL_MARKERS}, NULL, {cell})"


def is_number(cell: str) -> Column:
    """Check whether the cell is a decimal number. Stricter than a cast, which also accepts ``Infinity`` and ``1d``."""
    return expr(f"{cell} RLIKE r'{_NUMBER}'")
