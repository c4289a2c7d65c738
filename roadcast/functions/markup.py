"""Extract table rows and cell text from stored HTML pages.

Table structure is parsed in the JVM with regexes that handle pages of any size. Python is only
needed for entity decoding, as it has the complete entity table. Nested tables are not supported.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from roadcast.functions.text import WHITE_SPACE

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Groups 1 and 2 capture a table tag without its attributes; they are empty for other markup.
_MARKUP = (
    rf"(?is)(</?t(?:d|r|head|h|body|foot|able))(?=[\s/>]){_ATTRIBUTES}(>)"
    rf"|<(?:(script|style)(?=[\s>]).*?(?:</\3\s*>|\z)|/?[a-z]{_ATTRIBUTES}>|!--.*?(?:-->|\z))"
)
_WHITE_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")


def _element_pattern(start_tags: str, stop_tags: str) -> Column:
    """Build a regex capturing the text between an attribute-free start tag and the next stop tag."""
    return lit(rf"(?i)<(?:{start_tags})>([^<]*(?:<(?!(?:{stop_tags})>)[^<]*)*+)")


def body_rows(page: Column) -> Column:
    """Extract the table rows outside `thead` and `tfoot`, each as an array of `td` contents.

    Inner tags are stripped from the cells; use `extract_cell_texts` to decode and normalize them.
    """
    stripped = regexp_replace(page, _MARKUP, "$1$2")
    tables = array_join(
        regexp_extract_all(stripped, _element_pattern("table", "/table")), "</table>"
    )
    bodies = regexp_replace(
        tables, _element_pattern("thead|tfoot", "/thead|/tfoot|tbody|/table"), ""
    )
    rows = regexp_extract_all(bodies, _element_pattern("tr", "/?tr|/?tbody|/table"))
    return transform(
        rows, lambda row: regexp_extract_all(row, _element_pattern("td", "/?t[a-z]++"))
    )


def _decode_cells(rows: pa.Array) -> pa.Array:
    """Decode each distinct cell value once per batch, since values are highly repetitive."""
    cells = rows.values.dictionary_encode()
    texts = [
        _WHITE_SPACE_RUN.sub(" ", html.unescape(cell)).strip(" ")
        for cell in cells.dictionary.to_pylist()
    ]
    return pa.ListArray.from_arrays(
        rows.offsets, pa.array(texts, pa.string()).take(cells.indices)
    )


def extract_cell_texts(cells: Column) -> Column:
    """Decode HTML entities and collapse whitespace in one row returned by `body_rows`."""
    return arrow_udf(_decode_cells, "array<string>")(cells)
