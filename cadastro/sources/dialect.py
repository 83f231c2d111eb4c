"""The export CSV dialect: headerless, ``;``-separated, ``"`` as quote and escape.

One set of options serves reading and writing, so anything this library
writes reads back unchanged: white space is never trimmed, a null is an empty
unquoted field and an empty string is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEPARATOR = ";"
QUOTE = '"'
# What the parser reports for an empty unquoted field; no field can hold a text
# of control characters around a word by chance.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def read_options(multi_line: bool = False, header: bool = False, mode: str = "PERMISSIVE", encoding: str = "UTF-8") -> dict:
    """Reader options of the dialect.

    ``multi_line`` allows line breaks inside quoted fields; it makes each file
    one task, so deliveries should then be split into many files.  ``mode``
    is Spark's handling of malformed lines (``PERMISSIVE`` pads short lines
    with nulls and drops surplus fields, ``DROPMALFORMED`` skips such lines,
    ``FAILFAST`` stops); ``encoding`` names the files' character set.
    """
    return {
        "sep": SEPARATOR,
        "quote": QUOTE,
        "escape": QUOTE,
        "header": str(header).lower(),
        "encoding": encoding,
        "mode": mode,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # An empty unquoted field is null; a quoted "" is the empty string.
        # The parser reports the former as its null marker and the latter as
        # the empty value, so the null marker must differ from "".
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "multiLine": str(multi_line).lower(),
        # Only a line feed ends a row, so \r\n inside a quoted field stays as it is.
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
        "enforceSchema": "true",
    }


def write_options(header: bool = False) -> dict:
    """Writer options of the dialect.

    Fields holding the separator, a quote or a line break are quoted; an empty
    string is written as ``""`` and a null as an empty unquoted field, so the
    reader tells them apart.
    """
    return {
        "sep": SEPARATOR,
        "quote": QUOTE,
        "escape": QUOTE,
        "header": str(header).lower(),
        "encoding": "UTF-8",
        "quoteAll": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "dateFormat": "yyyy-MM-dd",
    }


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    multi_line: bool = False,
    header: bool = False,
    mode: str = "PERMISSIVE",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read dialect files (a path, glob or list) with an explicit schema; no inference pass."""
    return spark.read.schema(schema).options(**read_options(multi_line, header, mode, encoding)).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**write_options(header)).csv(path)
