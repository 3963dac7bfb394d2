"""Tests on raw JSON text that parsed structs cannot answer.

A parsed struct turns a missing key, a JSON null and an empty object into the
same all-null row, so presence and emptiness are read from the text itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict RFC 8259 reading: no single quotes, no NaN/Infinity; malformed text is kept aside.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON's four whitespace characters: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """``rows`` with ``column`` as ``name``, worked out once a row, however often later steps use it.

    Spark would otherwise write the expression, such as the parsing of a text, into
    every column and filter that needs it. It never does so across a generator.
    """
    return rows.select("*", F.explode(F.array(column)).alias(name))


def ends_with_its_value(text: Column) -> Column:
    """An object starts the text and nothing follows it.

    Spark's JSON readers stop after the first complete value, so text after it
    (``{...} junk``) would pass as valid. As the value of one key, with another
    behind it, the text must leave just these two keys. The second is named
    after the text's digest, which no text can hold, so none can add it itself.
    """
    last = F.sha2(text, 256)
    keys = F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit(',"'), last, F.lit('":1}')))
    starts = F.startswith(F.ltrim(text, F.lit(JSON_WHITESPACE)), F.lit("{"))
    return F.coalesce(starts & (keys == F.array(F.lit("text"), last)), F.lit(False))


def json_keys(text: Column) -> Column:
    """Keys of the outermost JSON object; null when the text is not a valid object."""
    return F.json_object_keys(text)


def has_key(text: Column, key: str) -> Column:
    """True when ``text`` is a JSON object holding ``key`` (even with a null value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def is_nonempty_object(text: Column) -> Column:
    """True when ``text`` is a JSON object with at least one key."""
    return F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))
