"""JSON column expressions: strict validity, classification, re-layout.

Validity is decided inside the JVM. Spark's JSON and variant parsers stop
after the first complete value and ignore what follows, so a line is wrapped
as the first element of an array that ends with a fixed marker element; the
wrapped text parses, and yields that marker second, only when the line is
exactly one JSON value with nothing but white space around it.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A string element no real payload carries, appended after the line.
_END_MARK = "\\u0000end-of-line"
_END_VALUE = "\u0000end-of-line"

# JSON white space.
_JSON_WS = "[ \\t\\n\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_variant(text) -> Column:
    """Variant of ``[<text>, marker]``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END_MARK}"]')))


def is_json_value(wrapped) -> Column:
    """True when the wrapped text is exactly one JSON value (never null)."""
    w = _col(wrapped)
    second = F.try_variant_get(w, "$[1]", "string")
    third = F.try_variant_get(w, "$[2]", "variant")
    return F.coalesce(w.isNotNull() & (second == F.lit(_END_VALUE)) & third.isNull(),
                      F.lit(False))


def json_value(wrapped) -> Column:
    """The parsed value of a wrapped text, as a variant."""
    return F.try_variant_get(_col(wrapped), "$[0]", "variant")


def id_text(value, path: str = "$.id") -> Column:
    """The id at ``path`` of a variant as decimal text, when it is a number or a
    string; null otherwise."""
    found = F.try_variant_get(_col(value), path, "variant")
    usable = F.schema_of_variant(found).rlike("^(BIGINT|INT|DECIMAL|DOUBLE|FLOAT|STRING)")
    return F.when(found.isNotNull() & usable, F.try_variant_get(_col(value), path, "string"))


def first_char(text) -> Column:
    """The first character after leading JSON white space ('' if none)."""
    return F.regexp_extract(_col(text), f"^{_JSON_WS}*(.)", 1)


def is_json_object(text, wrapped=None) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it
    allowed."""
    w = wrapped if wrapped is not None else wrapped_variant(text)
    return is_json_value(w) & (first_char(text) == "{")


def is_blank(text) -> Column:
    """True for a text with no characters or only white space."""
    return F.regexp_like(_col(text), F.lit("^\\s*$"))


# A JSON string token, or a run of white space outside strings.
# Possessive, so that strings of any length match without backtracking.
_COMPACT_PATTERN = r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+'

# Everything up to and including a comma or an opening bracket outside strings.
_BREAK_PATTERN = r'((?:"(?:[^"\\]++|\\.)*+"|[^",{\[])*+[,{\[])'


def compact_json(text) -> Column:
    """Remove the white space between the tokens of a valid JSON text.

    String tokens are matched first and kept as written, so keys keep their
    order and strings their escapes; only the layout changes.
    """
    return F.regexp_replace(_col(text), F.lit(_COMPACT_PATTERN), F.lit("$1"))


def indent_json(text) -> Column:
    """A valid JSON text over several lines with two-space indentation.

    Only white space between tokens is added, so keys keep their order and
    strings and numbers stay as written.
    """
    return F.regexp_replace(_col(text), F.lit(_BREAK_PATTERN), F.lit("$1\n  "))


# The Python step below is shipped to executors by value, so they need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPES = re.compile(r"(?:\\u[0-9a-fA-F]{4})+|\\.")


def _plain_characters(found: re.Match) -> str:
    if not found[0].startswith("\\u"):
        return found[0]
    return "".join(json.dumps(c, ensure_ascii="\ud800" <= c <= "\udfff")[1:-1]
                   for c in json.loads(f'"{found[0]}"'))


@F.pandas_udf(T.StringType())
def decode_escapes(texts: pd.Series) -> pd.Series:
    """Write the ``\\u`` escapes of JSON texts as the characters they stand for,
    but for those that JSON requires to be escaped."""
    return texts.map(lambda t: None if t is None else _ESCAPES.sub(_plain_characters, t))


def post_json(struct_col: Column, pretty: bool = False) -> Column:
    """A post struct as JSON text.

    Null fields, top level or nested, are left out. Timestamps are written to
    the microsecond with their UTC offset so parsing gives the value back.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "ignoreNullFields": "true"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(struct_col, options)


def utf8_text(binary) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
