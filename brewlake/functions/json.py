"""JSON handling on Spark's VARIANT type.

Payloads and page bodies are parsed once into VARIANT columns; fields are then
read with ``try_variant_get``.  Keys are matched case-sensitively, and ``to_json``
of a VARIANT writes keys sorted at every depth with nulls kept.

VARIANT stores numbers as values, which would turn ``1.50`` into ``1.5`` and round
long ids.  Before parsing, each number is therefore quoted behind U+FDD0, a code
point that Unicode keeps for a program's own use; reading a field or writing JSON
takes both off again, so every number keeps its digits.

Spark's JSON parsers accept trailing text after a value (``{"a": 1} xyz``).
To recognise exactly one JSON value, the text is wrapped as ``[text, marker]``
before parsing: only after a lone value is the marker the second and last element;
trailing garbage, a second value or truncation moves or loses it.  Of a repeated
key the last value counts, as in most parsers; reading payloads turns on the
session setting for that.  A valid single value is an object exactly when its first non-blank
character is ``{`` (an array: ``[``), which avoids inspecting the parsed value.

Arrays are read as ``array<variant>``, a VARIANT for each element, since a single
VARIANT holds 128 MiB at most and a file of records can be longer.

Parsing is the expensive step, so the helpers that parse add a column in a
projection of their own; Spark does not inline a costly expression that is
referenced several times, so every later field read reuses the one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT_START = r"^[ \t\r\n]*\{"
_MARKER = "end of value"
_ARRAY_START = r"^[ \t\r\n]*\["
_NUMBER_MARK = "\ufdd0"
# From the end of the last match: whole strings and other text, then a number that
# ends a value.  A number in any other place stays bare, for the parser to reject.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+(?:[,\]}]|\z))"
)
_MARKED_NUMBER = f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([0-9.eE+-]++)"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mark_numbers(text: str) -> Column:
    """JSON text with each number as a marked string."""
    return F.regexp_replace(F.col(text), F.lit(_NEXT_NUMBER), F.lit(r'$1"\\ufdd0$2"'))


def _unmark_numbers(text: Column) -> Column:
    """Marked numbers in a field's text or in JSON text as they were written."""
    plain = F.regexp_replace(text, F.lit(_MARKED_NUMBER), F.lit("$1"))
    return F.when(F.contains(text, F.lit(_NUMBER_MARK)), plain).otherwise(text)


def _with_single(df: DataFrame, text: str, out: str, start_pattern: str | None) -> DataFrame:
    """Add ``out``: the VARIANT of the one JSON value in column ``text`` (when
    it starts as ``start_pattern`` requires), else null.  The wrapped parse is
    its own column, referenced twice, so it runs once per row."""
    wrapped = out + "__wrapped"
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = df.withColumn(wrapped, F.try_parse_json(F.concat(F.lit("["), _mark_numbers(text), F.lit(f',"{_MARKER}"]'))))
    single = (F.try_variant_get(F.col(wrapped), "$[1]", "string") == _MARKER) & F.try_variant_get(F.col(wrapped), "$[2]", "variant").isNull()
    if start_pattern is not None:
        single = single & F.col(text).rlike(start_pattern)
    value = F.when(single, F.try_variant_get(F.col(wrapped), "$[0]", "variant"))
    return df.withColumn(out, value).drop(wrapped)


def with_json_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of the one JSON value in ``text``, null when the
    text is not exactly one valid JSON value (white space around it allowed)."""
    return _with_single(df, text, out, None)


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of ``text`` when it is exactly one JSON object."""
    return _with_single(df, text, out, _OBJECT_START)


def with_json_array(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: ``array<variant>`` of the elements when ``text`` is exactly
    one JSON array, else null."""
    wrapped = out + "__wrapped"
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.concat(F.lit("["), _mark_numbers(text), F.lit(f',["{_MARKER}"]]'))
    df = df.withColumn(wrapped, F.from_json(both, "array<array<variant>>"))
    single = (F.size(wrapped) == 2) & F.col(text).rlike(_ARRAY_START)
    return df.withColumn(out, F.when(single, F.col(wrapped)[0])).drop(wrapped)


def variant_kind(v) -> Column:
    """Upper-case type name of a small parsed value (OBJECT, STRING, NUMBER, VOID, ...)."""
    number = F.try_variant_get(_col(v), "$", "string").startswith(_NUMBER_MARK)
    return F.when(number, "NUMBER").otherwise(F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z_]+)", 1))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field_text(obj, name: str) -> Column:
    """A top-level field of a parsed object as text: strings as they are,
    numbers with their digits, booleans as ``true``/``false``, objects and
    arrays as JSON; absent or JSON null gives null."""
    return _unmark_numbers(F.try_variant_get(_col(obj), _path(name), "string"))


def record_key(element, key: str = "id") -> Column:
    """An element's key as text; ``""`` when absent, null or when the element
    is not an object (a key path finds nothing in other values)."""
    return F.coalesce(field_text(element, key), F.lit(""))


def canonical_json(v) -> Column:
    """JSON text with keys sorted at every depth, nulls kept, no white space,
    and numbers as they were written."""
    return _unmark_numbers(F.to_json(_col(v)))
