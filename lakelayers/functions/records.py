"""Parsing landed JSON lines into the fixed record schema, and encoding rows back.

A landed line is good when it holds exactly one JSON object (white space around it
is allowed). Its 16 fields bind by name: a missing key or JSON null gives NULL, a
string is kept exactly, and any other value keeps its JSON text. Unknown keys are
ignored. Everything runs inside Spark's JSON reader, one parse per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.schema import RECORD_FIELDS

CORRUPT_FIELD = "_corrupt_record"

# Reasons a landed line is set aside.
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

# JSON white space: space, tab, line feed and carriage return.
_JSON_BLANK = r"^[ \t\r\n]*\z"

# Spark's reader accepts these beyond JSON unless told not to.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_schema() -> T.StructType:
    """The record schema plus a column that catches lines that are not one object."""
    return T.StructType(
        [T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )


def parse_record(line: Column | str) -> Column:
    """Struct of the 16 fields plus the corrupt-record catch field."""
    return F.from_json(
        _col(line), parse_schema(), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **_STRICT}
    )


def one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value.

    The reader ignores what follows a value, so the text is read as the first of
    two elements of an array: anything after it breaks the array or adds elements.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def array_elements(text: Column) -> Column:
    """The elements of a text that is one JSON array, as JSON texts; NULL for any other text."""
    return F.when(text.rlike(r"^[ \t\r\n]*\[") & one_value(text), F.from_json(text, "array<string>", _STRICT))


def object_array(text: Column) -> Column:
    """The elements of a text that is one JSON array of objects, as JSON texts; NULL for any other text."""
    objects = F.from_json(text, "array<map<string,string>>", _STRICT)
    good = one_value(text) & objects.isNotNull() & ~F.exists(objects, lambda o: o.isNull())
    return F.when(good, F.from_json(text, "array<string>", _STRICT))


def line_problem(line: Column | str, parsed: Column) -> Column:
    """NULL for a good line, else 'blank', 'malformed' or 'not_object'.

    A line whose only closing brace is its last character has nothing after its
    object. Only other lines, and those the record parse rejected, are parsed again.
    """
    text = _col(line)
    ends = F.locate("}", text) == F.length(F.regexp_replace(text, r"[ \t\r\n]+\z", ""))
    rejected = parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()
    return (
        F.when(text.isNull() | text.rlike(_JSON_BLANK), F.lit(BLANK))
        .when((rejected | ~ends) & ~one_value(text), F.lit(MALFORMED))
        .when(rejected, F.lit(NOT_OBJECT))
    )


def record_to_json(fields: tuple[str, ...] = RECORD_FIELDS) -> Column:
    """One JSON object holding every field, with explicit nulls for NULL columns."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def json_kind(value: Column) -> Column:
    """JSON kind of a variant value: string, number, boolean, array, object or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (schema == "VOID"), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )
