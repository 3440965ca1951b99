"""Reading JSON answers and landing files as arrays of complaint records.

An answer or landing file is usable only when it is a JSON array whose elements
are all objects.  Spark's JSON reader wraps a lone object as an array and stops after
a complete value, so validity is tested on its own; error objects, HTML pages, truncated
text and arrays holding non-objects are all recognised.  Record fields are read from each
element as strings: a missing key or JSON null is NULL, unknown keys are dropped, the last
of repeated keys counts, and a number or nested value becomes its JSON text.

Numbers keep every digit as written (``2134.50``, ``1e3``).  The reader would print them
anew, so each is made a string with a mark before parsing, and the mark is taken off
afterwards.  The mark is a private-use character, which no real text starts a number with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS

RECORD_STRUCT_DDL = "struct<" + ", ".join(f"`{name}`: string" for name in RECORD_FIELDS) + ">"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Standard JSON only: Spark's reader would otherwise accept single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_MARK = "\ue000"
#: From the end of the last number: whole strings and other characters, then a number.
_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![0-9.eE+-])"
)


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def _unmarked(value: Column) -> Column:
    inside = F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1")
    return F.when(value.startswith(_MARK), F.substring(value, 2, 2**31 - 1)).when(value.contains(_MARK), inside).otherwise(value)


def is_json(text: Column | str) -> Column:
    """True when the whole ``text`` is one JSON value.

    The text is read once as the first of two list elements and once as the first of two
    fields: text after its value could only pass for the rest of a list or for the rest of
    an object, never both.
    """
    text = _as_col(text)
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(in_list) == 2) & _is_field(text), F.lit(False))


def _is_field(text: Column) -> Column:
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int", STRICT_JSON)["end"] == 1


def json_elements(text: Column | str) -> Column:
    """JSON text of each element when the whole ``text`` is one JSON array, else NULL.

    Elements that aren't objects are NULL.
    """
    text = _as_col(text)
    pair = F.when(_is_field(text), F.concat(F.lit("["), _marked(text), F.lit(",[]]")))

    def first(kind: str) -> Column:
        both = F.from_json(pair, f"array<array<{kind}>>", STRICT_JSON)
        return F.when(F.size(both) == 2, F.get(both, F.lit(0)))

    # Reading a list as one of structs fails when an element is neither an object nor null.
    def keep_objects(x: Column) -> Column:
        objects = F.zip_with(x["texts"], x["objects"], lambda text, found: F.when(found.isNotNull(), text))
        return F.when(x["objects"].isNotNull(), objects).otherwise(F.transform(x["texts"], lambda _: F.lit(None).cast("string")))

    parts = F.struct(first("string").alias("texts"), first("struct<`_`: string>").alias("objects"))
    return F.get(F.transform(F.array(parts), keep_objects), F.lit(0))


def is_object(element: Column) -> Column:
    """True when an element of ``json_elements`` is a JSON object."""
    return element.isNotNull()


def _record(parsed: Column, names: tuple[str, ...] = RECORD_FIELDS) -> Column:
    fields = lambda r: F.when(r.isNotNull(), F.struct(*[_unmarked(r[n]).alias(n) for n in names]))
    return F.get(F.transform(F.array(parsed), fields), F.lit(0))


def record_of(element: Column, extra: tuple[str, ...] = ()) -> Column:
    """The record fields, then ``extra`` ones, of an object element (a landing record), as a struct of strings."""
    names = (*RECORD_FIELDS, *extra)
    return _record(F.from_json(element, "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">", STRICT_JSON), names)


def integer_fields(element: Column, names: tuple[str, ...]) -> Column:
    """Those of ``names`` that hold a number of up to 18 digits without fraction or exponent."""
    kind = "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">"
    whole = lambda r: F.array_compact(F.array(*[F.when(r[n].rlike(f"^{_MARK}(0|-?[1-9][0-9]{{0,17}})$"), n) for n in names]))
    return F.get(F.transform(F.array(F.from_json(element, kind, STRICT_JSON)), whole), F.lit(0))


def source_record_of(element: Column) -> Column:
    """The record held under ``_source`` of an answer element; NULL when absent, null or not an object."""
    return _record(F.from_json(element, f"struct<`_source`: {RECORD_STRUCT_DDL}>", STRICT_JSON)["_source"])


def json_fields(element: Column) -> Column:
    """Map of an object element's field names to their values as variants."""
    return F.from_json(element, "map<string, variant>", STRICT_JSON)


def wait_hint_seconds(body: Column | str) -> Column:
    """The first run of ASCII digits in the body plus two seconds; NULL without digits or on overflow."""
    digits = F.regexp_extract(_as_col(body), r"([0-9]+)", 1)
    parsed = F.when(digits != "", digits.try_cast("bigint"))
    return F.try_add(parsed, F.lit(2).cast("bigint"))


def json_type_name(value: Column) -> Column:
    """JSON type of a value of ``json_fields``: string, number, boolean, object, array; NULL for JSON null."""
    kind = F.call_function("schema_of_variant", value)
    number = F.call_function("try_variant_get", value, F.lit("$"), F.lit("string")).startswith(_MARK)
    return (
        F.when((kind == "STRING") & number, F.lit("number"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )
