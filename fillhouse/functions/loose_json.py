"""Parse loosely typed JSON using built-in expressions.

Validation must distinguish the number 2 from the string "2", and must preserve all 78 digits of an integer id.
Reading fields as strings loses the type, and VARIANT loses the precision, so `parse` first marks every JSON
string with a leading space. The first character of a field read as a string, called a *value* here, then
identifies its type: a space for a string, a bracket for an array or object, and anything else for a boolean or
number. JSON null and a missing field both map to SQL null.

Most functions reference their argument several times, so pass a precomputed column. Spark's parser rejects
very long keys and very deep nesting; use `ingest.documents` to handle such documents.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    regexp_extract,
    replace,
    substr,
    when,
)

_STRING_MARKER = " "
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def parse(document: Column) -> Column:
    """Parse a JSON document, returning null unless it contains exactly one complete value.

    Spark's parser ignores trailing content after the first value. To detect it, the document is wrapped in an
    array and followed by an unmarked sentinel string, which cannot occur in a marked document.
    """
    # This also adds a space after each closing quote, which is harmless whitespace.
    marked_json = _replace_delimiters(document, '"', f'"{_STRING_MARKER}')
    wrapped = from_json(
        concat(lit("["), marked_json, lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(array(wrapped), lambda items: get(items, 1) == "end")
    return get(flatten(validated), 0)


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return from_json(
        when(is_array(value), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def extract_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Extract an object's named fields into a struct to be read with `field`. Duplicate keys keep the last value."""
    schema = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in field_names)
    return from_json(when(is_object(value), value), schema, _STRICT_JSON_OPTIONS)


def field(fields: Column, name: str) -> Column:
    return fields[_STRING_MARKER + name]


def object_entries(value: Column) -> Column:
    """Return an object's (key, value) pairs in order, including duplicates. Keys are marked string values."""
    return map_entries(from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS))


def is_string(value: Column) -> Column:
    return value.startswith(_STRING_MARKER)


def is_array(value: Column) -> Column:
    return value.startswith("[")


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_blank(value: Column) -> Column:
    """Check whether the value is null or an empty string."""
    return coalesce(value, lit(_STRING_MARKER)) == _STRING_MARKER


def is_falsy(value: Column) -> Column:
    """Check whether the value is null, false, zero or empty. The parser emits each of these in a canonical form."""
    return coalesce(value, lit(_STRING_MARKER)).isin(
        _STRING_MARKER, "false", "0", "0.0", "-0.0", "[]", "{}"
    )


def type_name(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(is_string(value), "text")
        .when(is_array(value), "list")
        .when(is_object(value), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def coalesce_falsy(value: Column, fallback: Column) -> Column:
    """Return `fallback` if `value` is falsy, otherwise `value`."""
    return when(is_falsy(value), fallback).otherwise(value)


def to_json(value: Column) -> Column:
    """Serialise the value as standard JSON, without string markers."""
    quoted = btrim(F.to_json(array(value)), lit("[]"))
    return _strip_string_markers(
        when(is_string(value), quoted).otherwise(coalesce(value, lit("null")))
    )


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return when(is_string(value), substr(value, lit(2)))


def as_label(value: Column) -> Column:
    """Return a string's contents or any other value's JSON text, preserving all digits. Null stays null."""
    return coalesce(as_text(value), _strip_string_markers(value))


def as_flag(value: Column) -> Column:
    """Coerce to boolean, or null if blank. Strings are true if "true", "1" or "yes"; other types if not falsy."""
    is_true_string = lower(value).rlike(
        rf"(?U)\A{_STRING_MARKER}\s*(?:true|1|yes)\s*\z"
    )
    return when(
        value != _STRING_MARKER,
        when(is_string(value), is_true_string).otherwise(~is_falsy(value)),
    )


def as_number(value: Column) -> Column:
    """Coerce a number, boolean (as 1 or 0) or decimal string to double. Return null for anything else."""
    numeric_match = regexp_extract(
        value, rf"(?U)\A{_STRING_MARKER}\s*({_DECIMAL_PATTERN})\s*\z", 1
    )
    numeric_text = when(is_string(value), numeric_match).otherwise(value)
    return (
        when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .otherwise(numeric_text.try_cast("double"))
    )


def _strip_string_markers(marked_json: Column) -> Column:
    return _replace_delimiters(marked_json, f'"{_STRING_MARKER}', '"')


def _replace_delimiters(json_text: Column, old: str, new: str) -> Column:
    """Replace `old` with `new` at string delimiters. Escaped quotes become Unicode escapes so they do not match."""
    for search, replacement in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), (old, new)):
        json_text = replace(json_text, lit(search), lit(replacement))
    return json_text
