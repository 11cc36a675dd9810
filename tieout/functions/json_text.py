"""Strict JSON validation and extraction using Spark's built-in parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.logic import is_false_or_null, first_matching_label

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def is_json(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON value; never null.

    Spark's parsers ignore trailing content after the first value. To detect it, wrap the input in
    an array, append a sentinel and check that it parses as the second element. The sentinel is the
    input's own MD5 hash, so the input cannot contain it.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return ~is_false_or_null(
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def json_scalar(text: Column, *path: str) -> Column:
    """Extract the string, number or boolean at ``path``, preserving numbers verbatim.

    Returns null if the JSON is invalid or the member is missing, null, an object or an array.
    """
    scalar = F.regexp_substr(
        _extract_prefixed_member(text, path), F.lit(r"(?s)\A[=tf].*")
    )
    return F.when(is_json(text), F.regexp_replace(scalar, r"\A=", ""))


def json_scalar_state(text: Column, *path: str) -> Column:
    """Return why ``json_scalar`` is null (``invalid_json``, ``absent``, ``not_scalar``), or ``ok``."""
    first_char = F.left(_extract_prefixed_member(text, path), F.lit(1))
    rules = [
        ("invalid_json", ~is_json(text)),
        ("absent", first_char.isNull()),
        ("not_scalar", first_char.isin("{", "[")),
    ]
    return first_matching_label(rules, "ok")


def _extract_prefixed_member(text: Column, path: tuple[str, ...]) -> Column:
    """Extract a member after rewriting every key, string and number as an ``=``-prefixed string.

    This avoids converting numbers to doubles and distinguishes strings from objects and arrays.
    """
    prefixed_json = F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"=$1$2"')
    return F.get_json_object(prefixed_json, ".=".join(["$", *path]))
