"""Wire records: decoding and encoding the JSON messages of both topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import is_blank

# Fields of an article message, in wire order.
ARTICLE_FIELDS = ("event_id", "source", "fetched_at", "headline", "body", "url", "category")

# Fields of a count message, in wire order.
COUNT_FIELDS = ("window_start", "window_end", "entity", "entity_type", "count", "trigger_at")

# Every field is read as text: a number or object sent in a field keeps its
# JSON text instead of nulling the record.
ARTICLE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ARTICLE_FIELDS])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8 text (null stays null)."""
    return _col(value).cast("string")


# Spark's parser stops after the first value. A text therefore stands in an array before this
# object: only if the parser finds both, and nothing else, was the text one whole value.
_END = "~end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _read_object(text: Column, fields: T.StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else, as Spark renders them; null for any other text."""
    marked = T.ArrayType(T.StructType([*fields.fields, T.StructField(_END, T.StringType())]))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), marked, _STRICT)
    whole = F.is_valid_utf8(text)
    return _once(both, lambda b: F.when(whole & (F.size(b) == 2) & F.get(b, F.lit(1))[_END].isNotNull(), F.get(b, F.lit(0))))


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (``{}`` included).

    Arrays, scalars, ``null``, malformed or truncated JSON, text after the
    object, single-quoted JSON and text that is not valid UTF-8 give false.
    """
    return _read_object(_col(text), T.StructType()).isNotNull()


def json_array_items(text: Column | str) -> Column:
    """The elements of a text that is one JSON array, as text; null for any other text.

    Strings stand without quotes, unless one begins like an object: then all
    elements keep their JSON form, so that it cannot be taken for one.
    """
    col = _col(text)
    both = F.from_json(F.concat(F.lit("["), col, F.lit(",[]]")), "array<array<string>>", _STRICT)
    items = _once(both, lambda b: F.when(F.is_valid_utf8(col) & (F.size(b) == 2), F.get(b, F.lit(0))))
    # A variant knows a string from an object, but refuses repeated keys.
    typed = F.transform(F.from_json(col, "array<variant>", _STRICT), lambda v: F.to_json(v))
    doubtful = col.rlike(r'[\[,]\s*"(\{|\\u007[bB])')
    return F.when(doubtful & items.isNotNull(), F.coalesce(typed, items)).otherwise(items)


def is_json(text: Column | str) -> Column:
    """True when the text is one JSON value of any kind and nothing else."""
    col = _col(text)
    both = F.from_json(F.concat(F.lit("["), col, F.lit(",[]]")), "array<string>", _STRICT)
    return F.coalesce(F.is_valid_utf8(col) & (F.size(both) == 2), F.lit(False))


def number_as_sent(value: Column, text: Column, field: str) -> Column:
    """A field's value with the digits it has in ``text``: Spark reads ``1.10`` as ``1.1`` and ``1e3`` as ``1000.0``.

    Other values stay as they are. Of all numbers that the text holds under this
    name, only those equal to the value count.
    """
    sent = F.regexp_extract_all(text, F.lit(rf'"{field}"\s*:\s*(-?[0-9][^,}}\]\s]*)'), 1)
    same = F.filter(sent, lambda n: n.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(F.get(F.reverse(same), F.lit(0)), value)).otherwise(
        value
    )


def decode_json_fields(text: Column | str, schema: T.StructType) -> Column:
    """Struct of the schema's text fields when the text is one JSON object, else null.

    Values are the object's own, whatever objects inside it hold. A number keeps
    the digits it was sent with (``1.10`` stays ``1.10``).
    """
    col = _col(text)

    def fields(read: Column) -> Column:
        sent = [number_as_sent(read[f.name], col, f.name).alias(f.name) for f in schema.fields]
        return F.when(read.isNotNull(), F.struct(*sent))

    return _once(_read_object(col, schema), fields)


def is_empty_message(text: Column | str) -> Column:
    """Null, empty or white-space-only message text."""
    return is_blank(text)


def json_text_as_sent(value: Column, text: Column, field: str) -> Column:
    """The JSON text of a variant read from ``text``, exactly as sent: ``12`` or ``"12"``.

    ``null`` when it was sent as JSON null; null when the field is missing. A
    value with several levels inside comes without white space.
    """
    # Strings, flat arrays and objects, and anything up to the next separator.
    forms = r'"(?:[^"\\]|\\.)*"|\[[^\[\]]*\]|\{[^{}]*\}|[^,}\]\s]+'

    def sent(plain: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(rf'"{field}"\s*:\s*({forms})'), 1)
        same = F.filter(found, lambda f: F.to_json(F.try_parse_json(f)) == plain)
        certain = plain.rlike(r'^(-?[0-9]+|"[A-Za-z0-9 ./-]*"|null)$')
        return F.when(certain, plain).otherwise(F.coalesce(F.get(F.reverse(same), F.lit(0)), plain))

    return _once(F.to_json(value), sent)


def json_field_text(text: Column | str, field: str) -> Column:
    """A top-level field's JSON text exactly as sent; null when the field is missing or the text is no object.

    Of a field sent more than once, the last value counts.
    """
    col = _col(text)
    read = _read_object(col, T.StructType([T.StructField(field, T.VariantType())]))
    return json_text_as_sent(read[field], col, field)


def decode_count(text: Column | str) -> Column:
    """A count message's fields as text when the text is one JSON object, else null.

    ``count_text`` is the count's JSON text exactly as sent, and ``count_raw`` the
    same for a number or the content of a string.
    """
    col = _col(text)
    kinds = {"count": T.VariantType()}
    schema = T.StructType([T.StructField(f, kinds.get(f, T.StringType())) for f in COUNT_FIELDS])

    def fields(read: Column) -> Column:
        others = [number_as_sent(read[f], col, f).alias(f) for f in COUNT_FIELDS if f != "count"]
        sent = json_text_as_sent(read["count"], col, "count")
        quoted = F.try_variant_get(read["count"], "$", "string")
        raw = F.when(sent.startswith('"'), quoted).when(sent != "null", sent)
        return F.when(read.isNotNull(), F.struct(*others, raw.alias("count_raw"), sent.alias("count_text")))

    return _once(_read_object(col, schema), fields)


def whole_number(text: Column | str) -> Column:
    """A JSON number or numeric string as a whole number, truncated toward zero.

    ``'3.7'`` gives 3, ``'-2.5'`` gives -2, ``'12'`` gives 12; any other text
    (``'n/a'``, ``'true'``) or null gives null.
    """
    col = F.trim(_col(text))
    plain = col.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    scientific = col.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+$")
    # Only the digits before the point count, so nothing is rounded up.
    digits = F.regexp_extract(col, r"^[+-]?\d*", 0)
    from_plain = F.when(digits.isin("", "+", "-"), F.lit(0)).otherwise(digits.try_cast("long"))
    approx = col.try_cast("double")
    from_scientific = F.when(
        F.abs(approx) < F.lit(9.2e18), F.when(approx < 0, F.ceil(approx)).otherwise(F.floor(approx))
    ).cast("long")
    return F.when(plain, from_plain).when(scientific, from_scientific)


def encode_json(fields: list[tuple[str, Column]], keep_nulls: bool) -> Column:
    """Compact JSON object of the given (name, column) pairs, in order.

    With ``keep_nulls`` a null field is written as ``null``; otherwise it is
    left out. Non-ASCII text is written as itself.
    """
    struct = F.struct(*[c.alias(name) for name, c in fields])
    options = {"ignoreNullFields": "false"} if keep_nulls else {"ignoreNullFields": "true"}
    return F.to_json(struct, options)
