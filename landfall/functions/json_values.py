"""Typed values out of JSON text.

Every raw row is parsed once into a Spark ``VARIANT`` and every field is read
from it with ``variant_get``.  The conversion rules are the ones the clean
tables promise:

* an absent key and a JSON ``null`` both give SQL NULL;
* numbers may arrive as JSON strings (``"12.50"``, ``"3"``);
* fractions round half up to the column type (``10.005`` -> ``10.01``,
  ``2.5`` -> ``3`` for an integer column);
* text is taken exactly, untrimmed and case-sensitive;
* timestamps are ``YYYY-MM-DD``, ``T`` or a space, ``hh:mm:ss`` and an
  optional fraction, with no zone.

A value that is present but cannot convert (for example a quantity ``"abc"``)
fails the query under the default strict mode, or reads as NULL under the
lenient mode, where :func:`cast_failed` flags it so the row can be
dead-lettered instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer columns are read as decimal(38,0) first: that cast rounds half up,
# where a direct cast to bigint would truncate.
_INTEGER_READ_TYPE = "decimal(38,0)"
_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def trim_line(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r"))


def is_blank(line: Column) -> Column:
    """True when nothing but white space is left after trimming."""
    return ~line.rlike(r"\S")


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value and nothing else.

    ``try_parse_json`` validates the first value strictly (duplicate object
    keys, single quotes or ``NaN`` make it NULL) but ignores what follows it.
    Wrapping the text as ``[text,0]`` and asking for exactly two array
    elements rejects a stray ``}`` or a second document.  Text that closes
    the array itself, such as ``1,2]``, needs a comma after its first value,
    which ``{"v":text}`` allows before a field name only.  That object holds
    the whole first value, so parsing it is the strict test as well.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return (
        (text != F.lit(""))
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
        & F.coalesce(F.json_array_length(wrapped) == F.lit(2), F.lit(False))
    )


def single_value(text: Column) -> Column:
    """``{"v": text}`` as a VARIANT where ``text`` passes :func:`is_single_json_value`, else NULL.

    For readers of the value, which then isn't parsed again.
    """
    ends = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == F.lit(2)
    return F.when((text != F.lit("")) & ends, F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))))


def once(column: Column) -> Column:
    """``column``, computed once for each row however often the result is used.

    Spark copies an expression to every place that names it, so a document
    would be parsed anew for each of its fields.  It doesn't copy what a
    generator yields.  A ``select`` takes one such column.
    """
    return F.explode(F.array(column))


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def _read(v: Column, path: str, type_name: str, strict: bool) -> Column:
    # Through text, as a VARIANT would turn ``true`` into 1 and take times that are cut short.
    return convert((F.variant_get if strict else F.try_variant_get)(v, path, "string"), type_name, strict)


def convert(text: Column, type_name: str, strict: bool = True) -> Column:
    """The text of a JSON value as ``type_name`` under the rules above."""
    if type_name == "string":
        return text
    if type_name == "timestamp_ntz":
        text = F.when(text.rlike(_TIME), text).when(text.isNotNull(), F.concat(F.lit("not a time: "), text))
    steps = [_INTEGER_READ_TYPE, "bigint"] if type_name == "bigint" else [type_name]
    out = text
    for step in steps:
        out = out.cast(step) if strict else out.try_cast(step)
    # Plain integers, which are nearly all, need no decimal.
    return F.coalesce(text.try_cast("bigint"), out) if type_name == "bigint" else out


def value(v: Column, path: str, type_name: str, strict: bool = True) -> Column:
    """Read ``path`` of VARIANT ``v`` as ``type_name`` under the rules above."""
    return _read(v, path, type_name, strict)


def present(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    raw = F.try_variant_get(v, path, "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def cast_failed(v: Column, path: str, type_name: str) -> Column:
    """True when ``path`` holds a value that cannot convert to ``type_name``."""
    return present(v, path) & _read(v, path, type_name, strict=False).isNull()


def values(v: Column, fields: Mapping[str, tuple[str, str]], strict: bool = True) -> list[Column]:
    """One aliased column per ``name -> (path, type)`` entry."""
    return [value(v, path, t, strict).alias(name) for name, (path, t) in fields.items()]


def converted(texts: str, fields: Mapping[str, tuple[str, str]], strict: bool = True) -> list[Column]:
    """Like :func:`values`, from a column that holds the texts of the fields (:data:`DOCUMENT_TEXTS` or an item of it)."""
    return [convert(F.col(texts + path[1:]), t, strict).alias(name) for name, (path, t) in fields.items()]


def any_cast_failed(v: Column, fields: Mapping[str, tuple[str, str]]) -> Column:
    """True when any of ``fields`` fails to convert."""
    flags = [cast_failed(v, path, t) for path, t in fields.values()]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def array_elements(v: Column, path: str) -> Column:
    """``path`` as ``array<variant>``; NULL when absent, JSON null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


# Fields of an order document and of one element of its ``items`` array.
ORDER_FIELDS = {
    "order_id": ("$.order_id", "bigint"),
    "order_date": ("$.order_date", "timestamp_ntz"),
    "status": ("$.status", "string"),
    "customer_id": ("$.customer.customer_id", "bigint"),
}
CUSTOMER_FIELDS = {
    "customer_id": ("$.customer.customer_id", "bigint"),
    "name": ("$.customer.name", "string"),
    "email": ("$.customer.email", "string"),
    "country": ("$.customer.country", "string"),
}
ITEM_FIELDS = {
    "item_id": ("$.item_id", "bigint"),
    "product": ("$.product", "string"),
    "qty": ("$.qty", "bigint"),
    "unit_price": ("$.unit_price", "decimal(10,2)"),
}
#: The texts of all these fields, as one read of a document gives them.
DOCUMENT_TEXTS = (
    "struct<order_id:string,order_date:string,status:string,customer:struct<customer_id:string,name:string,email:string,country:string>,"
    "items:array<struct<item_id:string,product:string,qty:string,unit_price:string>>>"
)
# Fields of a flat account record.
ACCOUNT_FIELDS = {
    "account_id": ("$.account_id", "bigint"),
    "customer_id": ("$.customer_id", "bigint"),
    "account_type": ("$.account_type", "string"),
    "status": ("$.status", "string"),
    "balance": ("$.balance", "decimal(12,2)"),
    "branch": ("$.branch", "string"),
    "updated_at": ("$.updated_at", "timestamp_ntz"),
}
