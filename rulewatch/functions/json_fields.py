"""Column expressions over landed JSON held as VARIANT.

Field access is by exact, case-sensitive key. An absent key or a JSON null gives NULL;
a JSON string is returned byte for byte; any other value gives its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A publication date must be exactly four digits, two digits and two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(key: str) -> str:
    # Bracket notation keeps keys holding dots, spaces or brackets intact.
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column | str, key: str) -> Column:
    """The value under ``key`` of a VARIANT object as text; NULL when absent or JSON null."""
    return F.try_variant_get(_col(v), _path(key), "string")


def has_key(v: Column | str, key: str) -> Column:
    """True when the VARIANT is an object holding ``key``, even with a null value."""
    return F.try_variant_get(_col(v), _path(key), "variant").isNotNull()


def is_object(v: Column | str) -> Column:
    """True when the VARIANT is a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def array_field(v: Column | str, key: str) -> Column:
    """The array under ``key`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(_col(v), _path(key), "array<variant>")


def json_text(v: Column | str, key: str) -> Column:
    """The JSON text of the value under ``key``; NULL when absent or JSON null."""
    inner = F.try_variant_get(_col(v), _path(key), "variant")
    return F.when(inner.isNotNull() & ~F.is_variant_null(inner), F.to_json(inner))


def first_array_name(agencies_json: Column | str) -> Column:
    """The string ``name`` of the first element of a JSON array given as text, else NULL."""
    v = F.try_parse_json(_col(agencies_json))
    first = F.try_variant_get(v, "$[0]", "variant")
    name = F.try_variant_get(first, "$['name']", "variant")
    return F.when(F.schema_of_variant(name) == "STRING", F.variant_get(name, "$", "string"))


def strict_date(s: Column | str) -> Column:
    """A DATE when the text is exactly yyyy-mm-dd and a real calendar date, else NULL."""
    s = _col(s)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def is_bad_date(s: Column | str) -> Column:
    """True when a present date text is not a valid yyyy-mm-dd calendar date."""
    s = _col(s)
    return s.isNotNull() & strict_date(s).isNull()
