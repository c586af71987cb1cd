"""Column expressions that type the raw text cells of listing exports.

All of them are built from JVM-side functions, so they stay inside
whole-stage code generation. Failures become NULL (never an error, never a
NaN), because export cells are dirty: ``$512,500``, ``1,850 Sq. Ft.``,
``Call for price``, ``nan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as Python's float() reads it, without the 'nan'/'inf'
# spellings: optional sign, digits with an optional fraction, optional exponent.
NUMBER_SHAPE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"

# Date layouts seen in the sold-date cell of the newer export layout.
SOLD_DATE_FORMATS = ("MMMM-d-yyyy", "yyyy-MM-dd", "MM/dd/yyyy")


def to_double(text: Column) -> Column:
    """Text to double; anything that is not a plain number becomes NULL."""
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Text holding a whole number to long, else NULL."""
    return F.when(text.rlike(INTEGER_SHAPE), F.trim(text).try_cast("long"))


def money(text: Column) -> Column:
    """``$512,500`` / ``512500.0`` to 512500.0; other text to NULL."""
    return to_double(F.translate(text, "$,", ""))


def area(text: Column) -> Column:
    """``1,850 Sq. Ft.`` to 1850.0: keep digits and dots, drop trailing dots."""
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    return to_double(F.rtrim(kept, F.lit(".")))


def date_any(text: Column, formats=SOLD_DATE_FORMATS) -> Column:
    """The first format that parses the cell, else NULL."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def upper_trim(text: Column) -> Column:
    """Trimmed, upper-cased text; an empty result is NULL."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def url_path(url: Column) -> Column:
    """URL without scheme, host and query, and without leading slashes.

    ``https://www.homes.example/ID/City/1-Main-St-83201/home/7?utm=feed``
    becomes ``ID/City/1-Main-St-83201/home/7``.
    """
    no_query = F.regexp_replace(url, r"[?#].*$", "")
    no_host = F.regexp_replace(no_query, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.regexp_replace(no_host, r"^/+", "")


def property_id_from_url(url: Column) -> Column:
    """The digits after the last ``/home/`` of a listing URL, as a long."""
    digits = F.regexp_extract(url, r".*/home/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def trailing_property_id(path: Column) -> Column:
    """The property id of a path ending in ``/home/<digits>``, else NULL."""
    digits = F.regexp_extract(path, r"/home/([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def file_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)
