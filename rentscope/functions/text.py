"""Column expressions that type the raw text fields of listing scrapes.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation. Every cast is a ``try_cast``/``try_to_date``:
with ANSI mode on, a plain cast would fail the job on one malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ASCII whitespace that Python's str.strip() removes: space, \t \n \v \f \r and \x1c-\x1f.
_STRIP_CHARS = r"[ \t\n\x0B\f\r\x1C-\x1F]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: ColumnOrName) -> Column:
    """Currency text such as ``$1,250.00`` to a double; anything else null."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("double")


def parse_rate(c: ColumnOrName) -> Column:
    """Percentage text such as ``95%`` to the ratio 0.95; ``N/A`` and empty to null."""
    return F.replace(_col(c), F.lit("%"), F.lit("")).try_cast("double") / F.lit(100.0)


def flag_to_int(c: ColumnOrName) -> Column:
    """``t``/``f`` to 1/0; anything else null."""
    x = _col(c)
    return F.when(x == "t", F.lit(1)).when(x == "f", F.lit(0)).otherwise(F.lit(None).cast("int"))


def flag_to_bool(c: ColumnOrName) -> Column:
    """``t``/``f`` to true/false; anything else null."""
    x = _col(c)
    return F.when(x == "t", F.lit(True)).when(x == "f", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def bathrooms_numeric(c: ColumnOrName) -> Column:
    """Bathroom text to a count: any 'half' is 0.5, else the first number in the text."""
    x = _col(c)
    first_number = F.regexp_extract(x, r"(\d+\.?\d*)", 1).try_cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.lower(x).contains("half"), F.lit(0.5)
    ).otherwise(first_number)


def bathrooms_type(c: ColumnOrName) -> Column:
    """Bathroom text to 'shared' or 'private'; null stays null."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        F.lower(x).contains("shared"), F.lit("shared")
    ).otherwise(F.lit("private"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; other layouts and impossible days give null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def year_month(date_col: ColumnOrName) -> Column:
    """Date to its ``yyyy-MM`` period text."""
    return F.date_format(_col(date_col), "yyyy-MM")


def amenity_list(c: ColumnOrName) -> Column:
    """Amenity text, a list of strings in single or double quotes, to ``array<string>``; invalid text gives null."""
    return F.from_json(_col(c), "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def amenity_set(c: ColumnOrName) -> Column:
    """The distinct amenities of a list text, trimmed and lower-cased; invalid or null text gives null."""
    return F.array_distinct(F.transform(amenity_list(c), lambda x: F.lower(F.trim(x))))


def format_amenities(c: ColumnOrName) -> Column:
    """Amenity list text to lower-cased items sorted and joined by ', ';
    invalid, null or empty lists give ''."""
    items = F.transform(amenity_list(c), lambda x: F.lower(x))
    return F.coalesce(F.array_join(F.array_sort(items), ", "), F.lit(""))


def sanitize_text(c: ColumnOrName) -> Column:
    """Make free text model-safe: drop non-ASCII characters, replace every
    ``<...>`` that holds no newline by a space, replace newlines by spaces and
    strip surrounding whitespace. Null becomes ''."""
    x = F.regexp_replace(_col(c), r"[^\x00-\x7F]+", "")
    x = F.regexp_replace(x, r"<[^\n]*?>", " ")
    x = F.regexp_replace(x, r"\n", " ")
    x = F.regexp_replace(x, rf"^{_STRIP_CHARS}+|{_STRIP_CHARS}+$", "")
    return F.coalesce(x, F.lit(""))


def human_label(c: ColumnOrName) -> Column:
    """``size_capacity`` to ``Size Capacity``."""
    return F.initcap(F.replace(_col(c), F.lit("_"), F.lit(" ")))


def two_decimals(c: ColumnOrName) -> Column:
    """A number with exactly two decimals and no grouping, rounded half-even on
    the exact binary value (``format_number`` uses DecimalFormat, which does
    that; ``format_string('%.2f')`` rounds the shortest decimal form half-up)."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def dollars(c: ColumnOrName, thousands: bool = False) -> Column:
    """Money as text with two decimals: ``$1234.50`` or, with ``thousands``, ``$1,234.50``."""
    x = _col(c)
    body = F.format_number(x, 2) if thousands else two_decimals(x)
    return F.concat(F.lit("$"), body)


def percent_text(c: ColumnOrName) -> Column:
    """A percentage with two decimals and a '%' sign, e.g. ``-3.10%``."""
    return F.concat(two_decimals(c), F.lit("%"))


def ablation_axis(label: ColumnOrName) -> Column:
    """The axis named in an ablation label such as ``['location']`` (empty for the baseline run)."""
    return F.regexp_extract(_col(label), r"\['([a-z_]+)'\]", 1)


def expert_label(column_name: ColumnOrName) -> Column:
    """``peak_price_location`` to ``Expert: location``."""
    return F.regexp_replace(_col(column_name), r"^peak_price_", "Expert: ")
