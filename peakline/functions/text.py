"""Text expressions for raw price lines.

White space here means every character up to U+0020 (space, tab, carriage
return and the other control characters), which is what a line reader
strips; a byte-order mark (U+FEFF) is *not* white space, so a line that
starts with one does not parse as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters at or below U+0020.
_EDGE_WS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Any character above U+0020.
_NON_WS = r"[^\x00-\x20]"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Layout names, compared without case, and the field order each one means.
# In a layout name "mm" is the month.
DATE_LAYOUTS = {
    "yyyy-mm-dd": (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", ("y", "m", "d")),
    "dd/mm/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", ("d", "m", "y")),
    "mm/dd/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", ("m", "d", "y")),
}


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True when the text holds nothing but characters up to U+0020."""
    return ~c.rlike(_NON_WS)


def field(c: Column, index: int) -> Column:
    """The ``index``-th comma-separated field (0-based), trimmed; null if absent.

    No quoting rules apply, so ``12,5`` is two fields.
    """
    return strip_ws(F.get(F.split(c, ",", -1), index))


def known_layout(fmt: Column) -> Column:
    return F.lower(fmt).isin(*DATE_LAYOUTS)


def parse_date(text: Column, fmt: Column) -> Column:
    """The calendar date ``text`` denotes in layout ``fmt``, else null.

    Day and month take one or two digits and the year four. A text that does
    not match its layout, an unknown layout, or a date that does not exist
    (30 February, month 13) gives null.
    """
    low = F.lower(fmt)
    result = None
    for name, (pattern, order) in DATE_LAYOUTS.items():
        parts = {p: F.regexp_extract(text, pattern, i + 1) for i, p in enumerate(order)}
        iso = F.concat_ws("-", parts["y"], F.lpad(parts["m"], 2, "0"), F.lpad(parts["d"], 2, "0"))
        parsed = F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
        result = (F.when(low == name, parsed) if result is None else result.when(low == name, parsed))
    return result


def parse_decimal(text: Column) -> tuple[Column, Column]:
    """(price, price_valid) for a decimal text.

    Anything that is not a plain decimal number, or that overflows a double
    ('1e400'), gives 0.0 and false. Negative numbers and '0' are valid.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    valid = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(valid, value).otherwise(F.lit(0.0)), F.coalesce(valid, F.lit(False))
