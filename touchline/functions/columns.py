"""Column expressions shared by the cleaning steps and the warehouse models.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"

# Availability codes of the game-data feed and their readable labels.
STATUS_LABELS = {
    "a": "Available",
    "d": "Doubtful",
    "i": "Injured",
    "n": "Not Available",
    "s": "Suspended",
    "u": "Unavailable",
}
UNKNOWN_STATUS = "Unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic, never-null key from ordered business columns.

    Each value is cast to text, a null becomes a sentinel, the parts are
    joined by '-' and hashed with MD5.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def decode_codes(col: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact codes to labels; anything else, null included, is ``default``."""
    c = _col(col)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def decode_status(col: str | Column) -> Column:
    return decode_codes(col, STATUS_LABELS, UNKNOWN_STATUS)


def recode_value(col: str | Column, old: str, new: str) -> Column:
    """Replace one exact value, pass every other through (null stays null)."""
    c = _col(col)
    return F.when(c == old, F.lit(new)).otherwise(c)


def season_label(col: str | Column) -> Column:
    """'2024-2025' → '2024/2025 Season'; null stays null."""
    return F.concat(F.replace(_col(col), F.lit("-"), F.lit("/")), F.lit(" Season"))


def full_name(first: str | Column, second: str | Column) -> Column:
    """First and second name joined by a space; null if either is null."""
    return F.concat(_col(first), F.lit(" "), _col(second))


def folder_gameweek(col: str | Column = "gw_folder") -> Column:
    """'GW12' → 12 as int; anything else → null."""
    return F.regexp_extract(_col(col), r"^GW(\d+)$", 1).try_cast("int")


def gameweek_folder(col: str | Column) -> Column:
    """12 → 'GW12'."""
    return F.concat(F.lit("GW"), _col(col).cast("string"))


def safe_ratio(num: Column, den: Column, scale: float = 1.0, digits: int | None = None) -> Column:
    """num / den × scale, null when den is 0 or null, optionally rounded.

    Rounds as ``round(x * 10^d) / 10^d`` so that results agree with engines
    that round the binary double half away from zero.
    """
    ratio = F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))) * F.lit(scale)
    if digits is None:
        return ratio
    factor = float(10 ** digits)
    return F.round(ratio * F.lit(factor)) / F.lit(factor)


def validation_reason(required: Iterable[str]) -> Column:
    """'<col> is null' for each null required column, in order, joined by ', '.

    Null when every required column has a value.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required]
    if not parts:
        return F.lit(None).cast("string")
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def parse_utc_timestamp(col: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' as a UTC instant.

    Anything else, or an impossible date, gives null.  The result does not
    depend on the session time zone.
    """
    c = _col(col)
    plain = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    iso = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    normalized = F.when(plain, F.concat(F.replace(c, F.lit(" "), F.lit("T")), F.lit("Z"))).when(iso, c)
    return F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def lenient_cast(col: str | Column, dtype: str) -> Column:
    """Cast text to a contract type; a value that cannot convert becomes null.

    Integers accept a decimal spelling with no fraction ('3.0' → 3); empty
    or blank text is null.
    """
    c = F.trim(_col(col).cast("string"))
    c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
    if dtype in ("bigint", "int", "long", "integer"):
        as_dec = c.try_cast("decimal(38,18)")
        whole = F.when(as_dec == F.floor(as_dec), as_dec)
        return whole.try_cast("bigint" if dtype in ("bigint", "long") else "int")
    if dtype == "double":
        return c.try_cast("double")
    if dtype == "boolean":
        low = F.lower(c)
        return (F.when(low.isin("true", "t", "1", "yes"), F.lit(True))
                .when(low.isin("false", "f", "0", "no"), F.lit(False)))
    return c
