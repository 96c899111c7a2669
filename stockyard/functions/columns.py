"""Column expressions applied to whole tables.

Each function returns a native ``Column``: no Python runs per row, and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Placeholder hashed in place of a NULL field by the surrogate key.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Earth radius used by the distance columns, in miles, and miles to kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time -----------------------------------------------------------------


def utc_text(ts: ColumnLike) -> Column:
    """Instant as UTC text 'yyyy-MM-dd HH:mm:ss', with '.' and the fractional
    digits (no trailing zeros) when the second is fractional.

    Needs the session zone to be UTC (see ``stockyard.session.use_utc``).
    """
    return _col(ts).cast("string")


def time_key(ts: ColumnLike) -> Column:
    """Text key of an instant: UTC text followed by '+00'.

    ``2024-06-03 00:00:00-04:00`` becomes ``'2024-06-03 04:00:00+00'``. The key
    is shared by the time dimension and the price fact, so both must use this
    one helper.
    """
    return F.concat(utc_text(ts), F.lit("+00"))


def order_within(ts: ColumnLike, start: ColumnLike, tie: ColumnLike) -> Column:
    """One decimal that orders rows by (ts, tie) inside a group whose instants
    all fall after ``start`` (the group's interval start).

    The offset of ``ts`` from ``start`` in microseconds is shifted above the
    64-bit tie-breaker, so the value stays far below 10^38 for any interval up
    to centuries long. Unlike a struct of (ts, tie), a decimal is a fixed-width
    aggregation buffer, so ``min_by``/``max_by`` over it aggregate by hashing
    rather than by sorting. A NULL tie-breaker sorts first, as in a struct.
    """
    offset = (F.unix_micros(_col(ts)) - F.unix_micros(_col(start))).cast("decimal(38,0)")
    shifted_tie = F.coalesce(_col(tie).cast("decimal(38,0)") + F.lit(_TIE_SHIFT).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return (offset * F.lit(_TIE_SPAN).cast("decimal(38,0)") + shifted_tie).cast("decimal(38,0)")


# Shift that places a signed 64-bit tie-breaker in [1, 2^64], leaving 0 for
# NULL, and the span of one microsecond in the combined value.
_TIE_SHIFT = str(2**63 + 1)
_TIE_SPAN = str(2**64 + 1)


# --- arithmetic -----------------------------------------------------------


def safe_add(*cols: ColumnLike) -> Column:
    """Row-wise sum with NULL taken as 0; all NULL gives 0. NaN propagates."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: ColumnLike) -> Column:
    """First field minus the others, NULL taken as 0."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, terms)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Ratio that is NULL when the denominator is 0 or NULL; never an error."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(value: ColumnLike, low: float, high: float, buckets: int) -> Column:
    """Equal-width histogram bucket: 0 below ``low``, ``buckets + 1`` at or
    above ``high``; a value on an inner edge goes to the upper bucket."""
    return F.width_bucket(_col(value), F.lit(low), F.lit(high), F.lit(buckets))


def haversine_distance(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike, unit: str = "mi"
) -> Column:
    """Great-circle distance on a sphere of radius 3961 miles.

    ``h`` above 1 (rounding at antipodes, or coordinates out of range) is taken
    as 1; NULL stays NULL and NaN propagates. ``unit`` is 'mi' or 'km'.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when((h > 1) & ~F.isnan(h), F.lit(1.0)).otherwise(h)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(h))
    return miles if unit == "mi" else miles * F.lit(KM_PER_MILE)


# --- keys -----------------------------------------------------------------


def surrogate_key(fields: Sequence[ColumnLike], null_text: str = SURROGATE_KEY_NULL) -> Column:
    """MD5 hex of the fields cast to text, NULL replaced by ``null_text``, joined by '-'.

    Timestamps become UTC text as in ``utc_text``.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in fields]
    return F.md5(F.concat_ws("-", *parts))


def blank_to_null(c: ColumnLike) -> Column:
    """'' becomes NULL; any other text, spaces included, is unchanged."""
    return F.nullif(_col(c), F.lit(""))


# --- URLs: string cutting, no parsing or decoding --------------------------


def _strip_all(c: Column, prefixes: Iterable[str]) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: ColumnLike) -> Column:
    """Host by cutting: every 'android-app://', 'http://', 'https://' removed,
    then the text before the first '/', then before the first '?'.

    Case, ports and user info are kept; NULL gives NULL.
    """
    s = _strip_all(_col(url), ("android-app://", "http://", "https://"))
    return F.substring_index(F.substring_index(s, "/", 1), "?", 1)


def url_path(url: ColumnLike) -> Column:
    """Path without the leading slash or the query string, by cutting.

    With every 'http://' and 'https://' removed: the text after the first '/',
    or, without a '/', the text from the first '?', or else the whole text;
    then the text before the first '?'. A bare host comes back as itself.
    """
    s = _strip_all(_col(url), ("http://", "https://"))
    slash = F.instr(s, "/")
    query = F.instr(s, "?")
    rest = (
        F.when(slash > 0, F.substr(s, slash + 1))
        .when(query > 0, F.substr(s, query))
        .otherwise(s)
    )
    return F.substring_index(rest, "?", 1)


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Text after the first '<name>=' up to the next '&'; NULL when absent or empty.

    Matches inside longer names ('xperiod=' for 'period'); nothing is decoded.
    """
    marker = f"{name}="
    u = _col(url)
    at = F.instr(u, marker)
    value = F.substring_index(F.substr(u, at + F.lit(len(marker))), "&", 1)
    return F.nullif(F.when(at > 0, value), F.lit(""))


# --- JSON payload fields ----------------------------------------------------


def json_object(text: ColumnLike) -> Column:
    """Parse JSON text into a VARIANT; invalid text or NULL gives NULL.

    The parser ignores what follows the first value, so the text is parsed as the
    only element of an array, where trailing text is an error.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_json_object(v: ColumnLike) -> Column:
    """True when a parsed VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def json_string_field(v: ColumnLike, field: str) -> Column:
    """The field as text when it holds a JSON string (escapes decoded), else NULL."""
    node = F.try_variant_get(_col(v), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(_col(v), f"$.{field}", "string"))


def json_integer_field(v: ColumnLike, field: str) -> Column:
    """The field as bigint when it holds a JSON integer that fits, else NULL."""
    node = F.try_variant_get(_col(v), f"$.{field}", "variant")
    return F.when(
        F.schema_of_variant(node).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(_col(v), f"$.{field}", "bigint"),
    )
