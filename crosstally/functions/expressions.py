"""Column expressions shared by the checks.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- tolerances


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def allowed_mismatches(ref, rate: float = 0.01, z: float = 1.65, floor: float = 5.0) -> Column:
    """Volume-aware tolerance: ``max(floor, rate*r + z*sqrt(rate*r))`` with ``r = max(0, ref)``.

    Null when ``ref`` is null (``greatest`` alone would skip the null).
    """
    ref = _c(ref)
    r = F.greatest(F.lit(0.0), ref.cast("double"))
    value = F.greatest(F.lit(float(floor)), F.lit(rate) * r + F.lit(z) * F.sqrt(F.lit(rate) * r))
    return F.when(ref.isNotNull(), value)


def larger(a, b) -> Column:
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def smaller(a, b) -> Column:
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def symmetric_diff(a, b) -> Column:
    """``larger - smaller``, null when either side is null."""
    return larger(a, b) - smaller(a, b)


def symmetric_pass(a, b, rate=0.01, z=1.65, floor=5.0) -> Column:
    """Passes when the gap is within the tolerance of the larger count; order of a, b does not matter."""
    return symmetric_diff(a, b) <= allowed_mismatches(larger(a, b), rate, z, floor)


def shortfall(ref, other) -> Column:
    """One-sided gap ``max(0, ref - other)``, null when either side is null."""
    ref, other = _c(ref), _c(other)
    return F.when(ref.isNotNull() & other.isNotNull(), F.greatest(F.lit(0), ref - other))


def match_pct(a, b) -> Column:
    """``smaller / larger * 100``; 100 when both are 0; null when either is null."""
    lo, hi = smaller(a, b), larger(a, b)
    return F.when(hi == 0, F.lit(100.0)).otherwise(lo.cast("double") / hi.cast("double") * 100.0)


def coverage_pct(denominator, numerator) -> Column:
    """``numerator / denominator * 100``; for a zero denominator 100 if the numerator is 0, else 0."""
    d, n = _c(denominator), _c(numerator)
    return (
        F.when(d.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n == 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise(n.cast("double") / d.cast("double") * 100.0)
    )


def ratio_pct_or_null(numerator, denominator) -> Column:
    """``numerator / denominator * 100``, null when the denominator is 0 or null."""
    n, d = _c(numerator), _c(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double") * 100.0)


# ---------------------------------------------------------------- text


def strip_ws(col) -> Column:
    """Strip leading and trailing white space, including tabs and Unicode spaces."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_label(col) -> Column:
    """Stripped, lower-cased label with null as the empty string."""
    return F.lower(F.coalesce(strip_ws(col), F.lit("")))


def is_real_transaction(col) -> Column:
    """A transaction id is real unless null or, stripped and lower-cased, '', '0', 'nan' or 'none'."""
    label = F.lower(strip_ws(col))
    return F.coalesce(~label.isin("", "0", "nan", "none"), F.lit(False))


def is_placeholder_id(col) -> Column:
    """Order ids that carry no order: null, or stripped to '', 'nan' or 'None' (case-sensitive)."""
    return F.coalesce(strip_ws(col).isin("", "nan", "None"), F.lit(True))


def contains_test(col) -> Column:
    """True when the text contains 'test' in any letter case; null gives false."""
    return F.coalesce(F.lower(_c(col)).contains("test"), F.lit(False))


# ---------------------------------------------------------------- JSON values


_NUMERIC_TAG = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def json_type(v) -> Column:
    """Type tag of a variant value: BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, STRING, ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(_c(v))


def json_is_number(v) -> Column:
    return json_type(v).rlike(_NUMERIC_TAG)


def json_truthy(v) -> Column:
    """Truthiness of a JSON value: true, a non-zero number, non-empty text, a non-empty array or object.

    JSON null, false, 0, '' and an absent value are false. Never null.
    """
    v = _c(v)
    tag = json_type(v)
    return F.coalesce(
        F.when(tag == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(tag.rlike(_NUMERIC_TAG), F.try_variant_get(v, "$", "double") != 0)
        .when(tag == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(tag.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(tag.startswith("OBJECT"), tag != "OBJECT<>")
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def json_text(v, path: str) -> Column:
    """Text value at ``path`` when it is a JSON string, else null."""
    field = F.try_variant_get(_c(v), path, "variant")
    return F.when(json_type(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_field(v, path: str) -> Column:
    return F.try_variant_get(_c(v), path, "variant")


def json_is_object(v) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


# ---------------------------------------------------------------- dates


def day_text(col) -> Column:
    """A date written as YYYY-MM-DD."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def exact_iso_day(col) -> Column:
    """The date written in ``col`` when it is exactly YYYY-MM-DD text, else null."""
    c = _c(col)
    d = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(day_text(d) == c, d)


def epoch_day(col, zone: str = "UTC") -> Column:
    """Epoch seconds to a calendar date in ``zone``; 0 and null give null."""
    c = _c(col)
    utc_wall = F.timestamp_add("SECOND", c, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    local = utc_wall if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(c.isNotNull() & (c != 0), F.to_date(local))


def cents_to_amount(col) -> Column:
    """Integer cents to a decimal(18,2) amount."""
    return (_c(col).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def day_sequence(start, end) -> Column:
    """Every date from start to end inclusive (caller validates start <= end)."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
