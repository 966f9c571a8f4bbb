"""Text rules: blanks, key normalisation, payment labels and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Display names of the two abbreviated payment methods.
PAYMENT_LABELS = {
    "UPI": "UPI (Unified Payments Interface)",
    "COD": "COD (Cash on Delivery)",
}


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def first_non_blank(*cols: Column, default: str = UNKNOWN) -> Column:
    """First candidate that is neither null nor empty text, else ``default``."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(default))


def normalize_key(c: Column) -> Column:
    """Key as text with one trailing ``.0`` removed, so ``42.0`` matches ``42``."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def payment_label(c: Column) -> Column:
    """Long name for UPI and COD (matched trimmed and upper-cased); others unchanged."""
    key = F.upper(F.trim(c))
    expr = None
    for code, label in PAYMENT_LABELS.items():
        expr = (F.when(key == F.lit(code), F.lit(label)) if expr is None
                else expr.when(key == F.lit(code), F.lit(label)))
    return expr.otherwise(c)


def float_text_sql(c: str) -> str:
    """SQL text of :func:`float_text` over the SQL expression ``c``."""
    s = f"CAST({c} AS STRING)"
    mant = f"substring_index({s}, 'E', 1)"
    exp = f"CAST(substring_index({s}, 'E', -1) AS INT)"
    sign = f"(CASE WHEN startswith({mant}, '-') THEN '-' ELSE '' END)"
    digits = f"regexp_replace(regexp_replace({mant}, '[-.]', ''), '0+$', '')"
    ndig = f"length({digits})"
    int_len = f"({exp} + 1)"
    frac = f"substr({digits}, {int_len} + 1, greatest({ndig} - {int_len}, 0))"
    fixed_big = (f"concat({sign}, rpad(substr({digits}, 1, {int_len}), {int_len}, '0'), '.', "
                 f"CASE WHEN {frac} = '' THEN '0' ELSE {frac} END)")
    fixed_small = f"concat({sign}, '0.', repeat('0', -{exp} - 1), {digits})"
    sci_mant = (f"CASE WHEN {ndig} > 1 THEN concat(substr({digits}, 1, 1), '.', substr({digits}, 2)) "
                f"ELSE {digits} END")
    sci = (f"concat({sign}, {sci_mant}, 'e', CASE WHEN {exp} >= 0 THEN '+' ELSE '-' END, "
           f"CASE WHEN abs({exp}) < 10 THEN concat('0', CAST(abs({exp}) AS STRING)) "
           f"ELSE CAST(abs({exp}) AS STRING) END)")
    return (f"CASE WHEN {c} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN isnan({c}) THEN 'NaN' "
            f"WHEN {c} = double('Infinity') THEN 'Infinity' "
            f"WHEN {c} = double('-Infinity') THEN '-Infinity' "
            f"WHEN NOT contains({s}, 'E') THEN {s} "
            f"WHEN {exp} >= 0 AND {exp} < 16 THEN {fixed_big} "
            f"WHEN {exp} < 0 AND {exp} >= -4 THEN {fixed_small} "
            f"ELSE {sci} END")


def float_text(column: str) -> Column:
    """Shortest round-trip text of a double column, as Python's ``repr`` writes it.

    Plain notation with at least one decimal (``5000.0``) for magnitudes from
    1e-4 up to 1e16, otherwise ``1.5e-05`` / ``1e+16`` style.  Built on the
    JVM's shortest digits and stated as one SQL expression, so it stays
    inside generated code and costs one call to build.
    """
    return F.expr(float_text_sql(f"`{column}`"))


def json_string(c: Column) -> Column:
    """JSON string literal (quoted and escaped) of a text value; null gives ``null``."""
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    # wrapped reads {"v":<literal>}; keep the literal
    return wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))
