"""Fields of JSON event payloads, found by exact name and then ignoring case.

A payload is parsed once into ``map<string,string>``: JSON strings arrive as
their text, other values as their JSON text (numbers, ``"NaN"``), JSON null
as null.  Older producers wrote every field name in lower case, so each
lookup tries the exact name first and then any key equal to it ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_MAP = "map<string,string>"


def payload_map(payload: Column | str) -> Column:
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, PAYLOAD_MAP)


def _ci_values(m: Column, name: str) -> Column:
    lname = name.lower()
    return F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == F.lit(lname)))


def has_field(m: Column, name: str) -> Column:
    """True when the payload holds the field under its name, in any case."""
    return F.map_contains_key(m, name) | (F.size(_ci_values(m, name)) > 0)


def field(m: Column, name: str) -> Column:
    """Value of a field by its exact name, else by its name ignoring case."""
    return F.when(F.map_contains_key(m, name), F.element_at(m, F.lit(name))).otherwise(
        F.try_element_at(_ci_values(m, name), F.lit(1)))


def first_field(m: Column, aliases: Sequence[str]) -> Column:
    """Value of the first alias present: each alias tried exactly, then ignoring case."""
    expr = None
    for alias in aliases:
        exact = F.map_contains_key(m, alias)
        ci = _ci_values(m, alias)
        if expr is None:
            expr = F.when(exact, F.element_at(m, F.lit(alias)))
        else:
            expr = expr.when(exact, F.element_at(m, F.lit(alias)))
        expr = expr.when(F.size(ci) > 0, F.try_element_at(ci, F.lit(1)))
    return expr


def any_field(m: Column, aliases: Sequence[str]) -> Column:
    """True when any alias is present, exactly or ignoring case."""
    out = None
    for alias in aliases:
        c = has_field(m, alias)
        out = c if out is None else (out | c)
    return out


def payload_fields(log: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one text column per payload field in ``names``.

    Each field is read by its exact name, else ignoring case.  One parse
    reads every field under its exact and its lower-case spelling (the two
    spellings producers use); only a row with neither falls back to parsing
    the whole payload into a map to try other spellings.  The parsed struct
    is its own column so the parse is not repeated per field.
    """
    spellings: list[str] = []
    for n in names:
        for sp in (n, n.lower()):
            if sp not in spellings:
                spellings.append(sp)
    schema = T.StructType([T.StructField(sp, T.StringType(), True) for sp in spellings])
    # rename positionally: the two spellings differ only in case
    slots = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(len(spellings))])
    parsed = log.select(*keep, "payload",
                        F.from_json(F.col("payload"), schema).cast(slots).alias("_f"))
    cols = []
    for n in names:
        exact = F.col("_f")[f"f{spellings.index(n)}"]
        value = F.when(exact.isNotNull(), exact)
        if n.lower() != n:
            lower = F.col("_f")[f"f{spellings.index(n.lower())}"]
            # a field that is there under its exact name counts even when it is null
            value = value.when(lower.isNotNull() & ~F.col("payload").contains(f'"{n}"'), lower)
        cols.append(value.otherwise(field(payload_map(F.col("payload")), n)).alias(n))
    return parsed.select(*keep, *cols)
