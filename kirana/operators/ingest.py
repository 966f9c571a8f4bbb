"""Typing and validating raw order exports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_date
from kirana.operators.events import FIELD_ALIASES

# Names under which exports carry the order table's columns, by canonical name; case,
# blanks and underscores do not matter.  Event payloads use the same names.
ORDER_ALIASES = {
    "order_id": FIELD_ALIASES["order_id"],
    "customer_id": FIELD_ALIASES["customer_id"],
    "product_id": ["Product_ID"],
    "order_date": [*FIELD_ALIASES["event_time"], "Date"],
    "quantity": [*FIELD_ALIASES["quantity"], "Qty"],
    "total_amount": FIELD_ALIASES["total_amount"],
    "payment_mode": FIELD_ALIASES["payment_method"],
    "rating": FIELD_ALIASES["rating"],
    "review_text": ["Review_Text"],
}
REQUIRED_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "payment_mode"]


def _spelling(name: str) -> str:
    return re.sub(r"[\s_]+", "", name).lower()


def resolve_columns(df: DataFrame, aliases: dict[str, Sequence[str]],
                    required: Sequence[str] = ()) -> DataFrame:
    """The columns that some alias names, under their canonical names.

    Of several columns for one canonical name the earliest alias wins, then
    the leftmost column.  Fails naming the required columns that are missing.
    """
    rank = {_spelling(alias): (canonical, i) for canonical, names in aliases.items()
            for i, alias in reversed(list(enumerate(names)))}
    known = sorted((*rank[_spelling(c)], at) for at, c in enumerate(df.columns) if _spelling(c) in rank)
    best = {canonical: df.columns[at] for canonical, _, at in reversed(known)}
    if lacking := set(required) - set(best):
        raise ValueError(f"missing required columns {sorted(lacking)}; available columns: {df.columns}")
    return df.select(*[F.col(f"`{best[c]}`").alias(c) for c in aliases if c in best])


def order_rejection(order_day: Column) -> Column:
    """Why an order row fails validation, or null when it passes."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")
    return (F.when(blank("order_id"), F.lit("missing order_id"))
            .when(blank("customer_id"), F.lit("missing customer_id"))
            .when(order_day.isNull(), F.lit("unparseable order_date"))
            .when(F.col("total_amount").isNull() | F.isnan("total_amount"), F.lit("missing total_amount")))


def validate_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with the parsed date, a rejection reason and an outcome (kept or quarantined)."""
    day = parse_date(F.col("order_date"))
    reason = order_rejection(day)
    return raw.select("*", day.alias("parsed_order_date"), reason.alias("reason"),
                      F.when(reason.isNull(), F.lit("kept")).otherwise(F.lit("quarantined")).alias("outcome"))


TYPED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount",
                       "payment_mode", "rating"]


def typed_orders(checked: DataFrame) -> DataFrame:
    """The kept rows of :func:`validate_orders` in the typed order shape."""
    return checked.where(F.col("outcome") == "kept").select(
        "order_id", "customer_id", "product_id", F.col("parsed_order_date").alias("order_date"),
        "quantity", "total_amount", "payment_mode", "rating")


def exported_orders(export: DataFrame) -> DataFrame:
    """Orders typed from one export's text columns, whichever known names they have.

    Columns that the export lacks are null, as are empty texts, numbers that
    can't be read and dates that don't name a real day as yyyy-MM-dd.
    """
    known = resolve_columns(export, ORDER_ALIASES, REQUIRED_ORDER_COLUMNS)

    def text(name: str) -> Column:
        return F.nullif(F.col(name), F.lit("")) if name in known.columns else F.lit(None).cast("string")

    return known.select(
        *[text(c).alias(c) for c in ("order_id", "customer_id", "product_id")], parse_date(text("order_date")).alias("order_date"),
        text("quantity").try_cast("decimal(38,6)").try_cast("long").alias("quantity"),
        text("total_amount").try_cast("double").alias("total_amount"), text("payment_mode").alias("payment_method"),
        text("rating").try_cast("double").alias("rating"), text("review_text").alias("review_text"))
