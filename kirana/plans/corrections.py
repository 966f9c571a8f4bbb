"""Jobs that put right what the sale-event log and its consumers left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import corrections
from kirana.plans.events import COMMITTED_SQL, KEPT_EVENTS_SQL, number_field, string_field
from kirana.session import run_dir
from kirana.sources.files import write_json
from kirana.sources.tables import read_tables


def repair_audit_trail(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The audit trail without lines written twice and with lost ones restored from the log.

    The repaired trail goes to ``audit_trail`` in the new folder
    ``output_dir``, beside a ``report`` of the lines kept, dropped and
    restored; the old trail stays unchanged.
    """
    log, commits, trail = read_tables(spark, tables_dir, "sale_event_log", "consumer_commits", "audit_trail")
    out = output_dir or run_dir(spark, "audit-trail")
    repaired = corrections.repair_trail(log, commits, trail)
    repaired.write.parquet(f"{out}/audit_trail")
    written = spark.read.schema(repaired.schema).parquet(f"{out}/audit_trail")
    before = trail.agg(F.count(F.lit(1))).scalar()
    kept, restored = F.count_if(~F.col("restored")), F.count_if(F.col("restored"))
    write_json(written.agg(kept.alias("kept"), restored.alias("restored")).select("kept", (before - F.col("kept")).alias("dropped"), "restored"),
               f"{out}/report")
    return written.select("line_no", "event_id", "order_id", "customer_id", "total_amount", "restored")


def net_revenue_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of logged, repeated, superseded, cancelled, returned and net revenue."""
    return corrections.net_revenue_statement(read_tables(spark, tables_dir, "sale_event_log")[0])


# Reference SQL (DuckDB dialect) of the jobs above, used by the test suite.

REPAIR_AUDIT_TRAIL_SQL = f"""
WITH kept AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) = 1),
lost AS (SELECT k.*, {string_field('Order_ID')} AS ordered, {string_field('Customer_ID')} AS customer
         FROM ({KEPT_EVENTS_SQL}) k JOIN ({COMMITTED_SQL}) c ON c.shard = k.shard AND c.consumer_group = 'audit-writer'
         WHERE k."offset" < c.committed_offset AND k.event_id NOT IN (SELECT event_id FROM audit_trail))
SELECT line_no, event_id, order_id, customer_id, total_amount, false AS restored FROM kept
UNION ALL
SELECT (SELECT coalesce(max(line_no) + 1, 0) FROM audit_trail) + row_number() OVER (ORDER BY shard, "offset") - 1,
       event_id, ordered, customer, total_amount, true FROM lost
"""

NET_REVENUE_STATEMENT_SQL = f"""
WITH r AS (SELECT shard, "offset", payload, {string_field('Order_ID')} AS order_id, {string_field('Order_Status')} AS status,
                  CAST(coalesce({number_field('Total_Amount')}, 0) AS DECIMAL(28,10)) AS amount,
                  CAST(date_trunc('month', try_strptime({string_field('event_time')}, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS order_month
           FROM sale_event_log),
v AS (SELECT *, row_number() OVER (PARTITION BY order_id, payload ORDER BY shard, "offset") AS copy,
             min(struct_pack(s := shard, o := "offset")) OVER (PARTITION BY order_id, payload) AS place FROM r WHERE order_id IS NOT NULL),
p AS (SELECT *, CASE WHEN copy > 1 THEN 'repeated' WHEN place < max(place) OVER (PARTITION BY order_id) THEN 'superseded'
                     WHEN status = 'Cancelled' THEN 'cancelled' WHEN status = 'Returned' THEN 'returned' ELSE 'net' END AS part FROM v)
SELECT order_month, sum(amount)::DOUBLE AS logged,
       {", ".join(f"coalesce(sum(amount) FILTER (part = '{p}'), 0)::DOUBLE AS {p}" for p in corrections.STATEMENT_PARTS)}
FROM p GROUP BY order_month
"""
