"""Query the batch and streaming warehouse tables by their catalog names."""

from pyspark.sql import DataFrame, SparkSession

#: Compares each date range of the batch report with the corresponding totals in every live table.
LIVE_OVERVIEW_SQL = """
WITH lines AS (
    SELECT dt, 'ods' AS layer, NULL AS amount FROM {prefix}live_ods.ods_trade_order_event
    UNION ALL
    SELECT dt, 'detail', split_total_amount FROM {prefix}live_dwd.dwd_trade_order_detail_inc
    UNION ALL
    SELECT dt, 'refund', NULL FROM {prefix}live_dwd.dwd_trade_order_refund_inc
), days AS (
    SELECT dt AS day, layer, count(*) AS lines, sum(amount) AS amount FROM lines GROUP BY ALL
), range_days AS (
    SELECT dt, recent_days, explode(sequence(dt - int(recent_days - 1), dt)) AS day
    FROM {prefix}ads.ads_trade_stats_offline
), ranges AS (
    SELECT dt, recent_days,
           sum(IF(layer = 'ods', lines, 0)) AS ods_rows,
           sum(IF(layer = 'detail', lines, 0)) AS detail_rows,
           sum(IF(layer = 'refund', lines, 0)) AS refund_rows,
           CAST(sum(amount) AS decimal(16, 2)) AS detail_gmv
    FROM range_days LEFT JOIN days USING (day)
    GROUP BY ALL
)
SELECT recent_days, ods_rows, detail_rows, refund_rows, detail_gmv,
       dws.order_total_amount AS dws_gmv,
       ads.order_total_amount AS ads_gmv,
       serving.order_total_amount AS serving_gmv,
       offline.order_total_amount AS offline_gmv,
       CASE WHEN serving.source_system IS NULL THEN 'MISSING_REALTIME'
            WHEN offline.order_total_amount = serving.order_total_amount
             AND offline.order_count = serving.order_count
             AND offline.order_user_count = serving.order_user_count
             AND offline.order_refund_count = serving.order_refund_count
             AND offline.order_refund_user_count = serving.order_refund_user_count
             AND offline.avg_order_amount = serving.avg_order_amount THEN 'PASS'
            ELSE 'FAIL' END AS compare_status
FROM {prefix}ads.ads_trade_stats_offline AS offline
JOIN ranges USING (dt, recent_days)
LEFT JOIN {prefix}live_dws.dws_trade_day_window AS dws USING (dt, recent_days)
LEFT JOIN {prefix}live_ads.ads_trade_stats_realtime AS ads USING (dt, recent_days)
LEFT JOIN {prefix}live_serving.ads_trade_stats_realtime AS serving USING (dt, recent_days)
"""


def live_overview(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Run ``LIVE_OVERVIEW_SQL`` on the current state of the tables registered with ``prefix``."""
    return spark.sql(LIVE_OVERVIEW_SQL.format(prefix=prefix))
