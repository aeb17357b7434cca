"""Results do not depend on how the work is partitioned."""

import pytest

from marketfold.plans import bars, ingest, lookups, trades
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

SF = data_dir("odd")


@pytest.mark.parametrize("job", [trades.trades_first_arrival, trades.id_gaps, trades.build_agg_trades,
                                 lookups.trade_id_at_time, lookups.nearest_trade, lookups.trades_around_time,
                                 bars.rsi_hourly, bars.hourly_bar_update, bars.trade_vwap, ingest.depth_imbalance,
                                 ingest.funding_summary, ingest.option_daily_volume])
def test_same_result_for_any_partition_count(spark, job):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            results.append(spark_rows(job(spark, SF)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same(results[0], results[1], job.__name__)
