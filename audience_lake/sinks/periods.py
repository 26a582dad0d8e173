"""Datasets with one partition per period (month, chunk), and a ledger of what each run landed.

A partitioned overwrite replaces the periods that have rows, but it can't replace a period by nothing.
The ledger records the rows of every period that a run handled, after the data, so a reader leaves out
periods that are empty by now, and a later run sees what is still to be done.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audience_lake.sinks.writers import observed, overwrite_periods
from audience_lake.sources.tables import read_lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodTable:
    """Rows under ``data``, partitioned by ``column``, and the ledger under ``ledger``."""

    data: str
    ledger: str
    column: str
    fmt: str = "parquet"

    def runs(self, spark: SparkSession) -> DataFrame:
        """The ledger: ``run_at``, the period, its ``rows`` and ``status`` (``ok``, ``empty`` or ``failed``)."""
        return read_lake(spark, [self.ledger], f"run_at timestamp, `{self.column}` string, rows bigint, status string")

    def read(self, spark: SparkSession, ddl: str) -> DataFrame:
        """Rows of every period as its last successful run left it. ``ddl`` declares all columns."""
        newest = self.runs(spark).where("status <> 'failed'").groupBy(self.column).agg(F.max_by("status", "run_at").alias("status"))
        emptied = [row[0] for row in newest.where("status = 'empty'").collect()]  # a row per period at most
        rows = read_lake(spark, [self.data], ddl, fmt=self.fmt)
        return rows.filter(~F.col(self.column).isin(emptied)) if emptied else rows

    def _write(self, rows: DataFrame, periods: list[str]) -> dict[str, int]:
        seen = Observation()
        counted = rows.observe(seen, *[F.count_if(F.col(self.column) == period).alias(period) for period in periods])
        overwrite_periods(counted, self.data, [self.column], fmt=self.fmt)
        return observed(seen, *periods)

    def land(self, spark: SparkSession, periods: list[str], rows: Callable[[list[str]], DataFrame], run_at: dt.datetime,
             attempts: int = 5, retry_wait_sec: float = 60.0) -> list[tuple[str, int | None, str]]:
        """Replace ``periods`` by their ``rows``; returns each period with its row count and status.

        All periods go out in one write. If it fails, each is written alone, in up to ``attempts``
        tries; one that still fails is logged, keeps the rows it had and doesn't stop the others. A
        period without rows writes no data.
        """
        counts: dict[str, int | None] = {}
        try:
            counts = self._write(rows(periods), periods) if periods else {}
        except Exception as err:
            log.error("writing %s periods at once failed (%s); writing them one by one", len(periods), err)
            for period in periods:
                for attempt in range(1, attempts + 1):
                    try:
                        counts |= self._write(rows([period]), [period])
                        break
                    except Exception as one_err:
                        log.error("%s %s, try %s of %s: %s", self.column, period, attempt, attempts, one_err)
                        time.sleep(retry_wait_sec if attempt < attempts else 0)
        landed = [(period, counts.get(period), "failed" if counts.get(period) is None else "ok" if counts[period] else "empty")
                  for period in periods]
        if landed:
            spark.createDataFrame([(run_at, *row) for row in landed], self.runs(spark).schema).coalesce(1).write.mode("append").parquet(self.ledger)
        return landed
