"""One refresh of the derived tables over a folder of landed tables.

:class:`Run` reads each landed table once, builds the shared stages on demand and
publishes the ones that many consumers read (staging, daily) into the run's own folder,
so later stages read files instead of recomputing the raw aggregation.  A report that reads
a stage once takes a run with ``store=False``: its stages stay inside the report's plan,
where Catalyst can prune columns and push filters through them.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import dimension as dim_ops
from airshed.operators import insights, rollup, staging, summary
from airshed.presets import DEFAULT_NETWORK, DEFAULT_TODAY, Network
from airshed.sources import tables
from airshed.sources.storage import new_run_dir, replace_table


class Run:
    """Lazily built stages of one refresh; ``out`` is a fresh folder on shared storage."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        out: str | None = None,
        network: Network = DEFAULT_NETWORK,
        today: date = DEFAULT_TODAY,
        air: DataFrame | None = None,
        weather: DataFrame | None = None,
        stations: DataFrame | None = None,
        job: str = "refresh",
        store: bool = True,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out or new_run_dir(spark, job)
        self.network = network
        self.today = today
        self.store = store
        self._air, self._weather, self._stations = air, weather, stations

    # --- landed tables -----------------------------------------------------------

    @cached_property
    def air(self) -> DataFrame:
        return self._air if self._air is not None else tables.air_readings(self.spark, self.data_dir)

    @cached_property
    def weather(self) -> DataFrame:
        return self._weather if self._weather is not None else tables.weather_readings(self.spark, self.data_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return self._stations if self._stations is not None else tables.stations(self.spark, self.data_dir)

    @cached_property
    def payloads(self) -> DataFrame:
        return tables.payloads(self.spark, self.data_dir)

    @cached_property
    def readings(self) -> DataFrame:
        return tables.readings_by_source(self.air, self.weather)

    # --- shared stages ------------------------------------------------------------

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, self.table(name)) if self.store else df

    @cached_property
    def dimension(self) -> DataFrame:
        return dim_ops.station_dimension(self.stations)

    @cached_property
    def staged(self) -> DataFrame:
        return self.publish(staging.hourly_staging(self.air, self.weather, self.network), "hourly_staging")

    @cached_property
    def daily(self) -> DataFrame:
        return self.publish(rollup.daily_rollup(self.staged, self.network), "daily_rollup")

    @cached_property
    def summary(self) -> DataFrame:
        return self.publish(summary.entity_summary(self.daily, self.dimension), "entity_summary")

    @cached_property
    def contrast(self) -> DataFrame:
        return self.publish(insights.weekday_weekend_contrast(self.daily), "weekday_weekend_contrast")

    @cached_property
    def episodes(self) -> DataFrame:
        return self.publish(insights.episode_days(self.daily), "episode_days")

    @cached_property
    def expected_stations(self):
        """Default expected station count: fetched rows of the valid dimension (a scalar)."""
        return dim_ops.fetched_station_count(self.dimension).scalar()
