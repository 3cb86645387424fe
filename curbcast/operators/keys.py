"""Series keys: the pickup zone, another trip column, or a zone lookup column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbcast.operators.demand import FACT_KEY, count_hourly
from curbcast.operators.layouts import ZONE_COLUMNS, to_pickup_events
from curbcast.operators.relational import union_all
from curbcast.operators.zones import join_zone_details


@dataclass(frozen=True, eq=False)
class SeriesKey:
    """The column that identifies a series: ``name`` in the ``zones`` lookup if given, otherwise in the trips.

    Defaults to the pickup zone. Layers and stores hold any key in ``zone_id``, unchanged or cast to ``data_type``.
    """

    name: str = "zone_id"
    data_type: str | None = None
    zones: DataFrame | None = None

    @property
    def follows_zone(self) -> bool:
        """Whether the key is determined by the trip's pickup zone."""
        return self.name == "zone_id" or self.zones is not None

    def events(self, trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Convert trips to pickup events without applying the lookup. Count them, then call ``resolve``."""
        return to_pickup_events(
            trips, keep, ZONE_COLUMNS if self.follows_zone else [self.name]
        )

    def resolve(self, counts: DataFrame) -> DataFrame:
        """Set ``zone_id`` to the series key. The lookup is joined to hourly rows, which are not skewed by zone."""
        key = col("zone_id" if self.zones is None else self.name)
        df = (
            counts
            if self.zones is None
            else join_zone_details(counts, self.zones, self.name)
        )
        return df.withColumn(
            "zone_id", key.cast(self.data_type) if self.data_type else key
        ).select(counts.columns)

    def count(self, trip_dfs: Iterable[DataFrame]) -> DataFrame:
        """Aggregate trips into the hourly fact table. Zones missing from the lookup are counted under a null key."""
        return self.regroup(count_hourly(union_all(map(self.events, trip_dfs))))

    def regroup(self, fact: DataFrame) -> DataFrame:
        """Resolve the keys of hourly ``events`` counts and re-aggregate to one row per key and hour."""
        resolved = self.resolve(fact)
        if self.zones is None and resolved.dtypes == fact.dtypes:
            return fact
        return resolved.groupBy(*FACT_KEY).agg(F.sum("pickups").alias("pickups"))
