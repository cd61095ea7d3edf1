"""Incremental models, updated with each load instead of being fully rebuilt.

Both tables are partitioned by pickup month. The pickup time is part of a trip's key, so a trip never
changes partition and a run reads only the months present in its loads. The timestamp of the last applied
load is stored as a watermark in the table properties. The watermark is updated after the data is written,
and applying a load is idempotent, so an interrupted run can safely be retried.
"""

import datetime as dt
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, struct

from cabrank.operators.conform import union_with_label, normalize_timestamp_names
from cabrank.operators.dedup import first_per_key, semi_join, anti_join
from cabrank.operators.loads import filter_by_load_time
from cabrank.operators.tally import WriteMetrics
from cabrank.plans.models.core import FACT_KEY, FACT_LAYOUT, TRIP_KEY, trip_facts
from cabrank.plans.models.staging import CAB_SERVICES, YELLOW_CABS
from cabrank.schemas import LOADED_AT
from cabrank.sources.layout import Layout, Partitioning
from cabrank.sources.tables import Table

log = logging.getLogger(__name__)

APPLIED_UNTIL = "cabrank.applied_until"
MAX_BROADCAST_KEYS = 500_000
YELLOW_LAYOUT = Layout(Partitioning("pickup_month", YELLOW_CABS.pickup_time, "month"))


class _Backlog(NamedTuple):
    rows_per_partition: dict[str, int]
    last_load: dt.datetime | None

    @property
    def partitions(self) -> list[str]:
        return list(self.rows_per_partition)


def _filter_unapplied_loads(
    source: DataFrame, table: Table, until: dt.datetime | None
) -> DataFrame:
    watermark = table.properties().get(APPLIED_UNTIL)
    after = dt.datetime.fromisoformat(watermark) if watermark else None
    return filter_by_load_time(source, after, until).filter(col("vendorid").isNotNull())


def _summarize_backlog(rows: DataFrame, table: Table) -> _Backlog:
    stats = table.aggregate_by_partition(
        rows, struct(count("*").alias("size"), F.max(LOADED_AT).alias("last"))
    )
    last_load = max((partition.last for partition in stats.values()), default=None)
    return _Backlog(
        {name: partition.size for name, partition in stats.items()}, last_load
    )


def append_new_trips(
    source: DataFrame, table_name: str, until: dt.datetime | None = None
) -> int:
    """Append new yellow trips from the loads up to `until` and return the number of rows appended.

    Trips are deduplicated by key, keeping the earliest loaded record. Existing rows are never updated.
    """
    table = Table.open(source.sparkSession, table_name, YELLOW_LAYOUT)
    table.create_if_absent(like=source)
    pending_df = _filter_unapplied_loads(source, table, until)
    backlog = _summarize_backlog(pending_df, table)
    appended_count = 0
    if backlog.last_load:
        key = YELLOW_CABS.trip_key
        deduped_df = first_per_key(pending_df, key, prefer=[asc(LOADED_AT)])
        metrics = WriteMetrics(
            anti_join(deduped_df, table.read_partitions(backlog.partitions), key),
            rows=count("*"),
        )
        table.add_partitions(backlog.partitions)
        table.append(metrics.rows)
        appended_count = metrics.result()["rows"]
        table.set_property(APPLIED_UNTIL, backlog.last_load.isoformat())
    log.info("appended %d trips to %s", appended_count, table_name)
    return appended_count


def _build_latest_facts(
    sources: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    staged_dfs = [
        first_per_key(
            sources[service.label], service.trip_key, prefer=[desc(LOADED_AT)]
        ).selectExpr(*service.staged_columns(), LOADED_AT)
        for service in CAB_SERVICES
    ]
    return trip_facts(*staged_dfs, zones)


def _merge_facts(
    table: Table, backlog: _Backlog, keys: DataFrame, facts: DataFrame
) -> list[str]:
    """Replace the existing rows that match `keys` with `facts` and return the rewritten partitions.

    Only partitions with a matching row are rewritten; facts for the others are appended. Most of a load falls in
    a new month. The late-arriving keys are usually few enough to broadcast, which avoids shuffling existing rows.
    """
    overlapping_partitions = set(table.partitions()) & set(backlog.partitions)
    changed_partitions = []
    if overlapping_partitions:
        late_keys = (
            table.in_partitions(keys, overlapping_partitions)
            .select(*FACT_KEY)
            .distinct()
        )
        late_row_count = sum(
            backlog.rows_per_partition[name] for name in overlapping_partitions
        )
        can_broadcast = (
            late_row_count <= MAX_BROADCAST_KEYS
            or late_keys.count() <= MAX_BROADCAST_KEYS
        )
        late_keys = broadcast(late_keys) if can_broadcast else late_keys
        outdated_df = semi_join(
            table.read_partitions(overlapping_partitions), late_keys, FACT_KEY
        )
        changed_partitions = list(table.aggregate_by_partition(outdated_df, count("*")))
        unchanged_df = anti_join(
            table.read_partitions(changed_partitions), late_keys, FACT_KEY
        )
        upserts_df = table.in_partitions(facts, changed_partitions)
        if can_broadcast:
            table.replace_partitions(changed_partitions, unchanged_df, upserts_df)
        else:
            table.replace_partitions(
                changed_partitions,
                unchanged_df.limit(0),
                upserts_df.unionByName(unchanged_df),
            )
    if append_partitions := set(backlog.partitions) - set(changed_partitions):
        table.add_partitions(append_partitions)
        table.append(table.in_partitions(facts, append_partitions))
    return changed_partitions


def merge_trip_facts(
    sources: Mapping[str, DataFrame],
    zones: DataFrame,
    table_name: str,
    until: dt.datetime | None = None,
) -> list[str]:
    """Merge the raw 'Green' and 'Yellow' trips from the loads up to `until` into the fact table.

    The latest record for each trip is upserted. If the trip no longer runs between known zones, its
    existing row is deleted instead. Returns the partitions that were rewritten.
    """
    table = Table.open(zones.sparkSession, table_name, FACT_LAYOUT)
    if not table.exists():
        table.create_if_absent(like=_build_latest_facts(sources, zones))
    pending_dfs = {
        label: _filter_unapplied_loads(source, table, until)
        for label, source in sources.items()
    }
    keys = union_with_label(
        {
            label: normalize_timestamp_names(df).select(*TRIP_KEY, LOADED_AT)
            for label, df in pending_dfs.items()
        },
        "service_type",
    )
    backlog = _summarize_backlog(keys, table)
    rewritten = []
    if backlog.last_load:
        rewritten = _merge_facts(
            table, backlog, keys, _build_latest_facts(pending_dfs, zones)
        )
        table.set_property(APPLIED_UNTIL, backlog.last_load.isoformat())
    log.info(
        "merged loads into %d partitions of %s, rewriting %d",
        len(backlog.partitions),
        table_name,
        len(rewritten),
    )
    return rewritten
