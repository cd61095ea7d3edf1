"""Staging models that map each source to the warehouse's column names and types and add a surrogate key.

They are defined as SQL strings so that they can be published as catalog views.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from cabrank.functions.trips import to_decimal_sql, payment_description_sql, trip_id_sql
from cabrank.schemas import SOURCE_TABLES

TEST_RUN_ROWS = 100
FHV_YEAR = 2019


@dataclass(frozen=True)
class CabService:
    """Configuration for a cab service: its label, source table, timestamp column prefix and trip type."""

    label: str
    source: str
    meter: str
    trip_type_sql: str

    @property
    def pickup_time(self) -> str:
        return f"{self.meter}_pickup_datetime"

    @property
    def trip_key(self) -> tuple[str, str]:
        """The trip's natural key. Pickup time is first because a high-cardinality leading column sorts faster."""
        return self.pickup_time, "vendorid"

    def staged_columns(self) -> list[str]:
        """Return the SELECT expressions that map a source row to the staging schema."""

        def cast_to_decimal(*column_names: str) -> list[str]:
            return [f"{to_decimal_sql(name)} AS {name}" for name in column_names]

        return [
            f"{trip_id_sql('vendorid', self.pickup_time)} AS tripid",
            "vendorid",
            "ratecodeid",
            "pulocationid AS pickup_locationid",
            "dolocationid AS dropoff_locationid",
            f"{self.pickup_time} AS pickup_datetime",
            f"{self.meter}_dropoff_datetime AS dropoff_datetime",
            "store_and_fwd_flag",
            "passenger_count",
            *cast_to_decimal("trip_distance"),
            f"{self.trip_type_sql} AS trip_type",
            *cast_to_decimal(
                "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"
            ),
            *cast_to_decimal("improvement_surcharge", "total_amount"),
            "payment_type",
            f"{payment_description_sql('payment_type')} AS payment_type_description",
            *cast_to_decimal("congestion_surcharge"),
        ]

    def staging_sql(self, table: str, prefer: Sequence[str] = ()) -> str:
        """Return staging SQL that deduplicates `table` by trip key. Rows with a null vendor have no key and are dropped.

        Keeps the first row ordered by `prefer` and then by all non-key columns, so the result doesn't depend on
        input order. Spark also applies the rank limit before the shuffle, which limits skew from heavily duplicated keys.
        """
        tiebreakers = (
            f"{name} NULLS LAST"
            for name in SOURCE_TABLES[self.source]
            if name not in self.trip_key
        )
        order_by = ", ".join((*prefer, *tiebreakers))
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.trip_key)} ORDER BY {order_by})"
        ranked_sql = f"SELECT *, {row_number_sql} AS copy_number FROM {table} WHERE vendorid IS NOT NULL"
        return f"SELECT {', '.join(self.staged_columns())} FROM ({ranked_sql}) WHERE copy_number = 1"


GREEN_CABS = CabService("Green", "green_trips", "lpep", trip_type_sql="trip_type")
# Yellow cabs can only be hailed in the street, which is trip type 1.
YELLOW_CABS = CabService("Yellow", "yellow_trips", "tpep", trip_type_sql="1")
CAB_SERVICES = (GREEN_CABS, YELLOW_CABS)


def fhv_staging_sql(table: str, year: int = FHV_YEAR) -> str:
    """Return staging SQL for one year of for-hire trips.

    Rows are not deduplicated because a base often dispatches several trips with the same pickup second.
    """
    return f"""
        SELECT {trip_id_sql("dispatching_base_num", "pickup_datetime")} AS tripid,
               dispatching_base_num AS tlc_license,
               pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
               pickup_datetime, dropoff_datetime, sr_flag AS shared_flag
        FROM {table}
        WHERE dispatching_base_num IS NOT NULL
          AND pickup_datetime >= TIMESTAMP_NTZ '{year}-01-01'
          AND pickup_datetime < TIMESTAMP_NTZ '{year + 1}-01-01'"""
