"""Filter DataFrame rows by id."""

from pyspark.sql import DataFrame

from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import stored


def exclude_ids(df: DataFrame, id_column: str, excluded: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `excluded`, using a null-safe anti join.

    The ids are materialized first so their size is known, and `df` is shuffled only if they are too large to broadcast.
    """
    ids = stored(excluded.select(id_column).distinct())
    return df.join(
        broadcast_if_small(ids), df[id_column].eqNullSafe(ids[id_column]), "left_anti"
    )
