"""Tables stored in buckets by listing, so that jobs which join and group by listing read them without a shuffle.

Store snapshots and reviews once, with the same number of buckets, and hand ``spark.table(name)`` to any job in place
of the files. The session needs ``SESSION_CONF``: joins by listing and month then accept rows that lie together by
listing alone. A bucket is one task, so take enough buckets for the largest table; a listing that holds a large share
of all rows makes its bucket as large, and such a table is better left in plain files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SESSION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def store_by_listing(rows: DataFrame, table: str, listing: str, buckets: int) -> DataFrame:
    """Write ``rows`` as the new table ``table``, divided and sorted by the column ``listing``, and return it.

    Rows are dealt to the buckets first, so each bucket is one file. An existing table is left alone: the write fails.
    """
    rows.repartition(buckets, listing).write.bucketBy(buckets, listing).sortBy(listing).saveAsTable(table)
    return rows.sparkSession.table(table)
