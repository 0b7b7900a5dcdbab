"""Archive expired monthly partitions of the raw table. The vault and marts retain full history."""

from datetime import datetime

from pyspark.sql.functions import lit

from strongroom.ingest.raw import move_rows
from strongroom.plans.refresh import catch_up_checkpoint_path
from strongroom.sources.table import BatchTable
from strongroom.sources.warehouse import Warehouse


def archive_expired_months(
    warehouse: Warehouse, raw: BatchTable, archive: BatchTable, cutoff: datetime
) -> None:
    """Archive each load month that ended by `cutoff` and has been fully processed by `catch_up`.

    Idempotent: rerun it to finish an interrupted run.
    """
    expired = raw.closed_folders(cutoff)
    unprocessed_df, _ = raw.news(catch_up_checkpoint_path(warehouse))
    pending = set(raw.folders_holding(unprocessed_df))
    move_rows(
        raw, archive, [folder for folder in expired if folder not in pending], lit(True)
    )
