"""Retention policy for bronze runs."""

from datetime import datetime, timedelta

from curbline.datasets import DATASETS
from curbline.functions import clock
from curbline.sources.bronze import (
    Landing,
    advance_retention_cutoff,
    get_incremental_chain,
    list_landings,
)
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake

RETENTION_DAYS = 30


def expire_runs(
    lake: Lake, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> dict[str, list[str]]:
    """Expire runs started over ``retention_days`` before ``as_of``; return their IDs by dataset.

    Jobs stop reading expired runs immediately, their catalog partitions are dropped, and their
    directories are released (see :meth:`Lake.release`). Only directory names are read, and other
    runs are unaffected. A backfill and its daily loads never expire until a new one supersedes them.
    """
    if retention_days < 0:
        raise ValueError("the number of days to keep cannot be negative")
    cutoff = clock.make_run_id(as_of - timedelta(days=retention_days))
    advance_retention_cutoff(lake, cutoff)
    catalog = Catalog(lake)
    expired_runs = {}
    for dataset in DATASETS:
        landing_paths = list_landings(lake, dataset)
        protected = set(get_incremental_chain(landing_paths))
        expired_landings = [
            landing
            for landing in landing_paths
            if landing.run_id < cutoff and landing not in protected
        ]
        if catalog.has(dataset.name):
            catalog.drop_partitions(
                dataset.name, map(Landing._asdict, expired_landings)
            )
        for landing in expired_landings:
            lake.release(landing_paths[landing])
        expired_runs[dataset.name] = sorted(
            {landing.run_id for landing in expired_landings}
        )
    return expired_runs
