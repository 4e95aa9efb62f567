"""Read bronze files as a stream and run streaming queries with the available-now trigger."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from curbline.datasets import LOAD_KIND, RUN_ID, Dataset, build_string_schema
from curbline.models.silver import clean
from curbline.sources.bronze import list_landings, filter_unexpired_runs
from curbline.storage import files
from curbline.storage.lake import Lake
from curbline.storage.workspace import scratch_scope

LANDING_ID = "landing"

# All files from a single Spark write share the same UUID in their names.
_WRITE_ID_PATTERN = r"\Apart-\d+-([0-9a-f-]{36})"


class LandingStatus(NamedTuple):
    """Landing IDs overwritten by a later write (``replaced``) or deleted from bronze (``gone``)."""

    replaced: list[str]
    gone: list[str]


def read_typed_stream(
    lake: Lake, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned rows from a dataset's bronze folder, including their ``run_id``.

    A re-ingested run is emitted again with a different ``landing`` value.
    """
    reader = lake.spark.readStream.schema(
        build_string_schema(*dataset.columns, RUN_ID, LOAD_KIND)
    )
    # By default, Spark skips files a week older than the newest one it has seen, and can never
    # complete an interrupted batch whose run has since been re-ingested.
    reader = reader.options(maxFileAge="36500d", ignoreMissingFiles=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    write_id = regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1)
    bronze_df = reader.parquet(lake.bronze(dataset))
    tagged_df = bronze_df.withColumn(
        LANDING_ID, concat_ws(".", RUN_ID, LOAD_KIND, write_id)
    )
    return clean(
        dataset,
        filter_unexpired_runs(tagged_df, lake.bronze_folder, dataset).drop(LOAD_KIND),
    )


def get_landing_status(
    lake: Lake, dataset: Dataset, landing_ids: Iterable[str]
) -> LandingStatus:
    """Return the given landing IDs that were overwritten or deleted, based on bronze file names."""
    folders = {
        ".".join(key): folder for key, folder in list_landings(lake, dataset).items()
    }
    status = LandingStatus([], [])
    for landing_id in landing_ids:
        partition_key, _, write_id = landing_id.rpartition(".")
        if partition_key not in folders:
            status.gone.append(landing_id)
        elif not any(
            files.glob_paths(lake.spark, f"{folders[partition_key]}/*{write_id}*")
        ):
            status.replaced.append(landing_id)
    return status


def run_available_now(lake: Lake, name: str, writer: DataStreamWriter) -> None:
    """Resume the stream ``name`` from its checkpoint, process all available data, and stop."""
    writer = writer.option("checkpointLocation", lake.state(f"streams/{name}"))
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call :func:`run_available_now` with ``process_batch`` as the ``foreachBatch`` handler.

    The handler may receive the same batch twice. Its scratch tables are freed after each batch.
    """
    run_available_now(
        lake, name, stream_df.writeStream.foreachBatch(scratch_scope()(process_batch))
    )
