"""Base class for streaming jobs, and a helper that replays stored tables as streams."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.session import run_in_parallel
from starcast.sources.dataset import SCHEMAS, Dataset
from starcast.storage.files import Location
from starcast.storage.scratch import create_scratch_folder

MAX_BATCH_BYTES = 64 * 2**30


class StreamingJob(ABC):
    """A job that consumes one stream per table in `inputs` and stores its result under `root`."""

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input streams, regardless of their source."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches committed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume with trigger interval `every`, such as '1 minute', or else run until caught up.

        The checkpoint is stored with the output, because neither is valid without the other.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return writer.trigger(**trigger).start()

    def watch(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming the Parquet files that arrive anywhere under `<input_dir>/<table>`."""
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
        streams = (
            self.spark.readStream.load(
                f"{input_dir}/{table}", "parquet", SCHEMAS[table], **options
            )
            for table in self.inputs
        )
        return self.start(*streams, every=every)


def replay(dataset: Dataset, job: StreamingJob, portions: int = 3) -> DataFrame:
    """Replay the dataset's tables through a new job and return its result.

    All rows are split into `portions` chunks without preserving order. After each chunk arrives,
    the job resumes from its checkpoint and stops once it has processed all available data.
    """
    input_dir = Location(job.spark, create_scratch_folder(job.spark, "inbox"))

    def stage_chunks(table: str) -> None:
        chunk_id = monotonically_increasing_id() % portions
        chunked_df = dataset.table(table).withColumn("portion", chunk_id)
        chunked_df.write.partitionBy("portion").parquet(f"{input_dir}/waiting/{table}")
        (input_dir / table).make_folder()

    run_in_parallel(job.spark, *(partial(stage_chunks, table) for table in job.inputs))
    for chunk_id in range(portions):
        for table in job.inputs:
            staged_chunk = input_dir / f"waiting/{table}/portion={chunk_id}"
            if staged_chunk.exists():
                staged_chunk.move_to(input_dir / f"{table}/{chunk_id}")
        job.watch(str(input_dir)).awaitTermination()
    return job.read()
