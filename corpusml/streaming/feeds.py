"""Read incoming files as a stream and write each micro-batch to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpusml.sources.exports import CSV_OPTIONS, conform_to_schema, is_csv, read_export
from corpusml.sources.schemas import SCHEMAS
from corpusml.sources.storage import FileSystem
from corpusml.sources.tables import Source, as_inputs, load_table_exports, spread
from corpusml.streaming.sinks import BatchTable

# Limits reprocessing after a restart, while giving every core several tasks per batch.
BATCH_BYTES_PER_CORE = 2**30

# By default Spark skips files over a week older than the newest, which often affects moved or restored files.
# The trade-off of raising the limit is that Spark must track the name of every source file.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and new Parquet or CSV files as a stream with its declared schema.

    Exports are resolved and conformed as in batch jobs. Later files must have the same columns as the first.
    """
    inputs = as_inputs(source)
    n_cores = spark.sparkContext.defaultParallelism
    options = {"maxFileAge": MAX_FILE_AGE}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    else:
        options["maxBytesPerTrigger"] = BATCH_BYTES_PER_CORE * n_cores

    def read_stream(
        path: str, schema: StructType | str, **format_options: object
    ) -> DataFrame:
        if FileSystem(spark, path).is_file(path):
            # The file stream source accepts only folders and globs, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.load(path, schema=schema, **options, **format_options)

    def read_export_stream(path: str) -> DataFrame:
        has_files = bool(spark.read.format("binaryFile").load(path).inputFiles())
        schema = (
            read_export(spark, path, table, inputs.multiline).schema
            if has_files
            else SCHEMAS[table]
        )
        if is_csv(spark, path):
            return read_stream(
                path, schema, format="csv", multiLine=inputs.multiline, **CSV_OPTIONS
            )
        return read_stream(path, schema, format="parquet")

    export_df = load_table_exports(inputs, table, read_export_stream)
    if export_df is None:
        return read_stream(inputs.path(table), SCHEMAS[table], format="parquet")
    return conform_to_schema(export_df, table)


def feed_into(
    table: BatchTable,
    feed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    follow: bool,
) -> DataFrame:
    """Transform and commit each micro-batch, and return the table once all available data is processed.

    With ``follow``, keep waiting for new files until the query is stopped. The checkpoint is stored
    in the table's folder, so a rerun on the same table resumes where it left off.

    Running totals are stored in the table rather than in streaming state. No watermark is needed
    to bound that state, so late data is never dropped.
    """
    writer = feed.writeStream.option(
        "checkpointLocation", f"{table.path}/_progress"
    ).foreachBatch(
        lambda batch_df, batch_id: table.commit(transform(spread(batch_df)), batch_id)
    )
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
