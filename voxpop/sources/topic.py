"""The comment topic as a stream: Kafka when a broker is given, else a record folder.

A record folder holds Parquet files with the Kafka source's seven columns.
It is what the offline publisher writes, and what a stored topic table is
landed into for a replay.  Every file holds at most ``records_per_file``
records, so capping files per trigger caps records per micro-batch the way
``maxOffsetsPerTrigger`` does for Kafka.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.schemas import TOPIC_RECORD

DEFAULT_TOPIC = "video-comments"
MAX_RECORDS_PER_TRIGGER = 100_000
RECORDS_PER_FILE = 10_000
FILES_PER_TASK = 10


def topic_stream(spark: SparkSession, record_folder: str | None = None, *, bootstrap_servers: str | None = None,
                 topic: str = DEFAULT_TOPIC, max_records_per_trigger: int = MAX_RECORDS_PER_TRIGGER,
                 records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Read the topic from its earliest record, at most ``max_records_per_trigger`` per micro-batch."""
    if bootstrap_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("maxOffsetsPerTrigger", max_records_per_trigger)
                .load()
                .select(*[f.name for f in TOPIC_RECORD.fields]))
    if record_folder is None:
        raise ValueError("give either bootstrap_servers or record_folder")
    files = max(1, max_records_per_trigger // records_per_file)
    return (spark.readStream.schema(TOPIC_RECORD)
            .option("maxFilesPerTrigger", files)
            .parquet(record_folder))


def _set_file_order(spark: SparkSession, folder: str) -> None:
    """Give the data files increasing modification times in name order, so a replay keeps that order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((s.getPath().toString() for s in fs.listStatus(path)
                    if s.getPath().getName().endswith(".parquet")))
    base = int(time.time() * 1000) - len(names) * 1000
    for i, name in enumerate(names):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(name), base + i * 1000, -1)


def land_in_order(rows: DataFrame, folder: str, order: tuple[str, ...], rows_per_file: int = RECORDS_PER_FILE) -> str:
    """Write rows into files that a stream then reads in the given order.

    A task writes many files, so that nearly all of them are full: the fewer the
    files, the fewer micro-batches read them.
    """
    tasks = max(1, math.ceil(rows.count() / (FILES_PER_TASK * rows_per_file)))
    (rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(folder))
    _set_file_order(spark=rows.sparkSession, folder=folder)
    return folder


def land_records(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write stored topic records into a record folder in delivery order, for a replay."""
    return land_in_order(records.select(*[f.name for f in TOPIC_RECORD.fields]), folder, ("timestamp", "partition", "offset"), records_per_file)


def publish(records: DataFrame, *, record_folder: str | None = None, bootstrap_servers: str | None = None,
            topic: str = DEFAULT_TOPIC, records_per_file: int = RECORDS_PER_FILE, mode: str = "append") -> None:
    """Publish (key, value) records to the topic, or write them to a record folder offline."""
    if bootstrap_servers:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    if record_folder is None:
        raise ValueError("give either bootstrap_servers or record_folder")
    offline = records.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))
    offline.write.mode(mode).option("maxRecordsPerFile", records_per_file).parquet(record_folder)


def read_record_folder(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD).parquet(folder)
