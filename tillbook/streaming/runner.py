"""Streaming table reads and exactly-once micro-batch processing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from os.path import commonprefix
from threading import Event, Lock
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import temporary_settings
from tillbook.sources import files
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import resolve_output_folder, scratch_scope

# State grows with the data, so RocksDB keeps it on disk and each batch uploads only a changelog.
# Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "100000d"

# How often a polling stream checks for a new version of its input dataset.
_MONITOR_INTERVAL_SECONDS = 2

ApplyBatch = Callable[[DataFrame, Draft], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    By default a batch reads all available files and the stream stops when none remain. With a
    ``poll_interval`` such as ``"1 minute"`` it runs until stopped. In order-dependent streams, each
    task processes ``2**chunk_bits`` consecutive ``seq`` values, so increase ``chunk_bits`` for
    sparse feeds.
    """

    max_files_per_batch: int | None = None
    poll_interval: str | None = None
    chunk_bits: int = 18


class StreamJob:
    """A streaming job with its input dataset, output directory and trigger settings."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self.name = name
        self.spark = spark
        self.pace = pace
        self.shop = Dataset.open(spark, data_dir)
        self._output_dir = str(resolve_output_folder(spark, output_dir))
        self._empty_tables: Mapping[str, str] = {}
        self._streamed: set[str] = set()

    def output(self) -> Dataset:
        return Dataset.published(self.spark, self._output_dir)

    def read(self, name: str, paced: bool = True) -> DataFrame:
        """Stream a table with its declared schema, from the same files that batch readers see.

        Spark tracks processed files, so it reads only the new folder after an append and the whole
        table after a rewrite. If ``paced`` is false, the per-batch file limit is ignored.
        """
        reader = self.spark.readStream.schema(self.shop.tables[name].schema)
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if paced and self.pace.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.max_files_per_batch)
        self._streamed.add(name)

        # Spark needs a glob if the inbox is a single file or doesn't exist yet.
        inbox = self.shop.inbox(name)
        root = f"{self.shop.root}/"
        df = reader.parquet(
            inbox if files.is_folder(self.spark, inbox) else _paths_to_glob([inbox])
        )
        if ingested_files := self.shop.absorbed_files(name):
            df = df.filter(~F.col("_metadata.file_name").isin(*ingested_files))
        # Always add two sources: a checkpoint requires a fixed source count, and inherited folders
        # may be on a different file system.
        for is_under_root in (True, False):
            folders = [
                folder
                for folder in self._stored_folders(name)
                if folder.startswith(root) == is_under_root
            ]
            df = df.union(
                reader.parquet(_paths_to_glob(folders or [f"{root}{name}/none"]))
            )
        return df

    def start_output(
        self,
        table_schemas: Mapping[str, str],
        prepare: Callable[[Draft], object] | None = None,
    ) -> None:
        """Publish the initial output version on the first run."""
        self._empty_tables, output = table_schemas, self.output()
        stream_id = f"{self.name} over {self.shop.root}"
        if output.version == 0:
            draft = self._emptied(output.draft(output.root))
            if prepare:
                prepare(draft)
            draft.publish(stream=stream_id, generation=0, batch_id=-1)
        elif output.notes.get("stream") != stream_id:
            # Spark tracks files by path, so the same data at another path would be counted twice.
            raise ValueError(f"{output.root} wasn't written by {stream_id}")

    def fixed(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a setting the state depends on, computed once and persisted per checkpoint."""
        output = self.output()
        if name not in (settings := output.notes.get("choices", {})):
            output = output.draft(output.root).publish(
                choices=settings | {name: compute_value()}
            )
        return output.notes["choices"][name]

    def run(
        self,
        build_stream: Callable[[], DataFrame],
        apply_batch: ApplyBatch,
        output_mode: str = "append",
        mirrored: Sequence[str] = (),
    ) -> Dataset:
        """Call ``apply_batch`` with each micro-batch and an output draft; return the final output.

        The batch id is published with the batch's changes, which makes retries after a failure
        idempotent. A polling stream is rebuilt whenever a job publishes different folders for its
        source tables. Rewriting a ``mirrored`` table may update or delete rows, so the stream then
        restarts from a new checkpoint and its first batch overwrites the output.
        """
        while True:
            self._follow(mirrored)
            publish_lock, restart_event = Lock(), Event()
            with scratch_scope():
                query = self._start(
                    build_stream(),
                    apply_batch,
                    output_mode,
                    publish_lock,
                    restart_event,
                )
                if not self._sources_move_during(query):
                    return self.output()
                with publish_lock:
                    restart_event.set()
                query.stop()

    def at_rest(self, batch_df: DataFrame) -> Dataset:
        """Return the current snapshot of the shop dataset for joining to a micro-batch."""
        return Dataset.open(batch_df.sparkSession, self.shop.root)

    def _start(
        self,
        stream_df: DataFrame,
        apply_batch: ApplyBatch,
        output_mode: str,
        publish_lock: Lock,
        restart_event: Event,
    ) -> StreamingQuery:
        latest_output = self.output()

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal latest_output
            output = Dataset.published(
                batch_df.sparkSession, latest_output.root, latest_output.version
            )
            if batch_id < output.notes["batch_id"]:
                raise RuntimeError(
                    f"the stream checkpoint in {output.root} is behind its tables"
                )
            if batch_id == output.notes["batch_id"]:
                # Already published, but Spark saves a batch's state only once its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            draft = output.draft(output.root)
            if batch_id == 0 and output.notes["generation"] > 0:
                self._emptied(draft)
            # Stateful streams disable adaptive query execution, but joins within the batch need it.
            aqe_settings = {"spark.sql.adaptive.enabled": "true"}
            with temporary_settings(
                batch_df.sparkSession, aqe_settings
            ), scratch_scope():
                apply_batch(batch_df, draft)
            with publish_lock:
                if restart_event.is_set():
                    raise InterruptedError("the stream is being restarted")
                latest_output = draft.publish(batch_id=batch_id)

        interval = self.pace.poll_interval
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", _checkpoint_path(latest_output))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in _STATE_SETTINGS.items()
        }
        with temporary_settings(self.spark, settings):
            return writer.start()

    def _sources_move_during(self, query: StreamingQuery) -> bool:
        """Block until a polling query's sources change (``True``) or the query ends (``False``)."""
        initial_sources = self._sources(sorted(self._streamed))
        while not query.awaitTermination(_MONITOR_INTERVAL_SECONDS):
            # Let one batch finish first so that frequent source changes can't starve the stream.
            if (
                self.pace.poll_interval
                and query.lastProgress
                and not self.shop.is_latest()
            ):
                self.shop = Dataset.open(self.spark, self.shop.root)
                if self._sources(sorted(self._streamed)) != initial_sources:
                    return True
        return False

    def _follow(self, mirrored: Sequence[str]) -> None:
        """Record the mirrored tables' locations and start a new generation if any was rewritten."""
        output = self.output()
        current_sources = self._sources(mirrored)
        if current_sources == (previous_sources := output.notes.get("sources", {})):
            return
        draft = output.draft(output.root)
        if any(
            previous["absorbed"] != current_sources[name]["absorbed"]
            or not set(previous["folders"]) <= set(current_sources[name]["folders"])
            for name, previous in previous_sources.items()
        ):
            draft.notes.update(
                generation=output.notes["generation"] + 1, batch_id=-1, choices={}
            )
            if not any(self.shop.tables[name].folders for name in mirrored):
                self._emptied(draft)
        draft.publish(sources=current_sources)

    def _sources(self, table_names: Sequence[str]) -> dict[str, dict]:
        def hash_ingested_file_names(name: str) -> str:
            return sha256("/".join(self.shop.absorbed_files(name)).encode()).hexdigest()

        return {
            n: {
                "folders": self._stored_folders(n),
                "absorbed": hash_ingested_file_names(n),
            }
            for n in table_names
        }

    def _stored_folders(self, name: str) -> list[str]:
        inbox = self.shop.inbox(name)
        return [
            folder
            for folder in self.shop.tables[name].folders
            if not folder.startswith(inbox)
        ]

    def _emptied(self, draft: Draft) -> Draft:
        for name, schema_ddl in self._empty_tables.items():
            draft.clear(name, StructType.fromDDL(schema_ddl))
        return draft


def read_state(output: Dataset, operator_name: str, **options: str) -> DataFrame | None:
    """Return an operator's state as of the last committed batch, or ``None`` if there is none."""
    spark = output.spark
    checkpoint = _checkpoint_path(output)
    if not files.get_last_matching_name(spark, f"{checkpoint}/commits/[0-9]*"):
        return None
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator_id = (
        operators.filter(F.col("operatorName") == operator_name).first().operatorId
    )
    return spark.read.load(checkpoint, "statestore", operatorId=operator_id, **options)


def _checkpoint_path(output: Dataset) -> str:
    return f"{output.root}/_stream/{output.notes['generation']}"


def _paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob that matches exactly the given paths."""
    if len({urlsplit(path)[:2] for path in paths}) > 1:
        raise ValueError(
            f"a table with folders in so many stores can't be streamed: {paths}"
        )
    parent = commonprefix(paths).rpartition("/")[0]
    relative_paths = (
        path.removeprefix(f"{parent}/").replace(",", r"\,") for path in paths
    )
    return f"{parent}/{{{','.join(relative_paths)}}}"
