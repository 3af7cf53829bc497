"""Test harness for running streaming jobs one micro-batch at a time."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelane.schema import TRIP_TOPIC
from farelane.sources.topics import FolderBroker, read_topic
from tests.builders import MESSAGE_SCHEMA


class StreamHarness:
    """A file-backed topic read at one file per micro-batch, with checkpoint and output paths."""

    def __init__(self, spark, folder, topics=(TRIP_TOPIC,)):
        self._topic = folder / "topic"
        self._topic.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")
        self.messages = read_topic(
            spark, FolderBroker(str(self._topic), files_per_batch=1), topics
        )

    def deliver(self, messages):
        filename = f"{len(list(self._topic.iterdir()))}.parquet"
        temp_path = self._topic / f".{filename}"
        pq.write_table(pa.Table.from_pylist(messages, MESSAGE_SCHEMA), temp_path)
        temp_path.rename(self._topic / filename)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()
