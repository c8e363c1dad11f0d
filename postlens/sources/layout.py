"""Directory layout of a storage root."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StorageLayout:
    """Paths of the zones under a storage root, which may be on any Hadoop file system."""

    root: str

    @property
    def landing(self) -> str:
        """Path of the search pages that the crawler delivers as JSON Lines."""
        return f"{self.root}/landing"

    @property
    def raw(self) -> str:
        """Path of the raw zone, which holds one ``*``-delimited CSV dataset per company."""
        return f"{self.root}/raw"

    @property
    def sentiments(self) -> str:
        """Path of the CSV exports of scored posts, for consumers outside Spark."""
        return f"{self.root}/sentiments"

    @property
    def serving(self) -> str:
        """Path of the data files backing the SQL tables in Spark's catalog."""
        return f"{self.root}/serving"

    def arrivals(self, name: str) -> str:
        """Return the path where an upstream system delivers Parquet files for a stream to ingest."""
        return f"{self.root}/arrivals/{name}"

    def table(self, name: str) -> str:
        """Return the path of an intermediate Parquet table shared between jobs."""
        return f"{self.root}/tables/{name}"

    def rejects(self, job_name: str) -> str:
        """Return the path of a job's rejected rows."""
        return f"{self.root}/rejects/{job_name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def model(self, name: str) -> str:
        """Return the path of a trained model."""
        return f"{self.root}/models/{name}"
