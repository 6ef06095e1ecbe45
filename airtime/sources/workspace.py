"""Where jobs store their tables, exports and progress.

Everything a job writes lives under one root folder. On a cluster this must
be shared storage that every executor can reach; by default it is taken from
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


@dataclass(frozen=True)
class Workspace:
    """Root folder of a job's stored tables, exports and checkpoints."""

    root: str

    @classmethod
    def from_session(cls, spark: SparkSession, name: str = "airtime") -> "Workspace":
        root = shared_root(spark)
        if root is None:
            raise ValueError("spark.checkpoint.dir is not set; pass a Workspace explicitly")
        return cls(f"{root.rstrip('/')}/{name}")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(f"{self.root}/{name}")
