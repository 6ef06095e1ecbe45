"""Declared schemas, readers and writers."""

from airtime.sources.readers import Tables, load_source
from airtime.sources.schemas import SCHEMAS, score_schema
from airtime.sources.workspace import Workspace, shared_root
from airtime.sources.writers import (
    export_audience,
    publish_scores,
    store_partitioned,
)

__all__ = [
    "SCHEMAS",
    "Tables",
    "Workspace",
    "export_audience",
    "load_source",
    "publish_scores",
    "score_schema",
    "shared_root",
    "store_partitioned",
]
