"""Reusable fitted results in the shared workspace.

Fitting k-means ten times or training two classifiers is the expensive part
of the pipeline, and several jobs need the same fit. A fit is stored under
``<workspace>/<kind>/<key>`` where the key combines the input fingerprint
with the fit parameters; a ``_COMPLETE`` marker written last means the
folder is whole, so a half-written folder from a lost run is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from riskframe.sources import workspace

MARKER = "_COMPLETE"


def key_for(fingerprint: str, **params) -> str:
    text = json.dumps({"input": fingerprint, **params}, sort_keys=True, default=str)
    return uuid.uuid5(uuid.NAMESPACE_URL, text).hex[:16]


def lookup(spark: SparkSession, kind: str, key: str) -> str | None:
    """Folder of a complete stored result, or None (also when that folder has gone)."""
    pointer = workspace.read_text(spark, workspace.workspace(spark, kind, key, MARKER))
    folder = pointer.strip() if pointer else None
    return folder if folder and workspace.exists(spark, folder) else None


def new_folder(spark: SparkSession, kind: str, key: str) -> str:
    """A fresh folder for one attempt at storing a result (never reused)."""
    return workspace.workspace(spark, kind, key, f"attempt-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, kind: str, key: str, folder: str) -> None:
    workspace.write_text(spark, workspace.workspace(spark, kind, key, MARKER), folder)
