"""Readers and writers with explicit schemas."""

from __future__ import annotations

import os


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
