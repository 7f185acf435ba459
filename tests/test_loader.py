"""End-to-end and failure recovery tests for the loader."""

from pathlib import Path

import pytest
from ordermill.sources.landing import LandingZone
from tests.support import (
    object_names,
    run,
    table,
    upload,
)

EXPORT_FILE_NAME = "orders_20261201.csv"
ARCHIVED_PATH = f"archive/2026/12/01/{EXPORT_FILE_NAME}"


def stop(*_) -> None:
    raise OSError("stopped")


def write_landing_files(spark, bucket: Path, contents: dict[str, str]) -> LandingZone:
    """Write files directly to the given bucket's incoming directory, simulating an external producer."""
    for name, content in contents.items():
        (bucket / "incoming" / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket / "incoming" / name).write_text(content)
    return LandingZone(spark, str(bucket))


def test_upload_prevents_path_traversal_in_object_names(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "bucket"))
    names = ["../escaped.csv", "/rooted.csv", "incoming//.hidden"]
    upload(landing, dict.fromkeys(names, "text"))
    assert object_names(landing) == names
    assert [entry.name for entry in tmp_path.iterdir()] == ["bucket"]
