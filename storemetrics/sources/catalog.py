"""A catalog of a directory's current tables that any tool can read without this library.

Each catalog version is a JSON Lines file, ``catalog/<edition>.json``, with one entry (`edition`, `table_name`, `path`)
per Parquet directory. A table is the union of its paths in the latest version. The file is published atomically,
after its data is written, so an interrupted job leaves the previous version in effect.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from storemetrics.sources import folders


def read_current_entries(spark: SparkSession, base_dir: str) -> list[dict]:
    """Return the entries of the latest catalog version, or an empty list if none was published."""
    latest_path = folders.last_match(spark, f"{base_dir}/catalog/*.json")
    return (
        [
            json.loads(line)
            for line in folders.read_text(spark, latest_path).splitlines()
        ]
        if latest_path
        else []
    )


def publish_catalog_version(
    spark: SparkSession, base_dir: str, entries: Iterable[Mapping]
) -> list[dict]:
    """Publish `entries`, each with a `table_name` and a `path`, as the next version and return its records."""
    version = (
        max(
            (entry["edition"] for entry in read_current_entries(spark, base_dir)),
            default=0,
        )
        + 1
    )
    records = [
        {
            **entry,
            "edition": version,
            "path": folders.qualify_path(spark, entry["path"]),
        }
        for entry in entries
    ]
    text = "".join(f"{json.dumps(record)}\n" for record in records)
    folders.publish_text(spark, f"{base_dir}/catalog/{version:08d}.json", text)
    return records
