"""Job reports for operators, logged and written as small files next to the job output."""

import dataclasses
import itertools
import json
import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starsift.storage import filesystem

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, path: str, report: object) -> None:
    """Write a dataclass or dictionary as JSON and log it."""
    text = json.dumps(report, default=dataclasses.asdict, ensure_ascii=False, indent=2)
    filesystem.write_text(spark, path, text + "\n")
    log.info("%s: %s", path, text)


def read_report(spark: SparkSession, path: str) -> dict:
    """Read a report from :func:`write_report`; return ``{}`` if missing or partially written."""
    if not filesystem.exists(spark, path):
        return {}
    try:
        return json.loads(filesystem.read_text(spark, path))
    except json.JSONDecodeError:
        return {}


def write_versioned_report(
    spark: SparkSession, folder: str, stem: str, text: str
) -> str:
    """Write ``<stem>_<n>.txt`` with the lowest unused version number and return its path."""
    existing_names = {entry.name for entry in filesystem.list_folder(spark, folder)}
    names = (f"{stem}_{version}.txt" for version in itertools.count(1))
    path = filesystem.join(
        folder, next(name for name in names if name not in existing_names)
    )
    filesystem.write_text(spark, path, text, overwrite=False)
    return path


def describe_failure(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]
