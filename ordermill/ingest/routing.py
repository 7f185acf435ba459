"""File routing by object name: load eligibility, load date and archive path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import casts
from ordermill.functions.dates import utc_date
from ordermill.operators.ranking import first_per_group
from ordermill.sources.landing import ARCHIVE, INCOMING

_DAILY_EXPORT_PATTERN = r"(?i)\Aorders_([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"
_ARCHIVE_PATH_PATTERN = (
    rf"\A{ARCHIVE}/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/[^/]*\.(?i:csv)\z"
)


def base_name() -> Column:
    """Return the last path segment of ``object_name``."""
    return F.substring_index("object_name", "/", -1)


def is_eligible() -> Column:
    """Check whether ``object_name`` is a CSV file at any depth under the incoming folder."""
    name = F.col("object_name")
    return name.startswith(f"{INCOMING}/") & name.rlike(r"(?i)\.csv\z")


def _extract_date(text: Column, pattern: str) -> Column:
    return F.when(
        text.rlike(pattern), casts.to_date(F.regexp_replace(text, pattern, "$1-$2-$3"))
    )


def export_date(file_name: Column) -> Column:
    """Parse the date from a daily export named ``orders_YYYYMMDD.csv``; null for other names and invalid dates."""
    return _extract_date(file_name, _DAILY_EXPORT_PATTERN)


def route_objects(objects: DataFrame) -> DataFrame:
    """Add ``file_name``, ``eligible``, ``date_source`` and ``load_date`` to an object listing.

    Daily exports take their load date from the file name; other files use their UTC arrival date.
    """
    eligible = F.col("eligible")
    is_daily_export = F.col("file_name").rlike(_DAILY_EXPORT_PATTERN)
    load_date = F.when(is_daily_export, export_date(F.col("file_name"))).otherwise(
        utc_date("time_created")
    )
    date_source = (
        F.when(~is_daily_export, "arrival")
        .when(F.col("load_date").isNull(), "invalid")
        .otherwise("name")
    )
    return (
        objects.withColumns({"file_name": base_name(), "eligible": is_eligible()})
        .withColumn("load_date", F.when(eligible, load_date))
        .withColumn("date_source", F.when(eligible, date_source))
    )


def get_eligible_files(objects: DataFrame) -> DataFrame:
    """Route objects and return those eligible for loading."""
    return route_objects(objects).filter("eligible")


def deduplicate_uploads(files: DataFrame) -> DataFrame:
    """Deduplicate routed files by base name, keeping the earliest upload."""
    return first_per_group(files, ["file_name"], ["time_created", "object_name"])


def archive_name() -> Column:
    """Return the archive object name for a routed file."""
    return F.expr(
        f"concat('{ARCHIVE}/', replace(string(load_date), '-', '/'), '/', file_name)"
    )


def get_archived_files(objects: DataFrame) -> DataFrame:
    """Return the CSV files in dated archive folders, with ``file_name`` and ``load_date`` parsed from the path."""
    parsed = objects.withColumns(
        {
            "file_name": base_name(),
            "load_date": _extract_date(F.col("object_name"), _ARCHIVE_PATH_PATTERN),
        }
    )
    return parsed.filter("load_date IS NOT NULL")
