"""The landing zone: the folder or bucket where CSV files arrive and are archived."""

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import batched
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import without
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.session import pickle_module_by_value
from ordermill.sources import object_store, paths, scratch
from ordermill.sources.table import Layout, Table

pickle_module_by_value(object_store.__name__)

log = logging.getLogger(__name__)

INCOMING = "incoming"
ARCHIVE = "archive"
# Up to this size, Spark's listing and planning overhead exceeds the cost of reading the file.
SMALL_FILE_BYTES = 4 << 20
FILES_PER_READ = 20_000
# Tracks object versions that were moved but whose source files could not be deleted.
RETAINED_FILES = Layout(
    f"{ARCHIVE}/_left_behind",
    {"stored_name": "string", "modified_micros": "bigint", "size_bytes": "bigint"},
)
# Spark skips hidden and in-progress files, Hadoop rejects colons, and both treat some characters as glob syntax.
HIDDEN_NAME_PATTERN = r"(\A|/)[._]|\._COPYING_(/|\z)"
UNSAFE_NAME_PATTERN = HIDDEN_NAME_PATTERN + r"|[:*?\[\]{}\\]"
# Subdivide splits into chunks of 2^14 lines, because a few large splits would skew the shuffle partitions.
SPLIT_LINE_BITS = 14
# The low bits of monotonically_increasing_id, which hold the row number within a partition.
_ROW_BITS = 33


def _percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _object_name(stored_name: str) -> Column:
    return _percent_decode(
        F.regexp_replace(stored_name, f"%(?!{object_store.ESCAPE_CODES})", "%25")
    )


def file_key() -> Column:
    """Derive from ``stored_name`` the ``file`` key that identifies an object's lines in :meth:`LandingZone.read`."""
    name = F.col("stored_name")
    return F.when(
        name.rlike(UNSAFE_NAME_PATTERN), F.concat(F.lit("/"), F.sha2(name, 256))
    ).otherwise(name)


def _relative_input_path(folder: str) -> Column:
    """Return each row's input file path relative to ``folder``."""
    path = F.replace(
        _percent_decode(F.col("_metadata.file_path")), F.lit(":///"), F.lit(":/")
    )
    return F.substr(path, F.lit(len(folder.replace(":///", ":/")) + 1))


def _find_failed_file(
    error: Exception, folder: str, files: Sequence[str]
) -> str | None:
    """Return the file under ``folder`` that a Spark error reports as missing or unreadable, if any."""
    message = unquote(str(error)).replace(":///", ":/")
    if not re.search("PATH_NOT_FOUND|FAILED_READ_FILE", message):
        return None
    return max(
        (file for file in files if folder.replace(":///", ":/") + file in message),
        key=len,
        default=None,
    )


class LandingZone:
    """Lists, reads, copies and deletes objects, always in Spark tasks.

    Files are deleted only from a folder created by this run. In an external folder, expiry is report-only and a move
    leaves the source file to the bucket's lifecycle rule. That version of the source is recorded in
    ``RETAINED_FILES`` and treated as deleted from then on.

    Args:
        root: the folder that contains ``incoming/`` and ``archive/``.
        inventory: ``object_name``, ``generation`` and ``time_created`` of objects copied from another location.
            For all other objects, generation and creation time are derived from the modification time.
    """

    def __init__(
        self, spark: SparkSession, root: str, inventory: DataFrame | None = None
    ):
        self.spark = spark
        self.root = paths.qualify(spark, root).rstrip("/")
        self.inventory = inventory
        self._left_behind = Table(spark, self.root, RETAINED_FILES)

    @property
    def removes_files(self) -> bool:
        """Whether this run created the folder and may therefore delete files from it."""
        return scratch.is_owned_by_run(self.root)

    def upload(self, objects: DataFrame) -> None:
        """Write each row's ``content`` as UTF-8 under its ``object_name``."""
        paths.make_folder(self.spark, self.root)
        files = objects.select("object_name", F.col("content").cast("binary"))
        repartition_for_fan_out(files, "object_name").foreachPartition(
            partial(object_store.put, self.root)
        )

    def objects(self, folder: str = "", levels: int = 1) -> DataFrame:
        """List the objects currently under ``folder``, regardless of name.

        Subfolders at depth ``levels`` are distributed across tasks. Spark's file sources cannot provide this
        listing because they skip empty and hidden files, which the loader must report.
        """
        entries = self.spark.range(0, 1, 1, 1).select(
            F.lit(folder).alias("stored_name"),
            F.expr("true AS is_folder"),
            F.expr("bigint(NULL) AS size_bytes"),
            F.expr("bigint(NULL) AS modified_micros"),
        )
        list_children, list_all = (
            partial(object_store.expand_folders, self.root, recursive)
            for recursive in (False, True)
        )
        for _ in range(levels):
            entries = repartition_for_fan_out(
                entries.mapInArrow(list_children, object_store.LISTING_SCHEMA),
                "stored_name",
            )
        entries = entries.mapInArrow(list_all, object_store.LISTING_SCHEMA)
        name = F.col("stored_name")
        is_internal = name.startswith(f"{RETAINED_FILES.name}/") | name.rlike(
            object_store.PARTIAL_COPY_PATTERN
        )
        files = entries.filter(~F.col("is_folder") & ~is_internal).withColumn(
            "object_name", _object_name("stored_name")
        )
        if self._left_behind.exists():
            files = without(files, self._left_behind.read())
        if self.inventory is None:
            files = files.withColumns(
                {"generation": F.lit(None), "time_created": F.lit(None)}
            )
        else:
            upload_metadata = self.inventory.select(
                "object_name", "generation", "time_created"
            )
            files = files.join(upload_metadata, "object_name", "left")
        listing = files.selectExpr(
            "object_name",
            "coalesce(generation, string(modified_micros)) AS generation",
            "coalesce(time_created, timestamp_micros(modified_micros)) AS time_created",
            "size_bytes",
            "stored_name",
            "modified_micros",
        )
        return scratch.materialize(listing)

    def read(
        self, objects: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[str]]:
        """Apply ``parse`` to the :meth:`lines` of the given objects and materialize the result.

        No other files are listed or opened. Small objects are read directly in tasks, in a single pass. The rest go
        through Spark's reader in batches of ``FILES_PER_READ``. Objects with names that Spark does not support are
        read from a scratch copy.

        Returns:
            The parsed rows, and the :func:`file_key` of each object that was skipped as unreadable.
        """
        keyed = objects.select("stored_name", "size_bytes", file_key().alias("file"))
        is_small = F.col("size_bytes") <= min(
            SMALL_FILE_BYTES, paths.max_split_bytes(self.spark)
        )
        small_file_lines = scratch.materialize(
            self._lines_of_small(keyed.filter(is_small))
        )
        remaining = (
            keyed.filter(~is_small)
            .select("file")
            .union(small_file_lines.filter("split IS NULL").select("file"))
        )
        parsed_batches = [
            scratch.materialize(parse(small_file_lines.filter("split IS NOT NULL")))
        ]
        unreadable = []
        for batch in batched(
            (file for (file,) in remaining.hint("rebalance").toLocalIterator()),
            FILES_PER_READ,
        ):
            sources = {
                f"{self.root}/": [file for file in batch if not file.startswith("/")]
            }
            if hashed_keys := [file for file in batch if file.startswith("/")]:
                sources[
                    self._copy_to_scratch(keyed.filter(F.col("file").isin(hashed_keys)))
                ] = hashed_keys
            while any(sources.values()):
                try:
                    lines = (
                        self.lines(folder, files)
                        for folder, files in sources.items()
                        if files
                    )
                    parsed_batches.append(
                        scratch.materialize(parse(reduce(DataFrame.union, lines)))
                    )
                    break
                except (PySparkException, Py4JJavaError) as error:
                    failed_files = {
                        _find_failed_file(error, *source) for source in sources.items()
                    } - {None}
                    if not failed_files:
                        raise
                    log.warning(
                        "Could not read %s; going on without it",
                        ", ".join(failed_files),
                    )
                    unreadable += failed_files
                    sources = {
                        folder: sorted(set(files) - failed_files)
                        for folder, files in sources.items()
                    }
        scratch.release(small_file_lines)
        return reduce(DataFrame.union, parsed_batches), unreadable

    def _lines_of_small(self, keyed: DataFrame) -> DataFrame:
        """Read small files whole and return their :meth:`lines`. A skipped file yields one row of nulls."""
        files = repartition_for_fan_out(keyed, "stored_name").distinct()
        return (
            files.mapInArrow(
                partial(object_store.read_lines, self.root), object_store.LINES_SCHEMA
            )
            .selectExpr("file", "posexplode_outer(lines) AS (place, line)")
            .selectExpr(
                "file",
                f"shiftright(bigint(place), {SPLIT_LINE_BITS}) AS split",
                "bigint(place) AS position",
                "string(line) AS line",
            )
        )

    def lines(self, folder: str, files: Sequence[str]) -> DataFrame:
        """Read the text lines of the files at ``folder + file`` in parallel splits.

        Line order within a ``file`` is given by ``split``, then ``position``.
        """
        with paths.batched_listing(self.spark):
            text = self.spark.read.text([folder + file for file in files], lineSep="\n")
        lines = text.select(
            _relative_input_path(folder).alias("file"),
            F.expr("_metadata.file_block_start AS first_byte"),
            F.expr(f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS position"),
            F.expr("value AS line"),
        )
        split_expr = f"shiftleft(first_byte, {_ROW_BITS - SPLIT_LINE_BITS}) | shiftright(position, {SPLIT_LINE_BITS})"
        return lines.selectExpr("file", f"{split_expr} AS split", "position", "line")

    def _copy_to_scratch(self, keyed: DataFrame) -> str:
        folder = scratch.new_path(self.spark, "renamed")
        paths.make_folder(self.spark, folder)
        copy_pairs = repartition_for_fan_out(
            keyed.selectExpr("stored_name", "substr(file, 2)"), "stored_name"
        )
        copy_pairs.foreachPartition(partial(object_store.copy_out, self.root, folder))
        return folder

    def stored_name(self) -> Column:
        """Return each row's input file path relative to the landing folder."""
        return _relative_input_path(f"{self.root}/")

    def checksums(self) -> DataFrame:
        """Return ``object_name``, ``size_bytes`` and ``content_sha256`` for every object, computed from the files."""
        objects = repartition_for_fan_out(
            self.objects().select("object_name", "size_bytes", "stored_name"),
            "stored_name",
        )
        digests = objects.mapInArrow(
            partial(object_store.add_digests, self.root), object_store.DIGESTS_SCHEMA
        )
        return digests.drop("stored_name")

    def move(self, objects: DataFrame, new_name: Column) -> None:
        """Rename the given objects. All are copied before any is deleted, so a rerun completes a partial move."""
        copy_pairs = objects.select("stored_name", new_name)
        # A retained source could be overwritten, which would also change a hard link to it.
        copy_fn = (
            object_store.link
            if self.removes_files and self.root.startswith("file:")
            else object_store.copy
        )
        repartition_for_fan_out(copy_pairs, "stored_name").foreachPartition(
            partial(copy_fn, self.root)
        )
        if self.removes_files:
            self.remove(objects)
        elif not objects.isEmpty():
            self._left_behind.append(objects)

    def remove(self, objects: DataFrame) -> None:
        """Delete the given objects, but only if this run created the folder."""
        if self.removes_files:
            names = repartition_for_fan_out(
                objects.select("stored_name"), "stored_name"
            )
            names.foreachPartition(partial(object_store.remove, self.root))
