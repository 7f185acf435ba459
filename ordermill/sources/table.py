"""Parquet-backed tables with a declared schema, modified only through Spark's DataFrameWriter."""

from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import without
from ordermill.schemas import Schema, to_ddl
from ordermill.session import run_concurrently, task_slots
from ordermill.sources import paths

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Below this row count a shuffle is cheap, so skipping it is not worth the extra output files.
LARGE_ROW_COUNT = 250_000
# Output files allowed per task and per table partition when a write skips the shuffle.
FILES_EACH = 4


@dataclass(frozen=True)
class Layout:
    """Schema and storage layout of a table.

    Attributes:
        name: table directory, relative to the warehouse root.
        schema: column names and types.
        partition: partition column.
        derived_from: SQL expression that computes the partition column, if it is not in the schema.
        cluster: sort order within files, which lets filters on these columns skip row groups.
        required: non-nullable columns; a null fails the write.
        locator: column whose values are mapped to candidate partitions by a small partition index table.
        in_runs: whether input is usually clustered by partition. Each write checks this to see if it can skip the shuffle.
    """

    name: str
    schema: Schema
    partition: str | None = None
    derived_from: str | None = None
    cluster: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    locator: str | None = None
    in_runs: bool = False

    @property
    def partition_sql(self) -> str | None:
        """SQL expression for a row's partition value."""
        return self.derived_from or self.partition


class Table:
    """Reads and writes one table. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.name}"
        self._places = None
        if layout.locator:
            index_schema = {
                name: layout.schema[name] for name in (layout.locator, layout.partition)
            }
            self._places = Table(
                spark, root, Layout(f"meta/places/{layout.name}", index_schema)
            )

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return paths.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table directory if it does not exist. The schema is not stored because the layout declares it."""
        paths.make_folder(self.spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions. Call again after a write."""
        if partitions is None:
            folders = [self.path] if self.exists() else []
        else:
            folders = self._stored_folders(partitions)
        if not folders:
            return self._no_rows()
        derived_schema = (
            {self.layout.partition: "string"} if self.layout.derived_from else {}
        )
        reader = self.spark.read.schema(
            to_ddl(self.layout.schema | derived_schema)
        ).option("basePath", self.path)
        with paths.batched_listing(self.spark):
            return reader.parquet(*folders).selectExpr(*self.layout.schema)

    def read_located(self, index_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the partitions whose ``locator`` values pass ``index_filter``, without listing or opening the others."""
        return self.read(
            self.partitions_of(index_filter(self._places.read()))
            if self._places.exists()
            else None
        )

    def publish_view(self, name: str, columns: Collection[str]) -> None:
        """Register a temporary view of ``columns``. It is stored as SQL text, so each query re-lists the files."""
        # Querying a path in SQL infers the schema from its files, and the table may not have any yet.
        if not self._stored_folders([NULL_PARTITION]):
            placeholder_path = f"{self.path}/{self.layout.partition}={NULL_PARTITION}"
            self._no_rows().drop(self.layout.partition).write.mode("append").parquet(
                placeholder_path
            )
        casts = ", ".join(
            f"CAST({column} AS {self.layout.schema[column]}) AS {column}"
            for column in columns
        )
        with paths.batched_listing(self.spark):
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {casts} FROM parquet.`{self.path}`"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``.

        A partitioned table keeps its old rows until the new files are written, so a failed job does not empty it.
        """
        if self.layout.partition and self.exists():
            old, new = (
                frame.selectExpr(self.layout.partition_sql).distinct()
                for frame in (self.read(), df)
            )
            stale_partitions = [value for (value,) in old.subtract(new).collect()]
            self.overwrite_partitions(df)
            self.empty_partitions(stale_partitions)
        else:
            self._write(df, "overwrite")

    def truncate(self) -> None:
        """Remove all rows from the table."""
        if self.exists():
            self._write(self._no_rows(), "overwrite")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the new files and swaps them in partition by partition, so ``df`` may read from this table.
        """
        self._write(df, "overwrite", scope="dynamic")

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Replace the given partitions with ``df``, truncating any that receive no rows.

        The partition column of ``df`` is evaluated twice, so materialize expensive inputs first.
        """
        input_partitions = self.partitions_of(df)
        if unexpected := input_partitions - set(partitions):
            raise ValueError(
                f"Rows for {self.layout.name} lie outside the replaced partitions: {sorted(unexpected)}"
            )
        if input_partitions:
            self.overwrite_partitions(df)
        self.empty_partitions(set(partitions) - input_partitions)

    def empty_partitions(self, partitions: Collection) -> None:
        """Truncate the given partitions, which a dynamic partition overwrite cannot do."""
        if folders := self._stored_folders(partitions):
            empty_df = self._no_rows().drop(self.layout.partition)
            run_concurrently(
                self.spark,
                *(
                    partial(empty_df.write.mode("overwrite").parquet, folder)
                    for folder in folders
                ),
            )

    def merge(
        self, changes: DataFrame, key_columns: Sequence[str], delete_when: str = "false"
    ) -> None:
        """Upsert ``changes`` by ``key_columns``, rewriting only the affected partitions.

        A change that matches the SQL condition ``delete_when`` deletes the row with its key instead. ``changes`` is
        evaluated several times, so materialize expensive inputs first.
        """
        upsert_flags = changes.groupBy(F.expr(self.layout.partition_sql)).agg(
            F.expr(f"bool_or(NOT ({delete_when}))")
        )
        partition_has_upserts = dict(upsert_flags.collect())
        if not partition_has_upserts:
            return
        unchanged_df = without(
            self.read(partition_has_upserts), changes.select(*key_columns)
        )
        merged_df = unchanged_df.unionByName(
            changes.filter(f"NOT ({delete_when})").selectExpr(*self.layout.schema)
        )
        if all(partition_has_upserts.values()):
            self.overwrite_partitions(merged_df)
        else:
            self.replace_partitions(merged_df, partition_has_upserts)

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values in ``df``: days, months or a fixed number of buckets."""
        values = df.selectExpr(self.layout.partition_sql).distinct()
        return {value for (value,) in values.collect()}

    def _stored_folders(self, partitions: Collection) -> list[str]:
        return paths.existing_children(
            self.spark,
            self.path,
            {f"{self.layout.partition}={value}" for value in partitions},
        )

    def _no_rows(self) -> DataFrame:
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.layout.schema.items()
        )
        return self.spark.sql(f"SELECT {columns} WHERE false")

    def _note_places(self, df: DataFrame) -> None:
        """Update the partition index. It is append-only and written first, so a crash cannot leave rows unindexed."""
        columns = list(self._places.layout.schema)
        if self._places.exists() or not self.exists():
            self._places.append(df.select(columns).distinct())
        else:
            # Backfill the index for existing rows, and stage it so that it only becomes visible once complete.
            staging_path = f"{self._places.path}-draft"
            df.select(columns).union(
                self.read().select(columns)
            ).distinct().write.parquet(staging_path, "append")
            paths.rename(self.spark, staging_path, self._places.path)

    def _lie_in_runs(self, df: DataFrame) -> bool:
        """Return whether ``df`` is large and a write without a shuffle would parallelize well and produce few files."""
        if (row_count := df.count()) < LARGE_ROW_COUNT:
            return False
        task_partitions = df.selectExpr(
            "spark_partition_id() AS task", f"{self.layout.partition} AS folder"
        )
        rows_per_file = task_partitions.groupBy("task", "folder").count()
        stats = rows_per_file.selectExpr(
            "*", "sum(count) OVER (PARTITION BY task) AS task_rows"
        )
        few_files = f"count(*) <= {FILES_EACH} * (count(DISTINCT task) + count(DISTINCT folder))"
        return stats.selectExpr(
            f"{few_files} AND max(task_rows) <= {2 * row_count // task_slots(self.spark)}"
        ).first()[0]

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> None:
        layout = self.layout
        checks = {
            name: f"coalesce({name}, raise_error('{layout.name}: {name} is null'))"
            for name in layout.required
        }
        columns = [
            f"CAST({checks.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in layout.schema.items()
        ]
        if layout.derived_from:
            columns.append(f"{layout.derived_from} AS {layout.partition}")
        df = df.selectExpr(*columns)
        if self._places:
            self._note_places(df)
        partition_columns = [layout.partition] if layout.partition else []
        with paths.parallel_writes(self.spark), (
            paths.small_input_splits(self.spark) if layout.in_runs else nullcontext()
        ):
            if partition_columns and not (layout.in_runs and self._lie_in_runs(df)):
                # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
                df = df.hint("rebalance", *partition_columns)
            if sort_columns := [*partition_columns, *layout.cluster]:
                df = df.sortWithinPartitions(*sort_columns)
            writer = df.write.options(
                partitionOverwriteMode=scope, **paths.write_options(self.path)
            )
            writer.parquet(self.path, mode, partition_columns or None)
