"""Dataflows: ordered source, SQL and sink steps composed by name.

Every source and SQL step publishes its result as a session temporary view
under the step name, so later SQL steps can refer to it; a repeated name
replaces the earlier binding, and a sink takes the binding current at its
position.  Views are lazy: a chain of SQL steps becomes one logical plan that
Catalyst optimises as a whole (filters reach the file or database scans,
unused columns are pruned), and nothing runs until a sink writes.

A dataset that feeds more than one sink is persisted before the first of
them and released after the last, so it is computed once.  A sink's name
stands for the dataset it wrote, so a later sink may name it as its input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowdeck.sinks.files import full_path, guard_files, overlap, write_file
from flowdeck.sinks.jdbc import append_jdbc
from flowdeck.sources.files import read_file
from flowdeck.sources.jdbc import JdbcProfile, read_jdbc

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceStep:
    """Read a file dataset (``format``/``path``) or a database relation."""

    name: str
    format: str
    path: str | None = None
    sep: str | None = None
    schema: str | StructType | None = None
    options: dict[str, str] = field(default_factory=dict)
    profile: JdbcProfile | None = None
    relation: str | None = None
    partition_column: str | None = None
    num_partitions: int | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.profile is not None:
            if not self.relation:
                raise ValueError(f"step {self.name}: a database read needs a relation")
            return read_jdbc(
                spark,
                self.profile,
                self.relation,
                partition_column=self.partition_column,
                num_partitions=self.num_partitions,
                lower_bound=self.lower_bound,
                upper_bound=self.upper_bound,
                **self.options,
            )
        if not self.path:
            raise ValueError(f"step {self.name}: a file read needs a path")
        return read_file(spark, self.format, self.path, sep=self.sep, schema=self.schema, **self.options)


@dataclass(frozen=True)
class SqlStep:
    """Run one Spark SQL statement over the names bound so far."""

    name: str
    sql: str


@dataclass(frozen=True)
class SinkStep:
    """Write a named dataset to a file folder or append it to a database table."""

    name: str
    input: str | None
    format: str
    path: str | None = None
    header: bool = True
    sep: str | None = None
    mode: str | None = None
    partition_by: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)
    profile: JdbcProfile | None = None
    table: str | None = None

    def overwrites(self) -> bool:
        """Whether the sink replaces a folder: text formats do unless told otherwise."""
        mode = self.mode or ("overwrite" if self.format.lower() in ("csv", "dat") else None)
        return self.profile is None and self.path is not None and mode == "overwrite"

    def write(self, df: DataFrame) -> None:
        if self.profile is not None:
            if not self.table:
                raise ValueError(f"step {self.name}: a database write needs a table")
            append_jdbc(df, self.profile, self.table, **self.options)
            return
        if not self.path:
            raise ValueError(f"step {self.name}: a file write needs a path")
        write_file(
            df,
            self.format,
            self.path,
            header=self.header,
            sep=self.sep,
            mode=self.mode,
            partition_by=list(self.partition_by) or None,
            **self.options,
        )


Step = SourceStep | SqlStep | SinkStep


@dataclass
class DataflowResult:
    """Datasets bound by name (lower-cased) and the sink steps that ran."""

    datasets: dict[str, DataFrame]
    written: list[str]

    def __getitem__(self, name: str) -> DataFrame:
        return self.datasets[name.lower()]


def _is_statement_without_rows(df: DataFrame) -> bool:
    # DDL such as CREATE TEMPORARY FUNCTION runs eagerly and returns no columns.
    return len(df.columns) == 0


@dataclass(frozen=True)
class Dataflow:
    """An ordered list of steps; ``run`` executes them against a session."""

    steps: tuple[Step, ...]

    def _sink_inputs(self) -> list[str | None]:
        """The dataset each sink writes: its INPUT, else the latest SQL step.

        A sink's own name stands for the dataset it wrote, so a later sink may
        name an earlier sink as its input.
        """
        last_sql: str | None = None
        aliases: dict[str, str] = {}
        inputs: list[str | None] = []
        for step in self.steps:
            if isinstance(step, SinkStep):
                target = (step.input or last_sql or "").lower() or None
                target = aliases.get(target, target) if target else None
                inputs.append(target)
                if target:
                    aliases[step.name.lower()] = target
            elif isinstance(step, SqlStep):
                last_sql = step.name
                aliases.pop(step.name.lower(), None)
            else:
                aliases.pop(step.name.lower(), None)
        return inputs

    def check_paths(self, spark: SparkSession) -> None:
        """Raise when a sink would write over, into or around a folder that an earlier source reads."""
        read: list[tuple[str, str]] = []
        for step in self.steps:
            if isinstance(step, SourceStep) and step.path:
                read.append((step.name, full_path(spark, step.path)))
            elif isinstance(step, SinkStep) and step.path:
                for name, path in read:
                    if overlap(full_path(spark, step.path), path):
                        raise ValueError(f"refusing to overwrite {step.path} in step {step.name}: source {name} reads from {path}")

    def run(self, spark: SparkSession) -> DataflowResult:
        self.check_paths(spark)
        sink_inputs = self._sink_inputs()
        remaining: dict[str, int] = {}
        for name in sink_inputs:
            if name:
                remaining[name] = remaining.get(name, 0) + 1
        datasets: dict[str, DataFrame] = {}
        # Files behind all datasets so far, paths inside SQL text included; noted before persisting hides them.
        read_files: set[str] = set()
        unlisted: list[DataFrame] = []
        written: list[str] = []
        persisted: dict[str, DataFrame] = {}
        last_sql: str | None = None
        sink_no = 0
        try:
            for step in self.steps:
                if isinstance(step, SourceStep):
                    df = step.read(spark)
                    df.createOrReplaceTempView(step.name)
                    datasets[step.name.lower()] = df
                    unlisted.append(df)
                    log.info("bound source %s", step.name)
                elif isinstance(step, SqlStep):
                    df = spark.sql(step.sql)
                    if _is_statement_without_rows(df):
                        log.info("ran statement %s", step.name)
                        continue
                    df.createOrReplaceTempView(step.name)
                    datasets[step.name.lower()] = df
                    unlisted.append(df)
                    last_sql = step.name.lower()
                    log.info("bound transform %s", step.name)
                else:
                    target = sink_inputs[sink_no]
                    sink_no += 1
                    if step.input is None and target not in datasets and last_sql:
                        target = last_sql  # the latest statement defined a function and has no rows
                        remaining[target] = remaining.get(target, 0) + 1
                    if not target or target not in datasets:
                        raise KeyError(
                            f"step {step.name}: dataset {step.input or last_sql!r} is not bound"
                        )
                    df = datasets[target]
                    while unlisted:
                        read_files.update(unlisted.pop().inputFiles())
                    if step.overwrites():
                        guard_files(spark, read_files, step.path)
                    if remaining.get(target, 0) > 1 and target not in persisted:
                        df = df.persist(StorageLevel.MEMORY_AND_DISK)
                        persisted[target] = df
                        datasets[target] = df
                    step.write(df)
                    written.append(step.name)
                    remaining[target] -= 1
                    if remaining[target] == 0 and target in persisted:
                        persisted.pop(target).unpersist()
                    log.info("wrote %s from %s", step.name, target)
        finally:
            for df in persisted.values():
                df.unpersist()
        return DataflowResult(datasets=datasets, written=written)
