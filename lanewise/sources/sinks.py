"""Output sinks for batch jobs: tables, exports and reports."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.paths import SharedPath
from lanewise.sources.workspace import new_folder

logger = logging.getLogger(__name__)


def output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory."""
    folder = (
        SharedPath(spark, output_dir) if output_dir else new_folder(spark, "output")
    )
    logger.info("writing to %s", folder)
    return folder


def replace_partitions(
    df: DataFrame, table: SharedPath, *partition_columns: str
) -> None:
    """Overwrite only the partitions of ``table`` that are present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(str(table))


def append_new_rows(df: DataFrame, table: SharedPath, keys: list[str]) -> None:
    """Append only the rows whose keys are not yet in ``table``, so that reruns are idempotent."""
    existing = table.read_parquet_or_empty(df.schema)
    df.join(existing, keys, "left_anti").write.parquet(str(table), "append")


class JobOutput:
    """Writes a job's named results to its output directory.

    Fails fast if the directory is not empty, unless ``overwrite`` is set. Even then, only the
    job's own results are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        overwrite: bool = False,
    ) -> None:
        self.folder = output_folder(spark, output_dir)
        if not overwrite and self.folder.names():
            raise FileExistsError(
                f"{self.folder} is not empty; choose another folder or overwrite"
            )
        self._mode = "overwrite" if overwrite else "errorifexists"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a Parquet table and read it back.

        Rows are rebalanced on the partition column, so that a small partition is one file and a
        large one is written by many tasks. Disable ``rebalance`` if ``df`` is already distributed
        that way.
        """
        path = self.folder / name
        output = (
            df.hint("rebalance", partition_by) if partition_by and rebalance else df
        )
        writer = output.write.option("partitionOverwriteMode", "static")
        writer.parquet(str(path), self._mode, partition_by)
        return path.read_parquet(df.schema)

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Write rejected rows to a quarantine table and log the row count.

        Counting scans the table again, so it is done only if the message will be logged.
        """
        quarantined = self.table(name, df)
        # An Observation could count during the write, but in Spark 4.1 it leaves the session
        # unserializable, after which some MLlib models fail to score.
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%d rows set aside in %s", quarantined.count(), self.folder / name
            )
        return quarantined

    def json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines and read it back."""
        path = str(self.folder / name)
        df.write.json(path, self._mode)
        return df.sparkSession.read.schema(df.schema).json(path)

    def payload_lines(self, name: str, df: DataFrame) -> str:
        """Write the ``payload`` column as text, one line per row, and return the output path."""
        path = str(self.folder / name)
        df.select("payload").write.mode(self._mode).text(path)
        return path

    def csv_file(self, name: str, df: DataFrame, order_by: list[str]) -> None:
        """Write a report of bounded size as a single sorted CSV file, keeping strings intact."""
        df.repartition(1).sortWithinPartitions(*order_by).write.csv(
            str(self.folder / name),
            self._mode,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def report(self, name: str, metrics: DataFrame) -> DataFrame:
        """Collect, log, write and return ``metrics``, whose size must not grow with the input."""
        arrow_table = metrics.toArrow()
        text = "".join(
            json.dumps(row, default=str) + "\n" for row in arrow_table.to_pylist()
        )
        (self.folder / f"{name}.json").write_text(text)
        logger.info("%s:\n%s", name, text.rstrip())
        return metrics.sparkSession.createDataFrame(arrow_table, metrics.schema)
