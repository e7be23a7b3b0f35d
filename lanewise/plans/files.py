"""End-to-end pipelines from raw files to analysis results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewise.analyses import DEFAULT_ANALYSIS, run_analysis
from lanewise.sources.catalogues import latest_catalogue
from lanewise.sources.sinks import JobOutput
from lanewise.sources.tables import read_table, table_path


def run_from_json_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    analysis: str = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Export the stored archive and the latest catalogues as JSON files, then analyse them.

    Files are written to ``input`` and results to ``result``. By default, this trains and evaluates
    the two-lineup win model and returns one row with the input sizes and the model's accuracy.
    """
    output = JobOutput(spark, output_dir, overwrite)
    archive_path = output.payload_lines(
        "input/matches", read_table(spark, data_dir, "archive_lines")
    )
    catalogue_paths = _write_catalogue_files(spark, data_dir, output)
    result_dir = output.folder / "result"
    return run_analysis(
        spark,
        archive_path,
        *catalogue_paths,
        str(result_dir),
        analysis,
        "json",
        overwrite,
    )


def run_from_parquet_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    analysis: str = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Analyse the archive records that were converted to Parquet, using the latest catalogues.

    Catalogue files are written to ``input`` and results to ``result``. For a win model (by default
    the two-lineup model), this returns each example's prediction along with the three input sizes.
    """
    output = JobOutput(spark, output_dir, overwrite)
    archive_path = str(table_path(spark, data_dir, "archive_records"))
    catalogue_paths = _write_catalogue_files(spark, data_dir, output)
    result_dir = output.folder / "result"
    report = run_analysis(
        spark,
        archive_path,
        *catalogue_paths,
        str(result_dir),
        analysis,
        "parquet",
        overwrite,
    )
    if "accuracy" not in report.columns:
        return report
    input_sizes = report.select("n_matches", "n_heroes", "n_items").first().asDict()
    predictions = spark.read.parquet(str(result_dir / "predictions")).drop(
        "win_probability"
    )
    return predictions.withColumns(
        {name: lit(n).cast("long") for name, n in input_sizes.items()}
    )


def _write_catalogue_files(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> list[str]:
    downloads = read_table(spark, data_dir, "catalogue_files")
    return [
        output.payload_lines(f"input/{kind}", latest_catalogue(downloads, kind))
        for kind in ("heroes", "items")
    ]
