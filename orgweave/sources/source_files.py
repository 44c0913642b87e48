"""Raw source files: CSV with a header and string columns for name, address, city and zip."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orgweave.model import FIELDS, SOURCE_COLUMN
from orgweave.sources.files import list_committed_folders, stream_reader, write_records

# Exported values may contain line breaks, so the files are not splittable and must be kept small.
EXPORT_ROWS_PER_FILE = 1_000_000


def source_columns(source_id: int) -> list[str]:
    """Return the column names used by the given source."""
    return [f"{column}{source_id}" for column in ("name", "address", "city", "zip")]


def source_schema(source_id: int) -> str:
    """Return the source's all-string schema. Types are not inferred, so zip codes keep their leading zeros."""
    return ", ".join(f"{column} string" for column in source_columns(source_id))


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union all sources under common column names, tagging each row with its 1-based source number."""
    tagged_dfs = [
        df.toDF(*FIELDS).withColumn(SOURCE_COLUMN, F.lit(number))
        for number, df in enumerate(sources, 1)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(frozen=True)
class SourceFiles:
    """One CSV file or folder per source. Columns are mapped by position, ignoring header names.

    Enable ``multi_line``, globally or per source, only if quoted values may contain line breaks:
    Spark cannot split such files, so each must be small enough for a single task.
    """

    paths: Sequence[str]
    multi_line: bool | Sequence[bool] = False

    @classmethod
    def export(cls, sources: Sequence[DataFrame], folder: str) -> "SourceFiles":
        """Write each source unmodified to ``folder``/source_<number>, skipping those already exported.

        An incomplete export is overwritten, so nothing else may write to these folders.
        """
        names = [f"source_{number}" for number in range(1, len(sources) + 1)]
        no_trim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        for df, name in zip(sources, names):
            if not list_committed_folders(df.sparkSession, folder, name):
                write_records(
                    df,
                    f"{folder}/{name}",
                    maxRecordsPerFile=EXPORT_ROWS_PER_FILE,
                    **no_trim_options,
                )
        return cls([f"{folder}/{name}" for name in names], multi_line=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw records from all sources."""
        return self._stack(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the raw records from all sources as files arrive in their folders."""
        return self._stack(stream_reader(spark))

    def _stack(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        multi_line_flags = (
            [self.multi_line] * len(self.paths)
            if isinstance(self.multi_line, bool)
            else self.multi_line
        )
        sources = [
            reader.csv(path, source_schema(number), header=True, multiLine=multi_line)
            for number, (path, multi_line) in enumerate(
                zip(self.paths, multi_line_flags, strict=True), 1
            )
        ]
        return union_sources(sources)
