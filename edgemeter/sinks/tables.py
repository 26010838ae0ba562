"""Plain Parquet outputs."""

from pyspark.sql import DataFrame

from edgemeter.storage.location import Location


def write_table(
    df: DataFrame, output: Location, name: str, replace: bool = False
) -> DataFrame:
    """Write `df` as the Parquet table `name` in an output folder, and read it back.

    Fails if the table exists, unless `replace` is set for a job that overwrites its own output.
    """
    table = output / name
    df.write.parquet(table.path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(table.path)
