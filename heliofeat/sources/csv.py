"""Plain CSV tables through Spark's own CSV reader.

For files whose line positions do not matter: an inferred scan that takes
names from the header and types from a pass over the data, and an external
table that binds a declared schema to a folder. Names with spaces are
rewritten with underscores so they work unquoted in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def underscore_names(df: DataFrame) -> DataFrame:
    """Replace every space in every column name with an underscore."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Scan CSV files taking names from the header and types from the data.

    Type inference costs an extra pass over the files; fields that do not parse
    make their column a string.
    """
    return underscore_names(spark.read.csv(path, header=header, inferSchema=True))


def drop_registered(spark: SparkSession, name: str) -> None:
    """Drop the table or view of that name, if there is one; files that it reads stay in place."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def register_csv_table(spark: SparkSession, name: str, schema_ddl: str, path: str, header: bool) -> DataFrame:
    """(Re)register an external CSV table with a declared schema and return it.

    Fields bind to columns by position and unparsable fields become null. With
    ``header`` true the first line of every file is skipped, so it must only be
    set for files that have one. Dropping the table leaves the files in place.
    """
    drop_registered(spark, name)
    location = path.replace("'", "\\'")
    flag = "true" if header else "false"
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING CSV OPTIONS (path '{location}', header '{flag}')")
    return spark.table(name)
