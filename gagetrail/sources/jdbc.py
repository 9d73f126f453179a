"""Delivering merged tables to a relational database.

Spark's JDBC writer cannot upsert and is not atomic across partitions, so the
merges run in Spark first and each finished table is written whole to a
staging table; once every staging table is written, one transaction replaces
the rows of the live tables by theirs. Readers of the database see either the
old rows or the new ones, and views and foreign keys on the tables stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_staging(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  partitions: int | None = None, batchsize: int = 10_000) -> str:
    """Write ``df`` to ``<table>__staging`` (replacing it); one connection per partition."""
    staging = f"{table}__staging"
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", staging).option("batchsize", str(batchsize))
        .options(**properties).save())
    return staging


def swap_tables(spark: SparkSession, url: str, tables: dict[str, list[str]], properties: dict[str, str]) -> None:
    """In one transaction, replace the rows of each live table by those of its staging table.

    ``tables`` maps names to columns, referenced tables before those that refer to them.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for t in reversed(tables):
            stmt.execute(f"DELETE FROM {t}")
        for t, columns in tables.items():
            names = ", ".join(f'"{c}"' for c in columns)
            stmt.execute(f"INSERT INTO {t} ({names}) SELECT {names} FROM {t}__staging")
            stmt.execute(f"DROP TABLE {t}__staging")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def deliver_to_database(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                        properties: dict[str, str], partitions: int | None = None) -> None:
    """Write every table to its staging table, then replace the live rows of all of them at once.

    The live tables must exist; give referenced tables first.
    """
    for name, df in tables.items():
        write_staging(df, url, name, properties, partitions)
    swap_tables(spark, url, {name: df.columns for name, df in tables.items()}, properties)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str],
               partitions: int | None = None, batchsize: int = 10_000) -> None:
    """Plain bulk write of ``df`` to a database table; one connection per partition."""
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").mode(mode)
        .option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
        .options(**properties).save())
