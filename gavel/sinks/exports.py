"""Exports: JSON lines documents and publication to an external SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write one JSON document per line, partitioned by page kind.

    ``documents`` has a ``kind`` and a ``json`` column (already serialized
    with explicit nulls), so the text is written exactly as built.
    """
    documents.select("kind", "json").write.mode("overwrite").partitionBy("kind").text(path)


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, for SQL dialects without an array type."""
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            out = out.withColumn(field.name, F.when(F.col(field.name).isNotNull(), F.to_json(field.name)))
    return out


def publish_tables(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    append_only: tuple[str, ...] = ("lot_prices",),
) -> None:
    """Deliver stored tables to an external SQL database over JDBC.

    Current-state tables (auction_state, lots) are overwritten whole with the
    keyed state Spark maintains (JDBC has no upsert); the append-only price
    log is appended.  Each executor writes its partitions over its own
    connection, ``batch_size`` rows per statement batch.  Arrays become JSON
    text.  ``url`` and ``properties`` name the database and its driver.
    """
    props = dict(properties or {})
    for name, df in tables.items():
        mode = "append" if name in append_only else "overwrite"
        (
            arrays_as_json(df)
            .write.mode(mode)
            .option("batchsize", str(batch_size))
            .option("truncate", "true")
            .jdbc(url, name, properties=props)
        )
