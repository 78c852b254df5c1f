"""Trip file readers.

``read_trips`` is the plain declared-schema scan: Parquet matches columns by
name ignoring case, fills absent ones with NULL and fails on a type it cannot
widen, so values are never silently altered.  ``read_drifting_trips`` handles
folders whose files disagree on column types: it groups files by their
physical schema, reads each group in its own types and casts every group to
the declared schema, checking that the casts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schema import BRONZE_SCHEMA, TRIP_SCHEMA


def read_trips(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Trip rows under a declared schema (default: the 19 trip columns)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).parquet(*paths)


def read_bronze(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landed trip rows: the 19 trip columns plus ``source_file``."""
    return read_trips(spark, paths, BRONZE_SCHEMA)


class SchemaDriftError(ValueError):
    """A file column cannot be read as its declared type without changing values."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _conform_column(physical: T.DataType, declared: T.DataType, name: str, path_hint: str) -> tuple[F.Column, F.Column | None]:
    """Expression that reads ``name`` as ``declared``, and a check that is
    true on rows where the conversion would change the value."""
    c = F.col(name)
    if physical == declared:
        return c, None
    if isinstance(declared, _INTEGRAL) and isinstance(physical, _INTEGRAL + _FRACTIONAL):
        converted = c.try_cast(declared)
        lossy = c.isNotNull() & (converted.isNull() | (converted.cast("double") != c.cast("double")))
        return converted, lossy
    if isinstance(declared, _FRACTIONAL) and isinstance(physical, _INTEGRAL + _FRACTIONAL):
        converted = c.cast(declared)
        return converted, None
    if isinstance(declared, T.StringType) and isinstance(physical, T.StringType):
        return c, None
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)) and isinstance(
        physical, (T.TimestampNTZType, T.TimestampType)
    ):
        if type(declared) is not type(physical):
            raise SchemaDriftError(f"{path_hint}: column {name} is {physical.simpleString()}, declared {declared.simpleString()}")
        return c, None
    raise SchemaDriftError(f"{path_hint}: column {name} is {physical.simpleString()}, declared {declared.simpleString()}")


def _listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parquet files under ``paths`` as a DataFrame of ``path`` (file
    metadata only; contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(*paths).select("path").distinct())


def _files_by_schema(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Files grouped by physical schema.  Footers are read in parallel
    tasks (pyarrow; a file system pyarrow cannot open from the URI gives a
    NULL signature); only (signature, file) metadata reaches the Spark
    driver."""

    def footer_signatures(batches):
        # Defined here so it is shipped to the tasks by value and needs only
        # pandas and pyarrow there, not this package.
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            sigs = []
            for path in pdf["path"]:
                try:
                    uri = "file:///" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
                    # Spark's name of the store is s3a, pyarrow's s3.
                    fs, inner = pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                    schema = pq.read_schema(inner, filesystem=fs).remove_metadata()
                    sigs.append("|".join(f"{f.name}:{f.type}" for f in schema))
                except Exception:
                    sigs.append(None)
            yield pd.DataFrame({"path": pdf["path"], "signature": sigs})

    listing = _listing(spark, paths)
    signed = listing.mapInPandas(footer_signatures, "path string, signature string")
    rows = signed.groupBy("signature").agg(F.sort_array(F.collect_list("path")).alias("files")).collect()
    groups: dict[str, list[str]] = {}
    for r in rows:
        if r["signature"] is None:
            # Files pyarrow cannot open: one footer read each, by Spark.
            for f in r["files"]:
                groups.setdefault("spark:" + spark.read.parquet(f).schema.json(), []).append(f)
        else:
            groups[r["signature"]] = list(r["files"])
    return groups


def read_drifting_trips(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType = BRONZE_SCHEMA,
    validate: bool = True,
) -> DataFrame:
    """Rows of every Parquet file under ``paths`` in the declared schema,
    whatever types and name spellings each file uses.

    Files are grouped by physical schema, read from their footers in
    parallel tasks (only file metadata reaches the Spark driver); each group
    is one scan.  Whole-number doubles become the
    same integer.  With ``validate`` a value that a cast would alter fails
    the scan instead of being returned altered.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups = _files_by_schema(spark, paths)
    if not groups:
        return spark.createDataFrame([], schema)
    # One footer per distinct physical schema gives its Spark types.
    schemas = {key: spark.read.parquet(files[0]).schema for key, files in groups.items()}
    parts = []
    for key, files in groups.items():
        physical = {f.name.lower(): f for f in schemas[key].fields}
        df = spark.read.parquet(*files)
        cols = []
        for field in schema.fields:
            pf = physical.get(field.name.lower())
            if pf is None:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            expr, lossy = _conform_column(pf.dataType, field.dataType, pf.name, files[0])
            if lossy is not None and validate:
                message = F.concat(
                    F.lit(f"column {pf.name} holds a value that is not a whole {field.dataType.simpleString()} in "),
                    F.col("_metadata.file_path"),
                )
                expr = F.when(lossy, F.raise_error(message)).otherwise(expr)
            cols.append(expr.alias(field.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
