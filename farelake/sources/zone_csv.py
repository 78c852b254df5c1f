"""Reader for delivered zone lookup CSV files.

Each delivery is one UTF-8 CSV file with the header
``LocationID,Borough,Zone,service_zone`` under a folder ``delivery=<n>/``.
Rows come back as raw text with their delivery and the line of the file
they start on (the header is line 1), which the zone load needs to keep the
first row of a repeated key.

Spark's CSV reader does not expose line positions, so each file is read
whole (``wholetext``), split into records at newlines outside quotes, and
every record is parsed with the built-in ``from_csv``.  A zone file is a
small dimension file (a few hundred lines) that does not grow with the trip
data, so reading one file in one task is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import ZONE_FILE_HEADER

# Split at a newline that is followed by an even number of quotes up to the
# end of the text, i.e. a newline outside any quoted field.
_RECORD_BREAK = r'\r?\n(?=(?:[^"]*"[^"]*")*[^"]*$)'

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class ZoneFileHeaderError(ValueError):
    """A zone file does not start with the expected header."""


def read_zone_csv(spark: SparkSession, folder: str, check_header: bool = True) -> DataFrame:
    """Rows of every zone CSV under ``folder``: ``delivery, line_no,
    LocationID, Borough, Zone, service_zone``, all fields as text and an
    empty field as NULL."""
    files = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    text = F.regexp_replace(F.col("value"), "^﻿", "")
    # Physical line each record starts on (the header is line 1): one pass
    # over the records, adding one plus the newlines inside each (quoted,
    # multi-line) record.
    step = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(1).alias("next"))
    split = files.select(F.col("delivery").cast("int").alias("delivery"),
                         F.split(text, _RECORD_BREAK).alias("records"))
    located = split.select(
        "delivery",
        "records",
        F.aggregate(
            "records",
            step,
            lambda acc, r: F.struct(
                F.array_append(acc["starts"], acc["next"]).alias("starts"),
                (acc["next"] + F.size(F.split(r, "\n"))).alias("next"),
            ),
        )["starts"].alias("starts"),
    )
    exploded = located.select(
        "delivery", F.explode(F.arrays_zip(F.col("records").alias("record"), F.col("starts").alias("line_no"))).alias("_r")
    ).select("delivery", "_r.record", F.col("_r.line_no").cast("int").alias("line_no"))
    body = exploded.where((F.col("line_no") > 1) & (F.col("record") != ""))
    if check_header:
        expected = ",".join(ZONE_FILE_HEADER)
        bad = (exploded.where(F.col("line_no") == 1)
               .where(F.lower(F.col("record")) != expected.lower()).limit(1).collect())
        if bad:
            raise ZoneFileHeaderError(f"delivery {bad[0]['delivery']}: header is {bad[0]['record']!r}")
    schema = ", ".join(f"`{c}` STRING" for c in ZONE_FILE_HEADER)
    parsed = body.select("delivery", "line_no", F.from_csv(F.col("record"), schema, _CSV_OPTIONS).alias("_f"))
    return parsed.select(
        "delivery",
        "line_no",
        *[F.when(F.col(f"_f.{c}") != "", F.col(f"_f.{c}")).alias(c) for c in ZONE_FILE_HEADER],
    )
