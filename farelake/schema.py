"""Schemas, code dictionaries and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns every trip file is read under, in declared order and type.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# Name of the landed file a trip row came in.
SOURCE_FILE = "source_file"

# Bronze rows: the trip columns plus the file they came in.
BRONZE_SCHEMA = T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField(SOURCE_FILE, T.StringType())])
BRONZE_COLUMNS = TRIP_COLUMNS + (SOURCE_FILE,)

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"

# Money columns that make up total_amount.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
# Surcharge columns summed into one "surcharges" figure.
SURCHARGE_COMPONENTS = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee")

# Zone table, as stored: integer key and three text attributes.
ZONE_KEY = "locationid"
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ZONE_SCHEMA = T.StructType(
    [T.StructField(ZONE_KEY, T.IntegerType(), False)]
    + [T.StructField(c, T.StringType()) for c in ZONE_ATTRIBUTES]
)
# Raw zone file header, in file order.
ZONE_FILE_HEADER = ("LocationID", "Borough", "Zone", "service_zone")

# Silver adds the pickup and dropoff zone attributes under these prefixes.
PICKUP_PREFIX = "PU_"
DROPOFF_PREFIX = "DO_"
SILVER_ZONE_COLUMNS = tuple(p + a for p in (PICKUP_PREFIX, DROPOFF_PREFIX) for a in ZONE_ATTRIBUTES)
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_ZONE_COLUMNS

# payment_type codes and their labels.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# RatecodeID codes and their labels; 99 is the literal label "Null/unknown".
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}

# Distance buckets: (exclusive upper edge in miles, label); anything else,
# NULL and NaN included, falls in OPEN_DISTANCE_BUCKET.
DISTANCE_BUCKETS = (
    (1.0, "<1 mile"),
    (3.0, "1-3 miles"),
    (6.0, "3-6 miles"),
    (10.0, "6-10 miles"),
)
OPEN_DISTANCE_BUCKET = "10+ miles"

# Text that the zone file uses for a missing value (the pandas CSV reader's
# default NA tokens); matched exactly and case-sensitively.  "Unknown" is a
# real value and is not listed.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# service_zone value that marks an airport zone.
AIRPORT_SERVICE_ZONE = "Airport"

# Trip files are named yellow_tripdata_<yyyy-MM>...; the month is read from here.
TRIP_FILE_PREFIX = "yellow_tripdata_"

# Names of the five gold marts, as folder names.
GOLD_MARTS = ("payment_type", "rate_code_type", "location_frequency", "fare_by_distance", "tip_by_payment")
