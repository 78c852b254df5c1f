"""Readers: trip files under the declared schema, drifting trip files, zone
lookup CSV files, the zone table in a catalog or over JDBC, and a folder of
named Parquet tables."""
