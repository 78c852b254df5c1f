"""Writers: silver files, month-partitioned marts, and the zone table in a
Spark catalog or over JDBC."""
