"""Jobs and queries over a folder of raw tables (``trip_records``,
``zone_lookup``, ``file_arrivals``), each a function of
``(spark, data_dir)`` that returns a DataFrame."""
