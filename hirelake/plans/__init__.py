"""Jobs of the warehouse: DataFrame builders and the ``(spark, data_dir)``
entry points that read the landed tables and run them."""
