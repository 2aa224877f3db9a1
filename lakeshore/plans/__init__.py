"""Jobs. Each public function takes ``(spark, base, **params)`` where ``base`` is the folder
holding the input tables as ``{name}.parquet``, and returns the result DataFrame."""
