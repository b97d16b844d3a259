"""Ready jobs of ``(spark, root)``: read the retail tables under ``root`` and run one report."""
