"""Models trained on historical data. Feature engineering, training and scoring run as Spark jobs."""
