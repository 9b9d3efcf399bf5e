"""Models trained on filing data. Feature engineering, training and scoring all run as Spark jobs."""
