"""Models trained on events. Feature engineering and training are both distributed with Spark."""
