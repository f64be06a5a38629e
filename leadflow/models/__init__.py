"""Models trained on lead data. The data is pre-aggregated in Spark to keep fitting cheap."""
