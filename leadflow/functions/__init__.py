"""Reusable column expressions that define the report's business logic with Spark built-ins."""
