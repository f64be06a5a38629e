"""Input and output formats: lead tables, CSV exports, spend API responses and JSON reports."""
