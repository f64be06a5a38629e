"""CLI entry point for `python -m leadflow` and `spark-submit leadflow/__main__.py`."""

from leadflow.cli import main

if __name__ == "__main__":
    main()
