"""CLI entry point for `python -m roadcast` and `spark-submit roadcast/__main__.py`."""

from roadcast.cli import main

if __name__ == "__main__":
    main()
