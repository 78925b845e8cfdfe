"""CLI entry point for `python -m leadsieve` and `spark-submit`."""

from leadsieve.cli import main

if __name__ == "__main__":
    main()
