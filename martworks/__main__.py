"""CLI entry point for `python -m martworks` and `spark-submit`."""

import sys

from martworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
