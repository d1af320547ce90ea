"""CLI entry point. Run `python -m marketmill`, or pass this file to `spark-submit`."""

import sys

from marketmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
