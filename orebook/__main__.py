"""Entry point for `python -m orebook` and for `spark-submit`."""

import sys

from orebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
