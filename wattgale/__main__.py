"""Entry point for `python -m wattgale` and for spark-submit."""

import sys

from wattgale.cli import main

if __name__ == "__main__":
    sys.exit(main())
