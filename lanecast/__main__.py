"""Entry point for ``python -m lanecast`` and ``spark-submit``."""

import sys

from lanecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
