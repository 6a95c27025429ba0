"""Entry point for ``python -m graphgauge`` and ``spark-submit``."""

import sys

from graphgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
