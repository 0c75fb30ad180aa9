"""Entry point for ``python -m termloom`` and ``spark-submit``."""

import sys

from termloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
