"""Entry point for ``python -m platecount`` and ``spark-submit``."""

import sys

from platecount.cli import main

if __name__ == "__main__":
    sys.exit(main())
