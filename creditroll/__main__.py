"""Entry point for ``python -m creditroll`` and ``spark-submit``."""

import sys

from creditroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
