"""Entry point for ``python -m funnelmart`` and ``spark-submit``."""

import sys

from funnelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
