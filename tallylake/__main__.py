"""Entry point for ``spark-submit`` and ``python -m tallylake``."""

import sys

from tallylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
