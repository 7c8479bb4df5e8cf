"""CLI entry point. Run ``python -m newsweir`` or pass this file to ``spark-submit``."""

import sys

from newsweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
