"""Entry point for ``python -m hustings`` and for spark-submit."""

import sys

from hustings.cli import main

if __name__ == "__main__":
    sys.exit(main())
