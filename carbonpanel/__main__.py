"""Entry point for `python -m carbonpanel` and for spark-submit."""

import sys

from carbonpanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
