"""Entry point for ``python -m spendloom`` and for ``spark-submit``."""

import sys

from spendloom.cli import main

sys.exit(main())
