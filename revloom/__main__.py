"""Entry point for ``python -m revloom`` and ``spark-submit``."""

import sys

from revloom.cli import main

sys.exit(main())
