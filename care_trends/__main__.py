"""Command-line entry point for ``python -m care_trends`` and ``spark-submit``."""

import sys

from care_trends.cli import main

sys.exit(main())
