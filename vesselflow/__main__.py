"""CLI entry point for ``python -m vesselflow`` and ``spark-submit``."""

import sys

from vesselflow.cli import main

sys.exit(main())
