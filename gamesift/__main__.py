"""CLI entry point for `python -m gamesift` and spark-submit."""

import sys

from gamesift.cli import main

sys.exit(main())
