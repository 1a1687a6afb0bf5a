"""CLI entry point for ``python -m outlay``."""

import sys

from outlay.cli import main

sys.exit(main())
