"""CLI entry point for `python -m landonce`."""

import sys

from landonce.cli import main

sys.exit(main())
