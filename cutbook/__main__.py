"""Entry point for `python -m cutbook` and for spark-submit."""

import sys

from cutbook.cli import main

sys.exit(main())
