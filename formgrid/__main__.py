"""Entry point for ``python -m formgrid`` and ``spark-submit``."""

import sys

from formgrid.cli import main

sys.exit(main())
