"""Entry point for ``python -m tabloom`` and ``spark-submit``."""

import sys

from tabloom.cli import main

sys.exit(main())
