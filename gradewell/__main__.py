"""Entry point for `python -m gradewell` and `spark-submit`."""

import sys

from gradewell.cli import main

sys.exit(main())
