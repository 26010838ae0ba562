"""Entry point for `python -m edgemeter` and for `spark-submit`."""

import sys

from edgemeter.cli import main

sys.exit(main())
