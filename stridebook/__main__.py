"""Entry point for `python -m stridebook` and spark-submit."""

import sys

from stridebook.cli import main

sys.exit(main())
