"""Entry point for `python -m cabrank` and `spark-submit`."""

import sys

from cabrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
