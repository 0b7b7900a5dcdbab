"""Entry point for `python -m strongroom` and `spark-submit`."""

from strongroom.cli import main

raise SystemExit(main())
