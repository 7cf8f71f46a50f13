"""Entry point for `python -m fleetsentry` and spark-submit."""

from fleetsentry.cli import main

main()
