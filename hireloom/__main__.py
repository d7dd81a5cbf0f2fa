"""Entry point for `python -m hireloom` and `spark-submit`."""

from hireloom.cli import main

main()
