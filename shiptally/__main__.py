"""Entry point: run `python -m shiptally JOB DATA [options]` or pass this file to `spark-submit`."""

from shiptally.cli import main

main()
