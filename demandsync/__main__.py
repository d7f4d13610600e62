"""Run a job with `python -m demandsync`, or by passing this file to `spark-submit`."""

from demandsync.cli import main

if __name__ == "__main__":
    main()
