"""Run a job from the command line: ``python -m tidemill JOB --data DIR [--work DIR]``."""

from tidemill.cli import main

if __name__ == "__main__":
    main()
