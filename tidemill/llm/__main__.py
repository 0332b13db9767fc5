"""Run a corpus job from the command line: ``python -m tidemill.llm JOB``."""

from tidemill import cli
from tidemill.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs([jobs]))
