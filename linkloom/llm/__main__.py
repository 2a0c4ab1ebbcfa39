"""``python -m linkloom.llm JOB`` runs a corpus job."""

from linkloom import cli
from linkloom.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs([jobs]))
