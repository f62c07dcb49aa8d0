"""Run a corpus job from the command line: ``python -m millrace.llm JOB DATA_DIR [name=value ...]``."""

from millrace.__main__ import find_jobs, main
from millrace.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs([jobs]))
