"""``python -m gaugeline.llm JOB --option ...`` runs one corpus operator from Parquet to Parquet."""

from gaugeline.cli import main
from gaugeline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="python -m gaugeline.llm")
