"""Run a job: ``python -m riskloom <job> <folder>``, or pass this file to ``spark-submit``."""

from riskloom.cli import main

main()
