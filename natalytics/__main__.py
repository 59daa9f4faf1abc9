"""Run a job with ``python -m natalytics``, or by passing this file to spark-submit."""

from natalytics.cli import main

if __name__ == "__main__":
    main()
