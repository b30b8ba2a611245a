"""Entry point for `python -m txnrisk` and for `spark-submit`."""

from txnrisk.cli import main

if __name__ == "__main__":
    main()
