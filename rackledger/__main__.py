"""Entry point for `python -m rackledger`, also usable as the `spark-submit` application file."""

from rackledger.cli import main

if __name__ == "__main__":
    main()
