"""Run a job from the command line: ``python -m poststream <command>``."""

import sys

from poststream.cli import main

sys.exit(main())
