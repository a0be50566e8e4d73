import sys

from fleetloom.cli import main

sys.exit(main())
